"""Schema definitions for the staging tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.errors import SchemaMismatch
from starwright.functions.conditions import all_not_null
from starwright.session import run_concurrently


@dataclass(frozen=True)
class Table:
    """A Parquet table named ``<name>.parquet`` in a source directory.

    ``required`` columns must not be null. Rows with the same ``identity`` key are exact duplicates.
    """

    name: str
    schema: str
    required: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()

    def columns(self) -> list[str]:
        """Return the declared column names."""
        return StructType.fromDDL(self.schema).names

    def path(self, source: str) -> str:
        """Return the table's path under the source directory."""
        return f"{source}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table with its declared schema to avoid schema inference."""
        return spark.read.schema(self.schema).parquet(self.path(source))

    def read_checked(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table with its inferred schema and validate it with ``check``."""
        return self.check(spark.read.parquet(self.path(source)))

    def check(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns; raise on missing columns, type mismatches or nulls in required columns."""
        rows = self.check_columns(rows)
        if self.required and not rows.where(~all_not_null(*self.required)).isEmpty():
            raise SchemaMismatch(
                f"{self.name}: null in a required column ({', '.join(self.required)})"
            )
        return rows

    def check_columns(self, rows: DataFrame) -> DataFrame:
        """Validate column names and types without scanning data, and select the declared columns."""
        actual_types = dict(rows.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return rows.select(*expected_types)


def read_and_validate_tables(
    spark: SparkSession, source: str, *tables: Table
) -> list[DataFrame]:
    """Run ``Table.read_checked`` on several tables concurrently."""
    return run_concurrently(
        spark, lambda table: table.read_checked(spark, source), tables
    )


BUDGET_MONTHS = tuple(f"m{month:02d}" for month in range(1, 13))
# The department value that marks a budget row as the total of the account's other rows.
BUDGET_TOTAL_ROW = "ALL"
# The account attributes tracked in the stored dimension.
VERSION_ATTRIBUTES = ("name", "segment", "city")

INVOICE_LINES = Table(
    "invoice_lines",
    """line_id bigint, invoice_id bigint, line_no int, account_id bigint, product_id bigint,
    depot_code string, sold_at timestamp_ntz, quantity int, unit_price decimal(18,2),
    discount decimal(18,2), amount decimal(18,2), loaded_at timestamp_ntz""",
    required=("line_id", "invoice_id", "loaded_at"),
    identity=("line_id",),
)
INVOICES = Table(
    "invoices",
    """invoice_id bigint, revision int, account_id bigint, depot_code string, depot_name string,
    depot_region string, time_zone string, issued_at timestamp_ntz, due_date date, status string,
    channel string, terms string, rush string, currency string, total decimal(18,2),
    freight decimal(18,2), note string, loaded_at timestamp_ntz""",
    required=("invoice_id", "revision", "loaded_at"),
    identity=("invoice_id", "revision"),
)
ACCOUNTS = Table(
    "accounts",
    """account_id bigint, name string, email string, phone string, street string, city string,
    segment string, parent_id bigint, merged_into bigint, rep_codes string""",
    required=("account_id",),
    identity=("account_id",),
)
ACCOUNT_LOG = Table(
    "account_log",
    """change_id bigint, account_id bigint, op string, changed_at timestamp_ntz, name string,
    segment string, city string, credit_limit decimal(18,2), risk_score int, loaded_at timestamp_ntz""",
    required=("change_id", "account_id", "op", "changed_at", "loaded_at"),
    identity=("change_id",),
)
ACCOUNT_VERSIONS = Table(
    "account_versions",
    """account_sk bigint, account_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean, name string, segment string, city string""",
    required=("account_sk", "account_id", "valid_from"),
    identity=("account_sk",),
)
PRODUCTS = Table(
    "products",
    """product_id bigint, sku string, name string, brand string, subcategory string, category string,
    department string, list_price decimal(18,2), description string""",
    required=("product_id",),
    identity=("product_id",),
)
PRODUCT_ATTRIBUTES = Table(
    "product_attributes",
    "entry_id bigint, product_id bigint, attr_name string, attr_value string, set_at timestamp_ntz",
    required=("entry_id", "product_id", "attr_name"),
    identity=("entry_id",),
)
STOCK_COUNTS = Table(
    "stock_counts",
    """count_id bigint, depot_code string, product_id bigint, counted_at timestamp_ntz, on_hand int,
    loaded_at timestamp_ntz""",
    required=("count_id", "depot_code", "product_id", "counted_at", "loaded_at"),
    identity=("count_id",),
)
PAYMENT_EXTRACT = Table(
    "payment_extract",
    """row_id bigint, file_name string, payment_no string, invoice_no string, paid_on string,
    amount string, branch_no string, pay_method string, memo string""",
    required=("row_id", "file_name"),
    identity=("row_id",),
)
SHIPMENT_EVENTS = Table(
    "shipment_events",
    """message_id bigint, invoice_id bigint, milestone string, occurred_at timestamp_ntz, payload string,
    loaded_at timestamp_ntz""",
    required=("message_id", "loaded_at"),
    identity=("message_id",),
)
SALES_FACTS = Table(
    "sales_facts",
    """fact_id bigint, invoice_id bigint, account_sk bigint, product_id bigint, depot_code string,
    sale_date date, quantity int, amount decimal(18,2)""",
    required=("fact_id",),
    identity=("fact_id",),
)
BUDGET_SHEET = Table(
    "budget_sheet",
    "row_id bigint, account_id bigint, budget_year int, department string, "
    + ", ".join(f"{month} decimal(18,2)" for month in BUDGET_MONTHS),
    required=("row_id", "account_id", "budget_year"),
    identity=("row_id",),
)
FX_RATES = Table(
    "fx_rates",
    "currency string, rate_date date, rate decimal(18,6)",
    required=("currency", "rate_date"),
    identity=("currency", "rate_date"),
)
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    required=("event_id",),
)
ORDERS = Table(
    "orders",
    """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
    o_orderdate timestamp_ntz, o_orderpriority string""",
    required=("o_orderkey",),
    identity=("o_orderkey",),
)
LINEITEM = Table(
    "lineitem",
    """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
    l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
    l_shipdate timestamp_ntz""",
    required=("l_orderkey",),
)
CUSTOMER = Table(
    "customer",
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    required=("c_custkey",),
    identity=("c_custkey",),
)
NATION = Table("nation", "n_nationkey int, n_name string, n_regionkey int")
REGION = Table("region", "r_regionkey int, r_name string")
