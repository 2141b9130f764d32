"""Helpers for building small test warehouses. All names, contact details and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.sources import tables

TABLES = {
    value.name: value
    for value in vars(tables).values()
    if isinstance(value, tables.Table)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}

# Month and year boundaries, a leap day, and a time in New York's DST gap.
BASE_TIMES = [
    datetime(2023, 2, 28),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 1),
    datetime(2024, 12, 1),
]
OFFSETS = [
    timedelta(microseconds=n)
    for n in (0, 0, -1, 59_999_999, 3_600_000_000, 3_600_000_001)
]
OFFSETS += [timedelta(days=n) for n in (3, 7, 8)]
TIMES = [base_time + offset for base_time in BASE_TIMES for offset in OFFSETS]
# The datetime range limits, a date in the Julian-Gregorian cutover gap, and times around the Unix epoch.
EXTREME_TIMES = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
]
EXTREME_TIMES += [
    datetime(2024, 12, 1),
    datetime(2262, 4, 12),
    datetime(9999, 12, 31, 23),
    datetime.max,
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "0.02", "-0.01", "1", "3.33", "-7.5", "5000", "25000")
]
AMOUNTS += [Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")]
CITIES = [
    "Oslo",
    "oslo",
    " Oslo",
    "OSLO ",
    "New  Town",
    "New Town",
    "Malmö",
    "Malmo\N{COMBINING DIAERESIS}",
]
CITIES += ["N/A", "", " ", "\tOslo", "😀", "～"]
SEGMENTS = ["trade", "trade ", "retail"]
DEPOTS = ["D1", "D1", "d1", "D2", ""]
INTEGER_TEXTS = [
    "7",
    "7",
    "8",
    "007",
    " 12 ",
    "+5",
    "-0",
    "-3",
    "2147483648",
    "9" * 18,
    "9" * 19,
]
INTEGER_TEXTS += ["１２", "", "1.0", "5\n", "\t5"]
AMOUNT_TEXTS = [
    "1.5",
    "0.50",
    "12",
    "-0.00",
    " 3.10",
    "1.005",
    "5.",
    ".5",
    "1,5",
    "1e3",
]
AMOUNT_TEXTS += ["9" * 16 + ".99", "9" * 16 + ".995"]
DATE_TEXTS = [
    "2024-02-29",
    "29/02/2024",
    "20240229",
    " 2024-01-05",
    "2023-02-29",
    "2024-1-5",
    "1899-12-31",
]
DATE_TEXTS += ["0000-01-01", "0001-01-01", "9999-12-31", "2024-01-05T", "31/04/2024"]
PAYLOADS = [
    '{"carrier": "A \\"B\\" \\u00e9", "parcels": 2, "weight_kg": 1.0005}',
    '{"weight_g": "0012", "weight_kg": 3, "parcels": "007", "carrier": 5}',
    '{"weight_g": 1.0, "weight_kg": 1e3, "parcels": -1, "carrier": null}',
    '{"weight_kg": "2", "parcels": 1234567890, "Carrier": "x", "proof": {"carrier": "y"}}',
    '{"weight_kg": 1000000.5, "reasons": [1, {"a": null}], "ok": true, "a.b": "", "": 0}',
    ' {"weight_kg": -0.0001, "carri\\u0065r": ""} ',
    *[
        "{}",
        "",
        "  ",
        "\t",
        "null",
        "[{}]",
        '{"parcels": 1',
        '{"parcels": 1} x',
        "{'parcels': 1}",
        "{}{}",
    ],
]


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month)


def write_warehouse(folder: Path, **rows: list[dict]) -> str:
    """Write every staging table as Parquet. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        tokens = table.schema.split()
        fields = [
            (col, ARROW_TYPES[dtype.rstrip(",")])
            for col, dtype in zip(tokens[::2], tokens[1::2], strict=True)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), pa.schema(fields)),
            table.path(str(folder)),
        )
    return str(folder)


def make_edge_case_tables(
    seed: int, times: list[datetime] = TIMES
) -> dict[str, list[dict]]:
    """Generate random tables from a few edge-case values to produce many nulls, ties, duplicates and hot keys."""
    rng = random.Random(seed)

    def make_rows(table: tables.Table, num_rows: int, **values_by_column) -> list[dict]:
        """Generate rows with a sequential ID in the first column and random, occasionally null, values elsewhere."""
        id_column = table.schema.split()[0]
        rows = [{id_column: row_id} for row_id in range(1, num_rows + 1)]
        for row in rows:
            for column, values in values_by_column.items():
                row[column] = (
                    rng.choice(values)
                    if column in table.required or rng.random() > 0.1
                    else None
                )
        if not table.identity:
            return rows
        return list(
            {tuple(row[name] for name in table.identity): row for row in rows}.values()
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    accounts, products, invoices = (
        [1] * (size // 2) + list(range(1, size)) + [-4, 2**62] for size in (44, 18, 70)
    )
    names = [
        " Ann ",
        "",
        "Fernwick Trading",
        "fernwick  trading",
        "Fernwcik Trading",
        "Férnwick Tradin",
    ]
    names += ["Elm Row Stores"]
    return {
        "invoice_lines": add_duplicates(
            make_rows(
                tables.INVOICE_LINES,
                400,
                invoice_id=invoices,
                line_no=[1, 2, 3],
                account_id=accounts,
                product_id=products,
                depot_code=DEPOTS,
                sold_at=times,
                quantity=[0, 1, 1, -2, 2**31 - 1],
                unit_price=AMOUNTS,
                discount=AMOUNTS[:2],
                amount=AMOUNTS,
                loaded_at=times,
            )
        ),
        "invoices": add_duplicates(
            make_rows(
                tables.INVOICES,
                220,
                invoice_id=invoices + [80, 81],
                revision=[-1, 0, 1, 2, 3, 4],
                account_id=accounts,
                depot_code=DEPOTS,
                depot_name=CITIES,
                depot_region=["", "N", "S "],
                issued_at=times,
                time_zone=[
                    "Europe/Berlin",
                    "America/New_York",
                    "Asia/Kathmandu",
                    "UTC",
                    "europe/berlin",
                    "A/B",
                ],
                due_date=[date(1900, 1, 1), date(2024, 2, 29), date(9999, 12, 31)],
                status=["open", "void", "Void "],
                channel=["web", " WEB", ""],
                terms=["cash"],
                rush=["Y", " no", "1", "maybe"],
                total=AMOUNTS,
                currency=["EUR", " usd", "XXX"],
                freight=AMOUNTS,
                note=["x"],
                loaded_at=times,
            )
        ),
        "accounts": make_rows(
            tables.ACCOUNTS,
            40,
            name=names,
            city=CITIES,
            segment=SEGMENTS,
            street=[None],
            email=[
                "n/a",
                "",
                *(
                    f"{local_part}@mail.example"
                    for local_part in ["a", " A", *range(40)]
                ),
            ],
            phone=[
                "000-000-0000",
                "123456",
                "555 0100",
                *(f"555-01{n:02d}" for n in range(40)),
            ],
            parent_id=range(1, 44),
            merged_into=range(1, 60),
            rep_codes=["r1, R1,,r2", "", " , ", "R2", "a,b,c"],
        ),
        "account_log": add_duplicates(
            make_rows(
                tables.ACCOUNT_LOG,
                260,
                account_id=accounts,
                op=["I", "U", "U", "U", "D", "d"],
                changed_at=times,
                name=names,
                segment=SEGMENTS,
                city=["Oslo"],
                credit_limit=AMOUNTS,
                risk_score=[0, 29, 30, 60],
                loaded_at=times,
            )
        ),
        "account_versions": make_rows(
            tables.ACCOUNT_VERSIONS,
            160,
            account_id=accounts,
            valid_from=times,
            is_current=[True, False],
            valid_to=times + [datetime(2099, 12, 31), None] * 8,
            name=["Ann", " Ann"],
            segment=SEGMENTS,
            city=["Oslo"],
        ),
        "products": make_rows(
            tables.PRODUCTS,
            15,
            sku=list("abcdef"),
            name=names,
            brand=["x", "y"],
            subcategory=list("sStu"),
            category=["Tools", "tools", "Paint"],
            department=["Home", "Yard"],
            list_price=AMOUNTS,
            description=CITIES,
        ),
        "product_attributes": make_rows(
            tables.PRODUCT_ATTRIBUTES,
            200,
            product_id=products,
            set_at=times[:3],
            attr_name=[
                "color",
                " Color",
                "material",
                "weight_g",
                "PACK_SIZE",
                "hazardous",
                "origin",
                "",
            ],
            attr_value=INTEGER_TEXTS + ["Red ", "N/A", "YES", "0", "1"],
        ),
        "stock_counts": add_duplicates(
            make_rows(
                tables.STOCK_COUNTS,
                200,
                depot_code=DEPOTS,
                product_id=products[:-8] + [99],
                counted_at=times,
                on_hand=[0, 5, -3, 2**31 - 1, -(2**31)],
                loaded_at=times,
            )
        ),
        "payment_extract": make_rows(
            tables.PAYMENT_EXTRACT,
            500,
            file_name=["a.csv", "b.csv", ""],
            payment_no=INTEGER_TEXTS,
            amount=AMOUNT_TEXTS,
            invoice_no=INTEGER_TEXTS[:6],
            paid_on=DATE_TEXTS,
            branch_no=INTEGER_TEXTS,
            memo=['a,"b"\r\nc\\', "\r"],
        ),
        "shipment_events": add_duplicates(
            make_rows(
                tables.SHIPMENT_EVENTS,
                240,
                invoice_id=invoices,
                occurred_at=times,
                payload=PAYLOADS,
                loaded_at=times,
                milestone=[
                    "picked",
                    "Shipped ",
                    "shipped",
                    "DELIVERED",
                    "returned",
                    "lost",
                ],
            )
        ),
        "budget_sheet": make_rows(
            tables.BUDGET_SHEET,
            80,
            account_id=accounts,
            budget_year=[2023, 2024, -1],
            department=["ALL", "all", "Home", "Yard"],
            **dict.fromkeys(tables.BUDGET_MONTHS, AMOUNTS),
        ),
        "fx_rates": make_rows(
            tables.FX_RATES,
            30,
            currency=["EUR", "USD", "usd"],
            rate_date=[ts.date() for ts in times],
            rate=[
                Decimal(text)
                for text in ("0", "-1", "0.5", "1.5", "999999999999.999999")
            ],
        ),
        "events": add_duplicates(
            make_rows(
                tables.EVENTS,
                260,
                event_id=range(60),
                ts=times,
                user_id=[1, 1, 1, 2, 3, 9000],
                event_type=list("aab"),
            )
        ),
        "orders": make_rows(
            tables.ORDERS,
            60,
            o_custkey=range(12),
            o_orderdate=times,
            o_totalprice=[
                1.005,
                -1.005,
                2.675,
                0.004,
                1e15,
                1e16,
                float("nan"),
                float("inf"),
            ],
        ),
        "lineitem": add_duplicates(
            make_rows(
                tables.LINEITEM,
                80,
                l_orderkey=range(-128, 128),
                l_partkey=[-32769, 1],
                l_suppkey=[-(2**63), 2**63 - 1],
                l_quantity=[-0.0, 128.0],
                l_extendedprice=[0.07, -99999999999.125],
                l_discount=[0.1 + 0.2, 1.0],
                l_tax=[0.5, float("nan")],
            )
        ),
        "customer": make_rows(
            tables.CUSTOMER,
            10,
            c_name=names,
            c_nationkey=range(6),
            c_mktsegment=SEGMENTS,
        ),
        "nation": make_rows(tables.NATION, 4, n_name=CITIES, n_regionkey=range(4)),
        "region": make_rows(tables.REGION, 2, r_name=CITIES),
        "sales_facts": make_rows(
            tables.SALES_FACTS,
            60,
            account_sk=range(-1, 170),
            sale_date=[ts.date() for ts in times],
            amount=AMOUNTS,
        ),
    }
