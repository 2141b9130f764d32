"""Propose a star schema for staging tables based solely on data profiling."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.design.evidence import (
    AUDIT_COLUMN,
    NUMBER_TYPES,
    TIME_TYPES,
    ForeignKeyCandidate,
    TableProfile,
    measure_change_rates,
    infer_foreign_keys,
    measure_table,
)
from starwright.session import run_concurrently
from starwright.sources import tables as staging
from starwright.sources.literals import create_literal_df

TABLES = (
    staging.INVOICE_LINES,
    staging.INVOICES,
    staging.ACCOUNTS,
    staging.ACCOUNT_LOG,
    staging.ACCOUNT_VERSIONS,
    staging.PRODUCTS,
    staging.STOCK_COUNTS,
    staging.SHIPMENT_EVENTS,
    staging.BUDGET_SHEET,
)
# Changes per member: below the first, history is not worth tracking; above the second, it would bloat the dimension.
RARE_CHANGES, RAPID_CHANGES = 0.05, 0.5
# CDC operation types: insert, update and delete.
MAX_CHANGE_TYPES = 3


class ColumnPlacement(NamedTuple):
    """A source column's target table and role in the star schema, with supporting evidence."""

    target_table: str
    role: str
    evidence: str
    refers_to: str | None = None
    history_type: str | None = None


def propose_star_schema(spark: SparkSession, source: str) -> DataFrame:
    """Propose facts, dimensions, grains and SCD types for the staging area; see ``propose``."""
    return propose(spark, {table.name: table.read(spark, source) for table in TABLES})


def propose(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Map every column of the given tables to a star schema, with the profiling evidence for each choice.

    * A table that is referenced by other tables and has no temporal columns is a ``dimension``.
    * A table with a temporal column that references one dimension and shares string columns with it is that
      dimension's ``history``. Its change rates determine whether an attribute is overwritten (SCD Type 1),
      versioned (SCD Type 2) or moved to a mini-dimension.
    * Every other table is a ``fact``. Functional dependencies between its string columns indicate an embedded
      dimension, and the remaining categorical columns go to a junk dimension.
    """
    profiles = dict(
        zip(
            tables, run_concurrently(spark, measure_table, tables.values()), strict=True
        )
    )
    design = _StarSchemaDesign(profiles, infer_foreign_keys(tables, profiles))
    for table, df in tables.items():
        if design.kind(table) == "history":
            design.add_change_rates(table, df)
    report_rows = [
        (
            table,
            design.kind(table),
            ",".join(design.grain(table)),
            profile.row_count,
            name,
            *design.place(table, name),
        )
        for table, profile in profiles.items()
        for name in profile.types
    ]
    schema = "source_table string, table_kind string, grain string, row_count bigint, column_name string, "
    return create_literal_df(
        spark,
        report_rows,
        schema + ", ".join(f"{name} string" for name in ColumnPlacement._fields),
    )


@dataclass
class _StarSchemaDesign:
    evidence: dict[str, TableProfile]
    references: dict[tuple[str, str], ForeignKeyCandidate]
    change_rates: dict[tuple[str, str], float] = field(default_factory=dict)

    def kind(self, table: str) -> str:
        if self._is_dimension(table):
            return "dimension"
        return "history" if self._member_column(table) else "fact"

    def grain(self, table: str) -> tuple[str, ...]:
        profile = self.evidence[table]
        if natural_key := self._member_column(table):
            return natural_key, profile.of_type(*TIME_TYPES)[0]
        if self._is_referenced(table):
            return profile.key
        return (
            *(name for name in profile.hidden_by_time if self._refers(table, name)),
            *profile.grain,
        )

    def add_change_rates(self, table: str, history_df: DataFrame) -> None:
        """Record attribute change rates, keeping the highest rate across a dimension's history tables."""
        profile = self.evidence[table]
        natural_key, time_column = self.grain(table)
        dimension = self.references[table, natural_key].parent
        sort_keys = [
            time_column,
            *(name for name in profile.key if name != natural_key),
        ]
        attributes = [
            name
            for name in profile.of_type("string", *NUMBER_TYPES)
            if name not in sort_keys
            and (
                name in self.evidence[dimension].types
                or not _is_change_type_column(profile, name)
            )
        ]
        for name, rate in measure_change_rates(
            history_df,
            natural_key,
            sort_keys,
            attributes,
            profile.distinct[natural_key],
        ).items():
            self.change_rates[dimension, name] = max(
                rate, self.change_rates.get((dimension, name), 0)
            )

    def place(self, table: str, column: str) -> ColumnPlacement:
        kind = self.kind(table)
        target_table = self._target(table)
        if column == AUDIT_COLUMN:
            return ColumnPlacement(
                target_table, "audit", "records arrival, not business"
            )
        if fk := self.references.get((table, column)):
            role = (
                "natural_key" if column == self._member_column(table) else "foreign_key"
            )
            evidence = f"{fk.containment:.1%} of its values are in {fk.parent}"
            return ColumnPlacement(
                target_table, role, evidence, self._target(fk.parent)
            )
        if column in (key_columns := self.evidence[table].key):
            role = "natural_key" if kind == "dimension" else "source_key"
            return ColumnPlacement(
                target_table,
                role,
                f"({', '.join(key_columns)}) identifies every distinct row",
            )
        if kind == "fact":
            return self._place_in_fact(table, column)
        dimension = self._described(table)
        if kind == "history" and (dimension, column) not in self.change_rates:
            return ColumnPlacement(
                target_table, "validity", "describes the version, not the member"
            )
        return self._place_attribute(dimension, column)

    def _place_in_fact(self, table: str, column: str) -> ColumnPlacement:
        profile = self.evidence[table]
        target_table = self._target(table)
        if column in profile.of_type(*TIME_TYPES):
            return ColumnPlacement(
                target_table, "date_key", f"is a {profile.types[column]}", "dim_date"
            )
        if column in profile.categories:
            return self._place_category(table, column)
        if column in self.grain(table):
            return ColumnPlacement(target_table, "degenerate", "is part of the grain")
        numeric_columns = profile.of_type(*NUMBER_TYPES)
        if column not in numeric_columns:
            return ColumnPlacement(
                target_table,
                "degenerate",
                f"has about {profile.distinct[column]} values and no table of them",
            )
        repeating_group = [
            name
            for name in numeric_columns
            if name.rstrip(digits) == column.rstrip(digits)
        ]
        if len(repeating_group) > 2:
            return ColumnPlacement(
                target_table,
                "measure_to_unpivot",
                f"is one of {len(repeating_group)} numbered columns",
            )
        return ColumnPlacement(target_table, "measure", "is a number outside the grain")

    def _place_category(self, table: str, column: str) -> ColumnPlacement:
        profile = self.evidence[table]
        target_table = self._target(table)
        # Among this column and its determinants, name the dimension after the one with the most dependent columns.
        candidates = [
            name
            for name in profile.categories
            if name == column or (name, column) in profile.dependencies
        ]
        determinant = max(
            candidates,
            key=lambda name: sum(lhs == name for lhs, _ in profile.dependencies),
        )
        if determinant != column:
            evidence = f"follows from {determinant} in {profile.dependencies[determinant, column]:.1%} of rows"
            return ColumnPlacement(
                f"dim_{determinant}", "attribute", evidence, history_type="overwrite"
            )
        for other_table, other_profile in self.evidence.items():
            if self._is_dimension(other_table) and column in other_profile.categories:
                return ColumnPlacement(
                    target_table,
                    "foreign_key",
                    f"is a level of {other_table}",
                    f"dim_{other_table}.{column}",
                )
            if any(lhs == column for lhs, _ in other_profile.dependencies):
                return ColumnPlacement(
                    target_table,
                    "foreign_key",
                    f"determines other columns of {other_table}",
                    f"dim_{column}",
                )
        return ColumnPlacement(
            f"dim_{table}_flags",
            "flag",
            f"has {profile.distinct[column]} values and determines nothing",
        )

    def _place_attribute(self, dimension: str, column: str) -> ColumnPlacement:
        target_table = self._target(dimension)
        rate = self.change_rates.get((dimension, column))
        in_hierarchy = any(
            column in dependency for dependency in self.evidence[dimension].dependencies
        )
        role = "hierarchy_level" if in_hierarchy else "attribute"
        if rate is None:
            return ColumnPlacement(
                target_table,
                role,
                "no source records its changes",
                history_type="overwrite",
            )
        evidence = f"changes {rate:.2f} times per member"
        if rate > RAPID_CHANGES:
            return ColumnPlacement(
                f"{target_table}_profile", role, evidence, history_type="mini_dimension"
            )
        return ColumnPlacement(
            target_table,
            role,
            evidence,
            history_type="overwrite" if rate < RARE_CHANGES else "versioned",
        )

    def _refers(self, table: str, column: str) -> bool:
        if column in self.evidence[table].categories:
            return self._place_category(table, column).role == "foreign_key"
        return (table, column) in self.references

    def _is_referenced(self, table: str) -> bool:
        return any(
            fk.parent == table and child != table
            for (child, _), fk in self.references.items()
        )

    def _is_dimension(self, table: str) -> bool:
        return self._is_referenced(table) and not self.evidence[table].of_type(
            *TIME_TYPES
        )

    def _member_column(self, table: str) -> str | None:
        """Return the natural key column of a dimension history table, or None for any other table."""
        profile = self.evidence[table]
        parent_by_column = {
            name: fk.parent
            for (child, name), fk in self.references.items()
            if child == table
        }
        if len(parent_by_column) != 1 or not profile.of_type(*TIME_TYPES):
            return None
        [(column, parent)] = parent_by_column.items()
        shared_string_columns = set(profile.of_type("string")) & set(
            self.evidence[parent].of_type("string")
        )
        return column if shared_string_columns and self._is_dimension(parent) else None

    def _described(self, table: str) -> str:
        """Return the parent dimension of a history table, or the table itself otherwise."""
        natural_key = self._member_column(table)
        return self.references[table, natural_key].parent if natural_key else table

    def _target(self, table: str) -> str:
        return (
            f"fact_{table}"
            if self.kind(table) == "fact"
            else f"dim_{self._described(table)}"
        )


def _is_change_type_column(profile: TableProfile, column: str) -> bool:
    return (
        column in profile.never_null
        and column in profile.categories
        and profile.distinct[column] <= MAX_CHANGE_TYPES
    )
