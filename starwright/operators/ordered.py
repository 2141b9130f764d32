"""Window functions over groups that may be too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. ``OrderedGroups`` first checks a small
sample for skew. If there are no hot keys it uses a plain window. Otherwise it splits each hot key's rows
into consecutive *slices*, runs the window per slice, and corrects the results with one summary row
per slice. The slice boundaries affect only load balancing, never the results.

    changes = OrderedGroups.of(log, ["account_id"], ["changed_at"]).scan(before=lag("city")).rows
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwright.functions.conditions import any_of
from starwright.functions.numbers import null_to_zero
from starwright.operators.relational import lookup_join
from starwright.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.starwright.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to merge its partial results across slices."""

    within: Callable[[WindowSpec], Column]
    """The window expression evaluated within a single slice."""
    contributes: Column
    """Whether a row can affect other slices. Spark pushes this filter down, so other rows are read only once."""
    summary: Callable[[Column], Column]
    """The per-slice aggregate that other slices need, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """The value a slice inherits from the summaries of the other slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice value and the inherited value, which may be null, into the final result."""


def lag(value: Column | str) -> Scan:
    """Return the previous row's value, or null for a key's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead(value: Column | str) -> Scan:
    """Return the next row's value, or null for a key's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def forward_fill(value: Column | str) -> Scan:
    """Return the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        contributes=F.isnotnull(value),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def running_sum(value: Column | str) -> Scan:
    """Return the sum up to and including the current row, treating null as 0."""
    return _aggregate_scan(
        value, F.sum, _null_safe_add, _running_frame, _preceding_frame
    )


def group_sum(value: Column | str) -> Scan:
    """Return the sum over all rows of the key."""
    return _aggregate_scan(
        value,
        F.sum,
        lambda within, total: F.coalesce(total, within),
        _unbounded_frame,
        _unbounded_frame,
    )


def row_number() -> Scan:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def running_min(value: Column | str) -> Scan:
    """Return the minimum up to and including the current row."""
    return _aggregate_scan(value, F.min, F.least, _running_frame, _preceding_frame)


def running_max(value: Column | str) -> Scan:
    """Return the maximum up to and including the current row."""
    return _aggregate_scan(value, F.max, F.greatest, _running_frame, _preceding_frame)


def preceding_max(value: Column | str) -> Scan:
    """Return the maximum over all rows before the current row."""
    return _aggregate_scan(value, F.max, F.greatest, _preceding_frame, _preceding_frame)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order`` (ascending, nulls first), which must be unique per key."""

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _cuts: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Sample ``rows`` and split any hot keys into slices. This triggers a Spark job.

        The sample is a filter on ``key`` and ``order``, which Spark pushes below unions and aggregations.
        Input produced by expensive joins or windows should be materialized first.
        """
        config = rows.sparkSession.conf
        max_slices = _SLICES_PER_PARTITION * int(
            config.get("spark.sql.shuffle.partitions")
        )
        min_slice_rows = int(
            config.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        boundaries = _find_slice_boundaries(
            rows, key, order, max_slices, min_slice_rows
        )
        if boundaries is not None:
            rows = _assign_slices(rows, boundaries, key, order, max_slices)
        return cls(rows, key, order, boundaries)

    @property
    def is_sliced(self) -> bool:
        """Whether any key was large enough to be split into slices."""
        return self._cuts is not None

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``; later scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add or replace one column per scan. Successive calls share a single shuffle and sort."""
        if not self.is_sliced:
            window = Window.partitionBy(*self._key).orderBy(*self._order)
            return self.with_columns(
                **{
                    name: scan.combine(scan.within(window), F.lit(None))
                    for name, scan in scans.items()
                }
            )
        slice_key = [*self._key, "_slice"]
        window = Window.partitionBy(*slice_key).orderBy(*self._order)
        within = F.struct(
            *(scan.within(window).alias(name) for name, scan in scans.items())
        )
        # Small enough to broadcast: one row per slice of a hot key, so at most twice the number of boundaries.
        inherited = F.broadcast(self._inherited(scans))
        rows = lookup_join(
            self._rows.withColumn("_within", within),
            inherited,
            slice_key,
            nulls_match=True,
        )
        results = {
            name: scan.combine(F.col("_within")[name], F.col("_inherited")[name])
            for name, scan in scans.items()
        }
        return replace(
            self, _rows=rows.withColumns(results).drop("_within", "_inherited")
        )

    def _inherited(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.where(
                F.isnotnull("_slice")
                & any_of(scan.contributes for scan in scans.values())
            )
            .groupBy(*self._key, "_slice")
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        slices = self._cuts.select(
            *self._key, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_slice")
        )
        summaries = lookup_join(slices, summaries, slices.columns, nulls_match=True)
        window = Window.partitionBy(*self._key).orderBy("_slice")
        inherited = F.struct(
            *(
                scan.across(F.col(name), window).alias(name)
                for name, scan in scans.items()
            )
        )
        return summaries.select(*self._key, "_slice", inherited.alias("_inherited"))


def _find_slice_boundaries(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    max_slices: int,
    min_slice_rows: int,
) -> DataFrame | None:
    """Return the sorted ``order`` values that start a new slice per hot key, or None if there are no hot keys."""
    row_hash = F.xxhash64(*key, *order)
    sample_modulus = math.ceil(min_slice_rows / _SAMPLES_PER_SLICE)
    sample = rows.select(*key, *order).where(row_hash % sample_modulus == 0).persist()
    try:
        key_sizes = sample.groupBy(*key).agg(
            (F.count("*") * sample_modulus).alias("_size")
        )
        total_rows, max_key_rows = key_sizes.agg(F.sum("_size"), F.max("_size")).first()
        slice_rows = max(min_slice_rows, (total_rows or 0) // max_slices)
        if not max_key_rows or max_key_rows <= 2 * slice_rows:
            return None

        # Downsample to about _SAMPLES_PER_SLICE rows per slice, regardless of the input size.
        sample_modulus *= max(slice_rows // (sample_modulus * _SAMPLES_PER_SLICE), 1)
        row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        boundaries = (
            sample.where(row_hash % sample_modulus == 0)
            .distinct()
            .withColumn("_place", row_num)
            .where(F.col("_place") % (slice_rows // sample_modulus) == 0)
            .limit(max_slices)
            .groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        )
        return materialize(boundaries, "cuts")
    finally:
        sample.unpersist()


def _assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row, by binary search; null for unsliced keys."""
    rows = lookup_join(rows, F.broadcast(boundaries), key, nulls_match=True)
    rows = rows.withColumn("_passed", F.when(F.isnotnull("_cuts"), 0))
    # Unroll the search so that it stays in generated code, which reads the boundary array in place.
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col("_passed") + 2**bit
        should_advance = F.get("_cuts", candidate - 1) <= F.struct(*order)
        rows = rows.withColumn(
            "_passed", F.when(should_advance, candidate).otherwise(F.col("_passed"))
        )
    # Passing the result through a generator stops the optimizer from inlining all steps into later filters.
    return rows.withColumn("_slice", F.explode(F.array("_passed"))).drop(
        "_cuts", "_passed"
    )


def _offset_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in the slice.
    wrapped = F.named_struct(F.lit("value"), value)
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        contributes=F.lit(True),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda within, inherited: F.coalesce(within, inherited)["value"],
    )


def _aggregate_scan(
    value: Column | str,
    agg_fn: Callable,
    combine: Callable,
    rows: Callable,
    slices: Callable,
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(rows(window)),
        contributes=F.isnotnull(value),
        summary=lambda sort_key: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(slices(window)),
        combine=combine,
    )


def _null_safe_add(within: Column, inherited: Column) -> Column:
    return null_to_zero(within) + null_to_zero(inherited)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
