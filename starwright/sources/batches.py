"""Incremental batch loading of staging tables in arrival order."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.store import Commit, Store
from starwright.sources.tables import Table

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class ArrivalWindow:
    """The range ``after < column <= until``. Bounds are stored as strings, and the lower bound is optional."""

    column: str
    after: str | None
    until: str | None
    rows_until: int

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this window, keeping rows with a null arrival value so that validation can reject them."""
        in_window = _has_arrived_by(df, self.column, self.until) & ~_has_arrived_by(
            df, self.column, self.after
        )
        return df.where(F.isnull(self.column) | in_window)

    def name(self) -> str:
        """Return a deterministic directory name for this window."""
        return re.sub(
            r"[ :.]", "-", f"{self.after or 'start'}_to_{self.until}_{self.rows_until}"
        )

    def progress(self) -> dict:
        """Return the state to record once this window is processed, for ``get_pending_windows`` to resume from."""
        return {"finished_until": self.until, "finished_rows": self.rows_until}


def get_pending_windows(
    df: DataFrame, column: str, batches: int, progress: dict
) -> list[ArrivalWindow]:
    """Split the range of ``column`` (a timestamp or sequence number) into equal windows; return the pending ones.

    If the row count up to the high-water mark differs from the recorded count, previously loaded data has
    changed and all windows are returned again, so processing must be idempotent. On a first run, an empty
    table yields one empty window so that the output is still created.
    """
    high_water_mark = progress.get("finished_until")
    is_processed = _has_arrived_by(df, column, high_water_mark)
    min_arrival, max_arrival, min_pending, processed_count = df.agg(
        F.min(column),
        F.max(column),
        F.min(F.when(~is_processed, F.col(column))),
        F.count_if(is_processed),
    ).first()
    if min_arrival is None:
        return [] if high_water_mark else [ArrivalWindow(column, None, None, 0)]
    if processed_count != progress.get("finished_rows", 0):
        high_water_mark, min_pending = None, min_arrival
    if min_pending is None:
        return []

    window_ends = [
        min_arrival + (max_arrival - min_arrival) * step // batches
        for step in range(1, batches + 1)
    ]
    window_ends = [str(end) for end in window_ends if end >= min_pending]
    counts = df.agg(
        *(F.count_if(_has_arrived_by(df, column, end)) for end in window_ends)
    ).first()
    bounds = pairwise([high_water_mark, *window_ends])
    return [
        ArrivalWindow(column, after, until, count)
        for (after, until), count in zip(bounds, counts, strict=True)
    ]


def load_in_batches(
    store: Store,
    table: Table,
    source: str,
    merge: Callable[[Commit, DataFrame], None],
    batches: int,
) -> None:
    """Validate and ``merge`` each pending batch of a table into ``store``, in ``loaded_at`` order.

    Each batch's writes and progress are committed atomically, so an interrupted load resumes
    at the first uncommitted batch.
    """
    df = table.check_columns(store.spark.read.parquet(table.path(source)))
    for window in get_pending_windows(df, "loaded_at", batches, store.progress):
        batch = table.check(window.select(df))
        with store.commit(**window.progress()) as commit:
            merge(commit, batch)


def _has_arrived_by(df: DataFrame, column: str, bound: str | None) -> Column:
    return (
        F.lit(False)
        if bound is None
        else F.col(column) <= F.lit(bound).cast(df.schema[column].dataType)
    )
