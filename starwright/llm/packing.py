"""Packing token pieces into fixed-length sequences with little padding.

Implements shortest-pack-first histogram packing from Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). The packing plan is computed from the length histogram, so its size depends on the
sequence length rather than the corpus size. Pieces are then assigned to slots by their rank within each length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.frames import unpack_struct
from starwright.llm.tokens import TOKEN
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import materialize

# Number of hash buckets per piece length; each bucket is ranked independently.
_RANK_BUCKETS = 1024
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, first_offset bigint"


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``tokens`` tokens each, as ``runs`` of (piece length, repeats)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``repeats`` pieces of ``length`` appended.

        The new pieces must be no longer than any existing piece.
        """
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.tokens + length * repeats, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest sequences they fit in, starting new sequences as needed.

    Each length adds at most two patterns, so the result has at most ``2 * capacity`` patterns.
    """
    empty, patterns = Pattern(0, (), 0), []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                base, repeats = heapq.heappop(patterns), 1
                count = min(base.count, remaining)
                if count < base.count:
                    heapq.heappush(patterns, base._replace(count=base.count - count))
            else:
                base = empty
                repeats = min(capacity // length, remaining)
                count = remaining // repeats
            heapq.heappush(patterns, base.extended(length, repeats, count))
            remaining -= repeats * count
    return sorted(patterns, reverse=True)


def pack(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str], length: str = "length"
) -> DataFrame:
    """Add each piece's ``sequence_id`` (contiguous from 0) and its ``offset`` within that sequence.

    Assignment is determined by ``key_cols``, regardless of row order or partitioning; pieces with duplicate keys
    still get distinct slots. Existing columns with the output names are overwritten, and empty input yields
    empty output. Raises ``ValueError`` unless every length is between 1 and ``capacity``.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_RANK_BUCKETS)).alias("bucket")
    valid_length = (
        F.when(F.col(length).between(1, capacity), F.col(length))
        .cast("bigint")
        .alias("length")
    )
    rows = materialize(
        pieces.select(F.struct("*").alias("piece"), valid_length, bucket),
        "pieces",
        compression="zstd",
    )
    histogram = dict(rows.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        rows.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", rank_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        *(F.col("piece")[name] for name in key_cols)
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    ranked = rows.join(bucket_offsets, ["length", "bucket"]).withColumn("rank", rank)

    # Safe to broadcast: the capacity bounds both the number of patterns and the runs per pattern.
    slots = F.broadcast(
        create_literal_df(
            pieces.sparkSession,
            _assign_rank_ranges(shortest_pack_first(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )
    slot_index = F.col("rank") - F.col("first_rank")
    output_cols = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", slot_index, F.col("repeats")),
        "offset": F.col("first_offset")
        + slot_index % F.col("repeats") * F.col("length"),
    }
    assigned = ranked.join(slots, "length").where(
        (slot_index >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    return assigned.select(unpack_struct("piece", pieces.columns, output_cols))


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble packed pieces from ``tokenize_documents`` into one row per ``sequence_id``.

    ``ids`` has exactly ``capacity`` tokens, in the same encoding as the pieces. ``piece_lengths`` defines the
    attention boundaries; everything after the last piece is padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids, capacity * TOKEN.itemsize, F.lit(np.array(pad_id, TOKEN).tobytes())
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _assign_rank_ranges(patterns: Sequence[Pattern]) -> Iterator[tuple]:
    """Yield a ``_SLOT_SCHEMA`` row for each run of each pattern, with its assigned range of piece ranks."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count
