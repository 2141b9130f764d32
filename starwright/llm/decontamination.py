"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that is broadcast to the executors. Documents are scanned
within their partitions, so the corpus need not be shuffled.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import unpack_struct
from starwright.llm.suffix_automaton import SuffixAutomaton
from starwright.llm.words import Words, sizes_to_offsets
from starwright.llm.workers import make_batch_udf
from starwright.operators.relational import union_by_name
from starwright.sources.scratch import materialize, scratch_scope

# Matches the same words as `Words.ascii_folded`, to recover their offsets in the original text.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPAN = "struct<first_word: int, end_word: int, start: int, end: int>"
_RESULT_COLUMNS = ("n_words", "n_hit", "longest_match", "items", "spans")


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a ``benchmark`` with columns ``item_id`` and ``text``.

    Words are split on ASCII spaces, control characters and punctuation, and compared after lowercasing A to Z.
    An n-gram shared with an item is a leak if it has ``window`` words, or covers ``item_coverage`` of the item.

    Each automaton indexes about ``automaton_bytes`` of item text and uses roughly 80 times that in memory. A
    larger benchmark is sharded across several automata, with the same result; the corpus is scanned once per
    shard, and only the matches are materialized between scans.

    Null and empty texts have no words, in both documents and items. Items that share an id count as one, and an
    item with a null id is matched but not listed. Each document row is evaluated independently of its id.
    """

    benchmark: DataFrame
    window: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 2 * 2**20

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return all rows with these columns added or replaced.

        * ``n_words`` and ``n_hit``: the total word count and the number of words within leaks,
        * ``longest_match``: the word count of the longest match with an item that ends in a leak, or 0,
        * ``items``: the sorted ids of the leaked items,
        * ``spans``: the disjoint leaks in order, as zero-based, half-open word and character ranges.
        """
        results = {name: F.col("found")[name] for name in _RESULT_COLUMNS}
        return self._scan(docs, text_col).select(
            unpack_struct("row", docs.columns, results)
        )

    def remove(
        self, docs: DataFrame, text_col: str = "text", max_hit_share: float = 0.5
    ) -> DataFrame:
        """Remove leaks from ``text_col``, and drop rows in which they exceed ``max_hit_share`` of the words.

        Removing a span can join the surrounding words into a new leak. Modified texts are therefore rescanned
        and dropped if that has happened, so no returned text contains a leak.
        """
        n_hit = F.col("found.n_hit")
        df = self._scan(docs, text_col).where(
            (n_hit <= F.col("found.n_words") * max_hit_share) & ~F.col("found.rejoins")
        )
        cleaned_text = F.when(
            n_hit > 0, _remove_spans(F.col("row")[text_col], F.col("found.spans"))
        )
        df = df.select(F.col("row").alias("doc"), cleaned_text.alias("rest"))
        if self._parts > 1:
            # Only the last automaton has checked the cleaned texts. Materialize them to use one Python worker per task.
            df = (
                self._scan(materialize(df, "cut-texts"), "rest")
                .where(n_hit == 0)
                .select("row.*")
            )
        return df.select(
            unpack_struct(
                "doc",
                docs.columns,
                {text_col: F.coalesce("rest", F.col("doc")[text_col])},
            )
        )

    @cached_property
    def _items(self) -> DataFrame:
        return (
            self.benchmark.select("item_id", "text")
            .where(F.col("text") != "")
            .distinct()
        )

    @cached_property
    def _parts(self) -> int:
        return math.ceil(
            (self._items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / self.automaton_bytes
        )

    def _scan(self, docs: DataFrame, text_col: str) -> DataFrame:
        items, num_shards = self._items, self._parts
        schema = f"""n_words bigint, n_hit bigint, longest_match bigint, items array<{dict(items.dtypes)["item_id"]}>,
            spans array<{_SPAN}>, rejoins boolean"""
        df, text = docs.select(F.struct("*").alias("row")), F.col("row")[text_col]

        def scan_shard(shard: int, *prior_cols: str) -> Column:
            shard_items = items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ).toArrow()
            index = docs.sparkSession.sparkContext.broadcast(
                _ItemIndex(shard_items, self.window, self.item_coverage)
            )
            return make_batch_udf(lambda *columns: index.value.scan(*columns), schema)(
                text, *prior_cols
            ).alias("found")

        if num_shards == 1:
            return df.select("row", scan_shard(0))
        df = df.withColumn("digest", F.sha2(text, 256))
        with scratch_scope() as scope:
            shard_hits = (
                df.select("digest", scan_shard(i)).where("found.n_hit > 0")
                for i in range(1, num_shards)
            )
            prior_hits = union_by_name(
                materialize(hits.distinct(), "leaks") for hits in shard_hits
            ).groupBy("digest")
            prior_hits = scope.keep(
                prior_hits.agg(F.collect_list("found").alias("earlier")), "leaks"
            )
        return df.join(prior_hits, "digest", "left").select(
            "row", scan_shard(0, "earlier")
        )


class _ItemIndex:
    """A suffix automaton over one shard of benchmark items, with the vocabulary that encodes their words."""

    def __init__(self, items: pa.Table, window: int, coverage: float):
        words = Words.ascii_folded(items["text"].combine_chunks())
        sequences = (
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        )
        entries = (
            (item_id, codes, max(1, min(window, math.ceil(coverage * len(codes)))))
            for item_id, codes in zip(
                items["item_id"].to_pylist(), sequences, strict=False
            )
        )
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(entries, len(words.vocabulary))

    def scan(self, texts: pa.Array, prior_hits: pa.Array | None = None) -> dict:
        """Match each text against the indexed items, and merge in the ``prior_hits`` from other shards."""
        words = Words.ascii_folded(texts)
        ranges, windows = [[] for _ in texts], [set() for _ in texts]
        longest_match = [0] * len(texts)
        for row, offset, codes in self._known_runs(words):
            for end, match_length, state, window in self._automaton.matches(codes):
                ranges[row].append((offset + end - window, offset + end))
                windows[row].add((state, window))
                longest_match[row] = max(longest_match[row], match_length)
        items = [
            {item for window in matches for item in self._automaton.items_with(*window)}
            for matches in windows
        ]
        for row, hits in enumerate(
            [] if prior_hits is None else prior_hits.to_pylist()
        ):
            for hit in hits or []:
                ranges[row] += [
                    (span["first_word"], span["end_word"]) for span in hit["spans"]
                ]
                items[row].update(hit["items"])
                longest_match[row] = max(longest_match[row], hit["longest_match"])

        ranges = list(map(_merge_ranges, ranges))
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": [sum(end - start for start, end in leaks) for leaks in ranges],
            "longest_match": longest_match,
            "items": [sorted(item_ids - {None}) for item_ids in items],
            "spans": [
                _ranges_to_spans(texts[row].as_py(), leaks) if leaks else []
                for row, leaks in enumerate(ranges)
            ],
            "rejoins": self._rejoining(words, ranges),
        }

    def _rejoining(
        self, words: Words, ranges: list[list[tuple[int, int]]]
    ) -> list[bool]:
        """Return, for each text, whether removing its word ranges creates a new leak."""
        keep_mask = np.repeat(list(map(bool, ranges)), np.diff(words.bounds))
        for offset, leaks in zip(words.bounds[:-1], ranges, strict=True):
            for start, end in leaks:
                keep_mask[offset + start : offset + end] = False
        remaining = Words(
            words.vocabulary,
            words.codes[keep_mask],
            sizes_to_offsets(keep_mask)[words.bounds],
        )
        contaminated = {
            row
            for row, _, codes in self._known_runs(remaining)
            if any(self._automaton.matches(codes))
        }
        return [row in contaminated for row in range(len(ranges))]

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row index, word offset, codes) for each run of in-vocabulary words long enough to hold a window.

        An out-of-vocabulary word would reset the automaton to its initial state, so it ends a run.
        """
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        in_vocab = codes >= 0
        is_boundary = np.diff(in_vocab, prepend=False, append=False)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = in_vocab[boundaries[:-1]] & (
            np.diff(boundaries) >= self._automaton.shortest_window
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for row, start, end in zip(
            row_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            yield row, start - int(words.bounds[row]), codes[start:end].tolist()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _ranges_to_spans(
    text: str, ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    char_offsets = np.fromiter(
        (word.span() for word in _WORD.finditer(text)), (np.int32, 2)
    )
    return [
        (start, end, int(char_offsets[start, 0]), int(char_offsets[end - 1, 1]))
        for start, end in ranges
    ]


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.concat_ws(
        "",
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
    )
