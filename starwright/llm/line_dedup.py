"""Removing lines that repeat an earlier line exactly or within a few edits, in built-in functions only.

Similar lines are found by the partition scheme of Li et al., "Pass-Join" (2011): of ``max_edits + 1`` disjoint
segments of a line, the edits leave one intact, and a similar line has it in nearly the same place. Only lines
that meet another in this index travel as text, and pairs of lines never become rows. Where very many lines
share a segment, as those of one template do, it is cut out and they are indexed again by the rest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.edit_distance import bigram_parities, within_edit_distance
from starwright.llm.frames import prefilter_for_join, row_identity, unpack_struct
from starwright.operators.relational import lookup_join, union_by_name
from starwright.operators.similarity import strip_common_affixes
from starwright.sources.scratch import materialize, materialize_and_count, scratch_scope

BUCKET_SPLIT_THRESHOLD = 500
_MAX_SUPPORTED_EDITS = 15
# Segment widths keep this many binary digits, so that lines of similar length mostly share an index.
_WIDTH_DIGITS = 3
_LINE_COLUMNS = ("place", "line", "length", "parities")


def deduplicate_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_edits: int = 2,
    min_length: int = 20,
    crowded_bucket: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return all rows with repeated lines taken out of ``text``, adding ``n_lines`` and ``n_removed``.

    Lines end at a line feed and are ordered by id, null first, and then by position. A line goes if an earlier
    one, removed or not, is equal to it, or if both have ``min_length`` characters and are at most ``max_edits``
    apart. Blank lines always stay and are not counted. ``crowded_bucket`` affects only the speed.

    A null text stays null. Different texts under one id are ordered by their hash, while a repeated row is
    one document and gets the same result each time. Columns named like a result are replaced.
    """
    if not 0 <= max_edits <= _MAX_SUPPORTED_EDITS or min_length <= max_edits:
        raise ValueError(
            f"max_edits must lie between 0 and {_MAX_SUPPORTED_EDITS}, and below min_length"
        )
    rows = docs.select(F.struct("*").alias("row"), row_identity(key, text).alias("doc"))
    lines = _explode_lines(
        docs.select(row_identity(key, text).alias("doc"), F.col(text).alias("text"))
    )
    with scratch_scope() as scope:
        firsts = materialize(
            _first_occurrences(lines, max_edits, min_length), "distinct-lines"
        )
        entries = _get_candidate_entries(firsts, lines, max_edits)
        echoes = _find_near_duplicate_lines(
            _split_oversized_buckets(entries, max_edits, crowded_bucket), max_edits
        )
        novel = firsts.join(echoes, "place", "anti").groupBy("place.doc")
        novel = scope.keep(
            novel.agg(F.collect_list("place.line_no").alias("novel")), "novel-lines"
        )

    rows = lookup_join(rows, novel, ["doc"]).withColumns(
        {
            "lines": F.split(F.col("row")[text], "\n"),
            "novel": F.coalesce("novel", F.array()),
        }
    )
    blanks = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(_is_blank(line), line_no))
    )
    staying = F.transform(
        F.sort_array(F.concat("novel", "blanks")),
        lambda line_no: F.get("lines", line_no),
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blanks"), F.lit(0)).cast(
        "bigint"
    )
    results = {
        text: F.when(F.isnotnull("lines"), F.concat_ws("\n", staying)),
        "n_lines": n_lines,
        "n_removed": n_lines - F.array_size("novel"),
    }
    return rows.withColumn("blanks", blanks).select(
        unpack_struct("row", docs.columns, results)
    )


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(~_is_blank(F.col("line"))).select(
        F.struct("doc", "line_no").alias("place"), "line"
    )


def _build_probes(
    length: Column, max_edits: int, describe: Callable[[Column, Column, Column], Column]
) -> Column:
    """An array that ``describe``s by (segment number, start, width) each substring to look up for a text.

    The first ``max_edits + 1`` are its own segments, under which it is also indexed. Some intact segment has at
    most as many edits before it as segments, and likewise after it. So segment i has moved by at most i
    characters, and the last one not at all if it is measured from the end. There is one index per width, and the
    lengths within reach on either side of a text add at most one width each.
    """

    def width_at(some_length: Column) -> Column:
        even = (F.greatest(some_length, F.lit(0)) / (max_edits + 1)).cast("int")
        spare_digits = F.greatest(
            F.log2(even + 0.5).cast("int") + 1 - _WIDTH_DIGITS, F.lit(0)
        )
        return even.bitwiseAND(F.call_function("shiftleft", F.lit(-1), spare_digits))

    def of_width(width: Column) -> Column:
        own = [(segment, segment * width + 1) for segment in range(max_edits)] + [
            (max_edits, length - width + 1)
        ]
        moved = [
            (no, start + shift)
            for no, start in own[:-1]
            for shift in range(-no, no + 1)
            if shift
        ]
        return F.array(
            *(describe(F.lit(no), start, width) for no, start in own + moved)
        )

    # Written out once per width, this would become a method too long for the JVM to compile.
    widths = F.array(*map(width_at, [length, length - max_edits, length + max_edits]))
    return F.flatten(F.transform(F.array_distinct(widths), of_width))


def _cut(segment: Column, start: Column, width: Column) -> Column:
    return F.struct(
        segment.alias("segment"), start.alias("start"), width.alias("width")
    )


def _remove_segment(text: str) -> Column:
    return F.concat(
        F.left(text, F.col("cut.start") - 1),
        F.substr(text, F.col("cut.start") + F.col("cut.width")),
    )


def _first_occurrences(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """One row per distinct line, known by a 128-bit digest, with its first ``place`` and the ``keys`` it probes."""
    length = F.col("length")

    def keys_from(column: str) -> Column:
        return _build_probes(
            length,
            max_edits,
            lambda no, start, width: F.xxhash64(no, F.substring(column, start, width)),
        )

    # Text hashes like its bytes, and those can be cut without counting characters if it is all ASCII.
    keys = F.when(F.octet_length("line") == length, keys_from("bytes")).otherwise(
        keys_from("line")
    )
    lines = lines.withColumns(
        {"length": F.length("line"), "bytes": F.col("line").cast("binary")}
    )
    digest = [
        F.xxhash64(F.lit(half), "line").alias(f"digest_{half}") for half in range(2)
    ]
    copies = lines.select(
        *digest, "place", F.when(length >= min_length, keys).alias("keys")
    )
    firsts = copies.groupBy("digest_0", "digest_1").agg(
        F.min("place").alias("place"), F.first("keys").alias("keys")
    )
    return firsts.select("place", "keys")


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """The ``size`` of each ``bucket`` in which an ``indexed`` entry meets another."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bool_or("indexed").alias("found")
    )
    return buckets.where(F.col("found") & (F.col("size") > 1)).drop("found")


def _get_candidate_entries(
    firsts: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """The entries of shared buckets, now with their ``line`` and the ``rest`` of it beside the shared segment."""
    entries = firsts.select("place", F.posexplode("keys").alias("probe_no", "bucket"))
    entries = entries.withColumn("indexed", F.col("probe_no") <= max_edits)
    buckets = materialize(_find_candidate_buckets(entries), "line-buckets")
    met = (
        prefilter_for_join(entries, buckets, "bucket")
        .join(buckets, "bucket")
        .groupBy("place")
    )
    met = met.agg(
        F.collect_list(F.struct("bucket", "size", "indexed", "probe_no")).alias(
            "entries"
        )
    )
    met = materialize(met, "met-lines")
    texts = prefilter_for_join(lines, met, "place").join(met, "place")
    texts = texts.withColumns(
        {"length": F.length("line"), "parities": bigram_parities(F.col("line"))}
    )
    entries = materialize(texts, "candidate-lines").select(
        *_LINE_COLUMNS, F.inline("entries")
    )
    entries = entries.withColumn(
        "cut", F.get(_build_probes(F.col("length"), max_edits, _cut), "probe_no")
    )
    return entries.select(
        *_LINE_COLUMNS,
        "bucket",
        "size",
        "indexed",
        _remove_segment("line").alias("rest"),
    )


def _split_oversized_buckets(
    entries: DataFrame, max_edits: int, limit: int
) -> DataFrame:
    """Divide the buckets of over ``limit`` entries again and again. No pair of similar lines is parted.

    A division copies entries, so the limit doubles each time. That ends the work on variants of one line, which
    keep sharing most segments, long before their copies would cost more than comparing them.
    """
    done, is_crowded = [], F.col("size") > limit
    crowded_entries = entries.where(is_crowded).count()
    while crowded_entries:
        done.append(entries.where(~is_crowded))
        divided = _split_buckets(entries.where(is_crowded), max_edits)
        limit = 2 * limit
        is_crowded = F.col("size") > limit
        entries, crowded_entries = materialize_and_count(
            divided, "line-entries", is_crowded
        )
    return union_by_name([*done, entries])


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Index the rests within each bucket, less the start and end that all of them have in common."""
    entries = strip_common_affixes(entries, "bucket", "rest")
    cuts = F.posexplode(_build_probes(F.length("rest"), max_edits, _cut)).alias(
        "probe_no", "cut"
    )
    entries = entries.select("*", cuts).select(
        *_LINE_COLUMNS,
        F.xxhash64(
            "bucket", "cut.segment", F.substring("rest", "cut.start", "cut.width")
        ).alias("bucket"),
        (F.col("indexed") & (F.col("probe_no") <= max_edits)).alias("indexed"),
        _remove_segment("rest").alias("rest"),
    )
    entries = entries.groupBy(*_LINE_COLUMNS, "bucket", "rest").agg(
        F.bool_or("indexed").alias("indexed")
    )
    return lookup_join(entries, _find_candidate_buckets(entries), ["bucket"], "inner")


def _find_near_duplicate_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """The ``place`` of lines within ``max_edits`` of an earlier one; the join stops at an entry's first match."""
    surplus = F.abs(F.col("later.length") - F.col("earlier.length"))
    flipped = F.bit_count(F.col("later.parities").bitwiseXOR(F.col("earlier.parities")))
    plausible = (surplus <= max_edits) & (flipped + surplus <= 4 * max_edits)
    similar = F.when(
        plausible & (F.col("earlier.place") < F.col("later.place")),
        within_edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits),
    )
    index = entries.where("indexed").alias("earlier")
    same_bucket = F.col("later.bucket") == F.col("earlier.bucket")
    return (
        entries.alias("later")
        .join(index, same_bucket & similar, "semi")
        .select("place")
    )
