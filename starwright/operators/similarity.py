"""Edit-distance similarity joins that avoid comparing all pairs.

If a string is split into k + 1 segments, k edits leave one of them intact and near its original position
(Li et al., "Pass-Join", VLDB 2011). Strings that share such a segment form a *block*, and only small blocks
are compared pairwise. An oversized block, such as all names that end in "Trading", is split recursively
on what remains of its strings after removing the shared segment and any common prefix and suffix.
No block is skipped, so the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.scratch import materialize, materialize_and_count

_COMPARISONS_PER_ROW = 16
_IDS_PER_TILE = 256


def find_similar_text_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the unique pairs of distinct ``text`` values within ``max_edits`` code point edits.

    The output columns are ``text``, ``other_text`` and ``edit_distance``.
    """
    # Each string is indexed once (`longer_by` is null) and used as a probe once per possible match length.
    length_diffs = F.array(
        F.lit(None).cast("int"), *(F.lit(diff) for diff in range(max_edits + 1))
    )
    df = (
        texts.select("text")
        .distinct()
        .select("text", F.explode(length_diffs).alias("longer_by"))
    )
    df = df.withColumn("rest", F.col("text")).withColumn(
        "block", _indexed_text_length().cast("bigint")
    )

    pair_dfs, oversized_row_count = [], True
    while oversized_row_count:
        blocks = _flag_oversized_blocks(
            _split_blocks(strip_common_affixes(df, "block", "rest"), max_edits),
            max_edits,
        )
        blocks, oversized_row_count = materialize_and_count(
            blocks, "blocks", F.col("crowded")
        )
        pair_dfs.append(
            _compare_within_blocks(blocks.where(~F.col("crowded")), max_edits)
        )
        df = blocks.where("crowded").distinct()
    return union_by_name(pair_dfs).distinct()


def find_similar_record_pairs(
    records: DataFrame, id_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Return ``low_id``, ``high_id`` and ``edit_distance`` for record pairs whose texts are within ``max_edits``.

    Only distinct texts are compared. Records that share a text are then paired in tiles of bounded
    size, so that even the pairs for a very frequent text are spread across many tasks.
    """
    records = materialize(
        records.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        "texts",
    )
    tile_counts = records.groupBy("text").agg(
        F.ceil(F.count("*") / _IDS_PER_TILE).alias("tiles")
    )
    tiles = (
        lookup_join(records, tile_counts, ["text"], "inner")
        .groupBy(
            "text", "tiles", F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("id").alias("ids"))
    )
    tiles = materialize(tiles, "tiles")
    duplicate_texts = (
        tiles.where((F.col("tiles") > 1) | (F.size("ids") > 1))
        .select("text")
        .distinct()
    )
    exact_matches = duplicate_texts.select(
        "text", F.col("text").alias("other_text"), F.lit(0).alias("edit_distance")
    )
    pairs = union_by_name([find_similar_text_pairs(records, max_edits), exact_matches])

    tiles_per_text = tiles.select("text", "tiles").distinct()
    for prefix in ("", "other_"):
        pairs = lookup_join(
            pairs,
            tiles_per_text.withColumnRenamed("text", f"{prefix}text"),
            [f"{prefix}text"],
        )
        pairs = pairs.withColumn(
            f"{prefix}tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        ).drop("tiles")
    for prefix in ("", "other_"):
        prefixed_tiles = tiles.select(
            *(F.col(name).alias(prefix + name) for name in ("text", "tile", "ids"))
        )
        pairs = pairs.join(prefixed_tiles, [f"{prefix}text", f"{prefix}tile"])
    return (
        pairs.withColumn("id", F.explode("ids"))
        .withColumn("other_id", F.explode("other_ids"))
        .where((F.col("edit_distance") > 0) | (F.col("id") < F.col("other_id")))
        .select(
            F.least("id", "other_id"), F.greatest("id", "other_id"), "edit_distance"
        )
        .toDF("low_id", "high_id", "edit_distance")
    )


def strip_common_affixes(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Strip each group's common prefix and suffix from ``text_col``, preserving edit distances within the group."""

    def common_prefix_length(texts: Column) -> Column:
        """Return the common prefix length of the lexicographic min and max, which is that of the whole group."""
        char_matches = F.zip_with(
            F.split(F.min(texts), ""),
            F.split(F.max(texts), ""),
            lambda a, b: a.eqNullSafe(b),
        )
        return F.array_position(F.array_append(char_matches, False), False) - 1

    min_length = F.min(F.length(text_col))
    prefix_length = F.least(common_prefix_length(F.col(text_col)), min_length)
    suffix_length = F.least(
        common_prefix_length(F.reverse(text_col)), min_length - prefix_length
    )
    affix_lengths = df.groupBy(group_col).agg(
        prefix_length.alias("_head"), suffix_length.alias("_tail")
    )
    stripped = F.substr(
        text_col,
        F.col("_head") + 1,
        F.length(text_col) - F.col("_head") - F.col("_tail"),
    )
    return (
        lookup_join(df, affix_lengths, [group_col])
        .withColumn(text_col, stripped)
        .drop("_head", "_tail")
    )


def _indexed_text_length() -> Column:
    """Return the length of the indexed strings in this row's block."""
    return F.length("rest") - F.coalesce("longer_by", F.lit(0))


def _split_blocks(df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to one block per candidate segment, and remove that segment from ``rest``."""
    num_segments = max_edits + 1
    # At least one intact segment has no more edits than segments before it, and likewise after it.
    candidates = [
        (segment, shift)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    candidate = F.inline(
        F.array(
            *(
                F.struct(F.lit(i).alias("piece"), F.lit(s).alias("shift"))
                for i, s in candidates
            )
        )
    )
    segment, shift = F.col("piece"), F.col("shift")
    is_valid_shift = F.coalesce(
        F.abs(F.col("longer_by") - shift) <= max_edits - segment, shift == 0
    )
    start = F.floor(segment * _indexed_text_length() / num_segments).cast("int") + shift
    end = (
        F.floor((segment + 1) * _indexed_text_length() / num_segments).cast("int")
        + shift
    )
    return (
        df.select("*", candidate)
        .where(
            is_valid_shift & (start >= 0) & (end >= start) & (end <= F.length("rest"))
        )
        .select(
            "text",
            "longer_by",
            F.xxhash64(
                "block", segment, F.substr("rest", start + 1, end - start)
            ).alias("block"),
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        )
    )


def _flag_oversized_blocks(df: DataFrame, max_edits: int) -> DataFrame:
    """Drop blocks with no candidate pairs other than self-matches, and flag those worth splitting again."""
    index_count = F.count_if(F.isnull("longer_by"))
    probe_count = F.count("longer_by")
    too_many_pairs = index_count.cast("double") * probe_count > _COMPARISONS_PER_ROW * (
        index_count + probe_count
    )
    block_flags = df.groupBy("block").agg(
        ((index_count > 0) & (probe_count > 1)).alias("useful"),
        (too_many_pairs & (F.min(_indexed_text_length()) > max_edits)).alias("crowded"),
    )
    return lookup_join(
        df, block_flags.where("useful").drop("useful"), ["block"], "inner"
    )


def _compare_within_blocks(blocks: DataFrame, max_edits: int) -> DataFrame:
    index_df = blocks.where(F.isnull("longer_by")).select("block", "text")
    probe_df = blocks.where(F.isnotnull("longer_by")).select(
        "block", F.col("text").alias("other_text")
    )
    length_diff = F.length("other_text") - F.length("text")
    return (
        index_df.join(probe_df, "block")
        .where(
            (length_diff > 0)
            | ((length_diff == 0) & (F.col("text") < F.col("other_text")))
        )
        .select(
            "text",
            "other_text",
            F.levenshtein("text", "other_text", max_edits).alias("edit_distance"),
        )
        .where(F.col("edit_distance") > 0)
    )
