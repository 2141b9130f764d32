"""Exact deduplication by content-defined chunks, in built-in functions only.

A text is cut where its content says so, every distinct chunk gets an identifier that is verified against the
chunk itself, and the text becomes its *recipe*: the list of those identifiers. Texts are equal exactly when
their recipes are. A chunk crosses the network once, to be verified; after that only identifiers move.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.frames import (
    bind,
    broadcast_if_small,
    prefilter_for_join,
    with_group_aggregates,
)
from starwright.operators.relational import lookup_join
from starwright.sources.scratch import materialize, scratch_scope

# A phrase ends with a sentence or a line, or else after 256 characters.
_PHRASE_PATTERN = r"(?s)(?=.)[^.!?\n]{0,255}+.?"
_MAX_TO_MEAN_CHUNK_RATIO = 8


def content_defined_chunks(text: Column, mean_phrases: int = 16) -> Column:
    """Cut a text after every phrase whose hash is a multiple of ``mean_phrases``.

    Cuts depend on nearby content and not on positions, so an insertion changes only the chunks around it.
    No chunk has over eight times the mean number of phrases. An empty text has no chunks.
    """
    longest = mean_phrases * _MAX_TO_MEAN_CHUNK_RATIO

    def chunks(phrases: Column) -> Column:
        def cut_after(phrase: Column, index: Column) -> Column:
            return F.when(
                (F.hash(phrase) % mean_phrases == 0) | (index + 1 == F.size(phrases)),
                index + 1,
            )

        def between(start: Column, end: Column) -> Column:
            def chunk(first: Column) -> Column:
                places = F.sequence(first, F.least(first + longest, end) - 1)
                return F.concat_ws(
                    "", F.transform(places, lambda place: F.get(phrases, place))
                )

            return F.transform(F.sequence(start, end - 1, F.lit(longest)), chunk)

        def up_to(cuts: Column) -> Column:
            return F.transform(
                cuts,
                lambda end, index: between(
                    F.coalesce(F.get(cuts, index - 1), F.lit(0)), end
                ),
            )

        return F.flatten(bind(F.array_compact(F.transform(phrases, cut_after)), up_to))

    return bind(F.regexp_extract_all(text, F.lit(_PHRASE_PATTERN), 0), chunks)


@dataclass(frozen=True)
class ChunkedTexts:
    """Texts as ``recipes`` (``id``, ``sha256``, ``repeats``, ``recipe``) over ``chunks`` (``chunk_id``, ``chunk``).

    Input rows with the same id and text share one recipe row, and ``repeats`` counts them.
    """

    recipes: DataFrame
    chunks: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        mean_phrases: int = 16,
        hash_bits: int = 64,
    ) -> "ChunkedTexts":
        """Chunk all texts, null as empty.

        An identifier is a hash of ``hash_bits`` and a variant number. The number tells apart chunks whose
        hashes collide, as some will among billions, so results do not depend on the hash's width.
        """
        texts = docs.select(
            F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")
        )
        cut = texts.select(
            "id",
            F.sha2("text", 256).alias("sha256"),
            content_defined_chunks(F.col("text"), mean_phrases).alias("cut"),
        )
        pieces = cut.select(
            "id", "sha256", F.posexplode_outer("cut").alias("position", "chunk")
        )
        pieces = _with_chunk_id(
            pieces.withColumn("hash", F.shiftright(F.xxhash64("chunk"), 64 - hash_bits))
        )

        step = F.when(F.isnotnull("chunk"), F.struct("position", "chunk_id"))
        recipes = pieces.groupBy("id", "sha256").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("repeats"),
            F.sort_array(F.collect_set(step))["chunk_id"].alias("recipe"),
        )
        return cls(
            recipes,
            pieces.where(F.isnotnull("chunk")).select("chunk_id", "chunk").distinct(),
        )

    def restore(self) -> DataFrame:
        """Put the texts together again: ``id`` and ``text``, once per recipe."""
        steps = self.recipes.select(
            "id", "sha256", F.posexplode_outer("recipe").alias("position", "chunk_id")
        )
        in_order = F.sort_array(F.collect_list(F.struct("position", "chunk")))
        texts = lookup_join(steps, self.chunks, ["chunk_id"]).groupBy("id", "sha256")
        return texts.agg(F.concat_ws("", in_order["chunk"]).alias("text")).drop(
            "sha256"
        )


def find_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **chunking: int
) -> DataFrame:
    """Give every row its ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the largest id stays. A null text is empty, a null id ranks lowest, and a repeated row is
    counted and returned each time. Other columns are ignored, and no rows give no rows.
    """
    with scratch_scope() as scope:
        recipes = scope.keep(
            ChunkedTexts.of(docs, key, text, **chunking).recipes, "recipes"
        )
    groups = with_group_aggregates(
        recipes, "recipe", "id", keep_id=F.max("id"), group_size=F.sum("repeats")
    )
    return groups.withColumn(
        "_repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def _with_chunk_id(pieces: DataFrame) -> DataFrame:
    """Compare the chunks that share a ``hash`` byte by byte, and number those that differ."""
    contents = pieces.where(F.isnotnull("chunk")).select("hash", "chunk")
    collisions = contents.distinct().groupBy("hash").count().where(F.col("count") > 1)
    collisions = materialize(collisions.select("hash"), "collisions")
    if collisions.isEmpty():
        return pieces.withColumn(
            "chunk_id", F.struct("hash", F.lit(0).alias("variant"))
        )

    rivals = (
        prefilter_for_join(contents, collisions, "hash")
        .distinct()
        .join(collisions, "hash", "semi")
    )
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("chunk")) - 1
    variants = materialize(
        rivals.select("hash", F.sha2("chunk", 256).alias("proof"), variant.alias("n")),
        "variants",
    )
    proven = pieces.withColumn("proof", F.sha2("chunk", 256))
    numbered = proven.join(broadcast_if_small(variants), ["hash", "proof"], "left")
    return numbered.withColumn(
        "chunk_id", F.struct("hash", F.coalesce("n", F.lit(0)).alias("variant"))
    )
