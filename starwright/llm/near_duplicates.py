"""Near-duplicate document clustering using ProbMinHash LSH and exact verification.

1. Documents with identical weighted shingles are collapsed into one *node*.
2. Nodes whose signatures match in a band share an LSH *bucket*.
3. Each node is compared with the *hub* of each of its buckets: the member with the largest total bucket size.
   This resolves a group of near-duplicates with one comparison per member, regardless of group size.
4. If a bucket's members are not all linked to the same hub, the remaining comparisons run in bounded-size
   *tiles*. Each tile returns a spanning forest rather than all matching pairs. Buckets are never truncated.
5. The duplicate classes are the connected components of the verified edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.frames import (
    broadcast_if_small,
    prefilter_for_join,
    row_identity,
    with_group_aggregates,
)
from starwright.llm.probminhash import Shingles, meets_threshold
from starwright.llm.workers import make_batch_udf, to_list_array
from starwright.operators.graphs import label_components
from starwright.operators.relational import lookup_join, union_by_name
from starwright.sources.scratch import materialize, release, scratch_scope

# Minimum size counted per text when sizing blocks, which also bounds the number of texts per block.
_MIN_BYTES = 4096
# Sentinel class label for already connected nodes; never a valid node id.
_RESOLVED = -1


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Every link is verified exactly. A false negative occurs only if the texts match in none of the ``bands``; with
    the defaults, the probability is three in a million at the threshold. ``block_bytes`` is about half the amount
    of text that one task compares at a time.

    Null text is treated as empty, and a text without words matches only exact duplicates. Null ids sort first.
    Different texts with the same id are separate documents, ordered by hash. Empty input yields empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 2 * 2**20

    def classes(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``class_id`` (the smallest id in the class), ``class_size`` and ``kept`` for each row.

        Duplicate input rows are each counted and returned.
        """
        return self._classify(docs, key, text).select(
            F.col("doc.id").alias(key),
            F.col("first.id").alias("class_id"),
            "class_size",
            (F.col("doc") == F.col("first")).alias("kept"),
        )

    def drop(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate documents, keeping the row with the smallest id in each class and all of its columns."""
        doc_counts = (
            self._classify(docs, key, text)
            .where(F.col("class_size") > 1)
            .groupBy("doc", "first")
            .count()
        )
        is_first = F.col("doc") == F.col("first")
        duplicates = doc_counts.where(~is_first | (F.col("count") > 1)).select(
            "doc", is_first.alias("is_first")
        )
        duplicates = materialize(duplicates, "surplus")
        rows = docs.select(
            F.struct("*").alias("row"), row_identity(key, text).alias("doc")
        )
        deduplicated = rows.join(broadcast_if_small(duplicates), "doc", "anti")
        if not (repeated := duplicates.where("is_first")).isEmpty():
            representatives = (
                prefilter_for_join(rows, repeated, "doc")
                .dropDuplicates(["doc"])
                .join(repeated, "doc", "semi")
            )
            deduplicated = deduplicated.unionByName(representatives)
        return deduplicated.select("row.*")

    def _classify(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        texts = docs.select(
            row_identity(key, text).alias("doc"), F.col(text).alias("text")
        )
        with scratch_scope() as scope:
            doc_nodes = self._sketch(texts)
            buckets = _find_candidate_buckets(doc_nodes)
            texts = _get_candidate_texts(buckets, doc_nodes, texts)
            hub_links = materialize(self._hub_links(buckets, texts), "hub-links")
            pools = self._without_loners(
                _merge_unresolved_buckets(buckets, hub_links, texts), texts
            )
            edges = union_by_name(
                [hub_links.select("node", "other"), self._tile_links(pools, texts)]
            )
            labelled = label_components(
                doc_nodes.select("doc", "node"), "node", edges, "label"
            )
            labelled = scope.keep(labelled.drop("node"), "classes")
        return with_group_aggregates(
            labelled, "label", "doc", first=F.min("doc"), class_size=F.count("*")
        )

    def _sketch(self, texts: DataFrame) -> DataFrame:
        """Map each ``doc`` to its ``node``, populating ``bands`` on only one row per node."""

        def compute_sketches(batch: pa.Array) -> dict:
            shingles = Shingles.of(batch, self.shingle_words)
            keys = shingles.band_keys(self.bands, self.band_rows)
            return {
                "digest": shingles.digests(),
                "bands": to_list_array(
                    np.arange(len(batch) + 1) * self.bands, keys.ravel()
                ),
            }

        sketches = texts.select(
            "doc",
            make_batch_udf(compute_sketches, "digest binary, bands array<bigint>")(
                "text"
            ).alias("of"),
        )
        sketches = materialize(
            sketches.select(
                "doc", "of.*", F.monotonically_increasing_id().alias("row")
            ),
            "sketches",
        )
        doc_nodes = with_group_aggregates(sketches, "digest", "row", node=F.min("row"))
        bands = F.when(F.col("row") == F.col("node"), F.col("bands"))
        doc_nodes = materialize(
            doc_nodes.select("doc", "node", bands.alias("bands")), "nodes"
        )
        release(sketches)
        return doc_nodes

    def _hub_links(self, buckets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges from each ``node`` to its similar hubs (``other``), with the hub's priority (``standing``)."""

        def compute_similarities(node_texts: pa.Array, hub_texts: pa.Array) -> dict:
            encoded = (
                pa.concat_arrays([node_texts, hub_texts])
                .fill_null("")
                .dictionary_encode()
            )
            shingles = Shingles.of(encoded.dictionary, self.shingle_words)
            return {
                "similarity": list(
                    map(shingles.similarity, *encoded.indices.to_numpy().reshape(2, -1))
                )
            }

        pairs = (
            buckets.where(F.col("node") != F.col("hub"))
            .select("node", "hub", "standing")
            .distinct()
        )
        hubs = texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
        similarity = make_batch_udf(compute_similarities, "similarity double")(
            "text", "hub_text"
        )["similarity"]
        matches = (
            pairs.join(hubs, "hub")
            .join(texts, "node")
            .where(meets_threshold(similarity, self.threshold))
        )
        return matches.select("node", F.col("hub").alias("other"), "standing")

    def _without_loners(self, pools: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members of large pools that have too much unique shingle weight to match any other member.

        This keeps the cost linear for documents that only share a passage.
        """

        def compute_weighted_shingles(batch: pa.Array) -> dict:
            shingles = Shingles.of(batch, self.shingle_words)
            columns = {
                "shingle": shingles.hashes.view(np.int64),
                "weight": shingles.weights,
            }
            return {
                name: to_list_array(shingles.bounds, values)
                for name, values in columns.items()
            }

        block_counts = self._block_counts(pools)
        large_pools = materialize(
            block_counts.where(F.col("open_blocks") > 2).select("pool"), "large-pools"
        )
        if large_pools.isEmpty():
            return pools
        shingles = make_batch_udf(
            compute_weighted_shingles, "shingle array<bigint>, weight array<double>"
        )("text").alias("of")
        entries = (
            pools.join(large_pools, "pool")
            .join(texts, "node")
            .select("pool", "node", shingles)
        )
        entries = entries.select(
            "pool", "node", F.inline(F.arrays_zip("of.shingle", "of.weight"))
        )
        shingle_counts = entries.groupBy("pool", "shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        unique_weights = (
            shingle_counts.where(F.col("holders") == 1)
            .groupBy("pool", "node")
            .agg(F.sum("weight").alias("own"))
        )
        pruned_nodes = unique_weights.where(
            ~meets_threshold(1 - F.col("own"), self.threshold)
        )
        return materialize(pools.join(pruned_nodes, ["pool", "node"], "anti"), "pools")

    def _block_counts(self, pools: DataFrame) -> DataFrame:
        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / self.block_bytes
            )

        counts = count_blocks(~F.col("settled")).alias("open_blocks"), count_blocks(
            F.col("settled")
        ).alias("settled_blocks")
        return pools.groupBy("pool").agg(*counts).where(F.col("open_blocks") > 0)

    def _tile_links(self, pools: DataFrame, texts: DataFrame) -> DataFrame:
        """Find edges by comparing each block of unresolved nodes with itself and every other block in its pool."""

        def find_edges(tile: pa.Table) -> pa.Table:
            nodes, is_resolved, block, low, high = (
                tile[name].to_numpy()
                for name in ("node", "settled", "block", "low", "high")
            )
            shingles = Shingles.of(tile["text"].combine_chunks(), self.shingle_words)
            index_pairs = shingles.links(
                block == low,
                block == high,
                np.where(is_resolved, _RESOLVED, nodes),
                self.threshold,
            )
            edges = nodes[np.array(index_pairs, np.int64).reshape(-1, 2)]
            return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

        is_resolved = F.col("settled")
        unresolved_blocks = F.col("open_blocks")
        node_hash = F.xxhash64("node")
        block = F.when(
            is_resolved, unresolved_blocks + F.pmod(node_hash, "settled_blocks")
        ).otherwise(F.pmod(node_hash, unresolved_blocks))
        num_tiles = unresolved_blocks + F.when(is_resolved, 0).otherwise(
            F.col("settled_blocks")
        )
        tile_rows = lookup_join(
            pools, self._block_counts(pools), ["pool"], "inner"
        ).join(texts.drop("bytes"), "node")
        tile_rows = tile_rows.withColumn("block", block).withColumn(
            "met", F.explode(F.sequence(F.lit(0), num_tiles - 1))
        )
        tile_rows = tile_rows.withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        return tile_rows.groupBy("pool", "low", "high").applyInArrow(
            find_edges, "node bigint, other bigint"
        )


def _find_candidate_buckets(doc_nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` of each multi-node ``bucket``, with ``size``, ``hub`` and hub priority (``standing``)."""
    entries = doc_nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    bucket_sizes = materialize(bucket_sizes, "bucket-sizes")
    nodes = (
        prefilter_for_join(entries, bucket_sizes, "bucket")
        .join(bucket_sizes, "bucket")
        .groupBy("node")
    )
    nodes = nodes.agg(
        F.sum("size").alias("mates"),
        F.collect_list(F.struct("bucket", "size")).alias("buckets"),
    )
    entries = materialize(
        nodes.select("node", "mates", F.inline("buckets")), "bucket-entries"
    )
    hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("mates", "node")).alias("standing")
    )
    buckets = lookup_join(entries.drop("mates"), hubs, ["bucket"], "inner")
    return materialize(buckets.withColumn("hub", F.col("standing.node")), "buckets")


def _get_candidate_texts(
    buckets: DataFrame, doc_nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``text`` and ``bytes`` for every ``node`` that shares a bucket with another node."""
    candidates = doc_nodes.where(F.isnotnull("bands")).join(
        buckets.select("node").distinct(), "node", "semi"
    )
    candidates = materialize(candidates.select("doc", "node"), "wanted")
    candidate_texts = (
        prefilter_for_join(texts, candidates, "doc")
        .dropDuplicates(["doc"])
        .join(candidates, "doc")
    )
    size_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES))
    return materialize(
        candidate_texts.select("node", "text", size_bytes.alias("bytes")),
        "candidate-texts",
    )


def _merge_unresolved_buckets(
    buckets: DataFrame, hub_links: DataFrame, texts: DataFrame
) -> DataFrame:
    """Merge buckets that still have pairs to compare into one ``pool`` per hub cluster.

    A node's cluster (``camp``) is the highest-priority hub it matches, or the node itself if there is none. Nodes
    in the pool's own cluster are flagged ``settled``: they are already connected, so they do not need to be
    compared with each other.
    """
    clusters = hub_links.groupBy("node").agg(
        F.max_by("other", "standing").alias("camp")
    )
    entries = lookup_join(
        buckets.where(F.col("size") > 2), clusters, ["node"]
    ).withColumn("camp", F.coalesce("camp", "node"))
    bucket_status = entries.groupBy("bucket").agg(
        F.max(F.when(F.col("node") == F.col("hub"), F.col("camp"))).alias("pool"),
        (F.min("camp") != F.max("camp")).alias("is_divided"),
    )
    members = lookup_join(
        entries, bucket_status.where("is_divided"), ["bucket"], "inner"
    )
    members = members.select(
        "pool", "node", (F.col("camp") == F.col("pool")).alias("settled")
    ).distinct()
    return materialize(members.join(texts.drop("text"), "node"), "pools")
