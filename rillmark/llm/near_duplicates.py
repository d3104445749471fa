"""Near-duplicate text clustering using ProbMinHash LSH banding and exact verification.

1. Exact duplicates are collapsed into one node before any comparison.
2. Nodes whose signatures match on an entire band share a bucket.
3. Each member is verified against its bucket's pivot. This resolves most buckets in linear time,
   regardless of their size.
4. In unresolved buckets, nodes with too much unique text are pruned by an exact bound, and the rest are
   verified against the node with the least. This resolves buckets caused by a shared passage.
5. The remaining buckets are searched exactly in tiles of bounded size, which emit only a spanning forest.

Bucket size is not capped, so the clusters are the connected components of all similar pairs that share a
bucket. Each step's output is materialised in the shared directory, so it survives executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from rillmark.llm import batches
from rillmark.llm.columns import null_to_empty, unique_column_name
from rillmark.llm.prob_minhash import Shingles, combine_hashes
from rillmark.llm.tables import store
from rillmark.operators.components import connected_components
from rillmark.operators.joins import join_lookup

# Shingles take many times the memory of their text.
_SHINGLE_BLOCK_BYTES = 1 << 20
# Minimum size counted for each text, which also bounds the number of texts in a tile.
_MIN_TEXT_BYTES = 1 << 10
# Tolerances for bounds and exact similarities, so that floating-point rounding never drops an edge.
_BOUND_SLACK, _EXACT_SLACK = 1e-4, 1e-9

Share = TypeVar("Share", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the LSH false negative rate is three in a million for a pair at the threshold, and
    below one in 10^12 at similarity 0.9. ``block_bytes`` is half the tile size and never affects results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_bytes: int = 1 << 20

    def holds(self, shingles: Shingles, left: int, right: int) -> bool:
        return shingles.similarity(left, right) >= self.threshold - _EXACT_SLACK

    def may_hold(self, p: Share, q: Share) -> Share:
        """Check whether the similarity upper bound reaches the threshold.

        Texts sharing at most fractions p and q of their weight have similarity at most 1 / (1/p + 1/q - 1).
        """
        return (p > 0) & (p * q >= (self.threshold - _BOUND_SLACK) * (p + q - p * q))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, ``class_id`` (the smallest key in its cluster) and ``class_size``.

    Matching ignores case and whitespace. Null, empty and blank texts form one cluster, and a text shorter
    than a shingle matches only texts with the same words. Repeated rows count as duplicates, null keys
    are treated like any other key, and all other columns are dropped.
    """
    sketches = _compute_sketches(docs, similarity, key, text)
    nodes = _cluster_texts(docs, sketches, similarity, text)
    clusters = nodes.groupBy("component").agg(
        F.min("key").alias("class_id"), F.sum("copies").alias("class_size")
    )
    labels = store(
        nodes.join(clusters, "component").select("digest", "class_id", "class_size"),
        "classes",
    )
    labelled = join_lookup(sketches.select("key", "digest"), labels, "digest")
    return labelled.select(col("key").alias(key), "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, unchanged: the one with the smallest key.

    Null keys sort last, and ties on the key are broken by a content hash.
    """

    def build_dedup_key(digest: Column, key_value: Column) -> Column:
        return concat(digest, to_json(array(key_value)).cast("binary"))

    nodes = _cluster_texts(
        docs, _compute_sketches(docs, similarity, key, text), similarity, text
    )
    canonical = nodes.groupBy("component").agg(
        F.min(struct(isnull("key"), "key", "digest")).alias("first")
    )
    dedup_col = unique_column_name(docs, "_row")
    rank_col = unique_column_name(docs, "_copy")
    canonical_keys = canonical.select(
        build_dedup_key(col("first.digest"), col("first.key")).alias(dedup_col)
    )

    content_hash = xxhash64(to_json(struct(docs.drop(text)["*"])))
    ranked = docs.withColumn(dedup_col, build_dedup_key(_digest(text), col(key)))
    ranked = ranked.withColumn(
        rank_col, row_number().over(Window.partitionBy(dedup_col).orderBy(content_hash))
    )
    return (
        ranked.where(col(rank_col) == 1)
        .join(canonical_keys, dedup_col, "left_semi")
        .drop(dedup_col, rank_col)
    )


def _digest(text: str) -> Column:
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return each row's ``key``, text ``digest``, LSH ``buckets`` and a unique ``node`` ID."""

    def compute_buckets(texts: pa.Array) -> pa.ListArray:
        signatures = Shingles.of(texts, similarity.shingle_words).signatures(
            similarity.bands * similarity.band_size
        )
        band_hashes = combine_hashes(
            signatures.reshape(len(texts), similarity.bands, -1),
            np.arange(similarity.bands),
        )
        return batches.to_list_array(
            band_hashes.view(np.int64).ravel(),
            np.arange(len(texts) + 1) * similarity.bands,
        )

    buckets = batches.map_text_blocks(
        text, "array<bigint>", compute_buckets, _SHINGLE_BLOCK_BYTES
    )
    sketches = docs.select(
        col(key).alias("key"), _digest(text).alias("digest"), buckets.alias("buckets")
    )
    return store(sketches.withColumn("node", monotonically_increasing_id()), "sketches")


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, text: str
) -> DataFrame:
    """Return one row per distinct text: its ``digest``, smallest ``key``, number of ``copies`` and ``component``."""
    nodes = sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    members = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n"))
        .where("n > 1")
    )
    candidate_pairs = members.join(store(pivots.drop("n"), "pivots"), "bucket").where(
        "node != pivot"
    )
    candidate_pairs = store(candidate_pairs, "followers")

    candidate_nodes = candidate_pairs.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_digests = nodes.join(candidate_nodes, "node", "left_semi").select(
        "digest", "node"
    )
    texts = docs.select(
        _digest(text).alias("digest"), batches.sanitize_text(text).alias("text")
    )
    texts = store(
        texts.dropDuplicates(["digest"])
        .join(candidate_digests, "digest")
        .select("node", "text"),
        "candidates",
    )

    components = connected_components(
        _link_to_pivots(candidate_pairs, texts, similarity)
    )
    unresolved = _filter_unresolved_buckets(candidate_pairs, components)
    if not unresolved.isEmpty():
        candidate_pairs = _reselect_pivots(unresolved, texts, similarity)
        components = _merge_components(
            components,
            _link_to_pivots(candidate_pairs.where("is_apart"), texts, similarity),
        )
        unresolved = _filter_unresolved_buckets(candidate_pairs, components)
    if not unresolved.isEmpty():
        components = _merge_components(
            components, _link_in_tiles(unresolved, texts, similarity)
        )
    return store(
        _with_components(nodes.drop("buckets"), components).drop("node"), "nodes"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    edges = store(edges, "links")
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _filter_unresolved_buckets(
    candidate_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the non-pivot members of buckets where they still span multiple components.

    Pivots are excluded because they have already been checked against every member.
    """
    members = _with_components(candidate_pairs.select("bucket", "node"), components)
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return store(
        members.join(
            store(unresolved.select("bucket"), "mixed"), "bucket", "left_semi"
        ),
        "undecided",
    )


def _reselect_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each bucket's new ``pivot`` by highest shared weight, and prune nodes by the similarity upper bound."""
    scored = store(
        members.join(
            _compute_shared_weights(members, texts, similarity), "node", "left"
        ).fillna(1.0),
        "shares",
    )
    pivots = store(
        scored.groupBy("bucket").agg(
            F.max(struct("shared", "node", "component")).alias("best")
        ),
        "pivots",
    )
    candidates = scored.join(pivots, "bucket").where(
        similarity.may_hold(col("shared"), col("best.shared"))
    )
    pairs = candidates.selectExpr(
        "bucket",
        "node",
        "best.node AS pivot",
        "component != best.component AS is_apart",
    )
    return store(pairs.where("node != pivot"), "followers")


def _link_to_pivots(
    candidate_pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (node, pivot) pairs that meet the threshold. Adaptive execution handles join skew on hot pivots."""

    def verify_pairs(
        pair_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pair_batches:
            for block in batches.get_block_slices(batch["text"], _SHINGLE_BLOCK_BYTES):
                sub_batch = batch[block]
                encoded = pa.concat_arrays(
                    [sub_batch["text"], sub_batch["pivot_text"]]
                ).dictionary_encode()
                shingles = Shingles.of(encoded.dictionary, similarity.shingle_words)
                indices = encoded.indices.to_numpy().reshape(2, -1)
                yield sub_batch.select(["node", "pivot"]).filter(
                    [similarity.holds(shingles, *pair) for pair in indices.T]
                )

    pairs = candidate_pairs.select("node", "pivot").distinct().join(texts, "node")
    return pairs.join(texts.toDF("pivot", "pivot_text"), "pivot").mapInArrow(
        verify_pairs, "node bigint, pivot bigint"
    )


def _compute_shared_weights(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the fraction of each node's shingle weight shared with other members, omitting fully shared nodes."""

    def explode_shingles(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block in batches.get_block_slices(batch["text"], _SHINGLE_BLOCK_BYTES):
                shingles = Shingles.of(batch["text"][block], similarity.shingle_words)
                parent_indices = shingles.owners
                yield pa.record_batch(
                    {
                        "shingle": shingles.hashes.view(np.int64),
                        "node": batch["node"][block].take(parent_indices),
                        "share": shingles.weights
                        / np.bincount(parent_indices, shingles.weights)[parent_indices],
                    }
                )

    shingles = texts.join(members.select("node"), "node", "left_semi").mapInArrow(
        explode_shingles, "shingle bigint, node bigint, share double"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    return (
        shingle_counts.where("holders = 1")
        .groupBy("node")
        .agg((1 - F.sum("share")).alias("shared"))
    )


def _link_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting all components that have similar members in the same bucket.

    Each bucket is partitioned into blocks, and a tile is a pair of blocks. The largest component gets
    dedicated blocks, which never need to be compared with each other.
    """
    size = least(
        greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)),
        lit(similarity.block_bytes),
    )
    member_sizes = members.join(texts.select("node", size.alias("size")), "node")
    component_sizes = member_sizes.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("main"),
        ceil(F.max("size") / similarity.block_bytes).alias("main_blocks"),
        ceil((F.sum("size") - F.max("size")) / similarity.block_bytes).alias(
            "other_blocks"
        ),
    )
    is_main = col("component") == col("main")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(is_main, other_blocks + pmod(node_hash, col("main_blocks"))).otherwise(
        pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), other_blocks + when(is_main, 0).otherwise(col("main_blocks")) - 1
    )
    tiles = (
        members.join(store(layouts.where(other_blocks > 0), "layouts"), "bucket")
        .join(texts, "node")
        .withColumns(
            {"block": block, "partner": explode(array_remove(paired_blocks, block))}
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "component", "text")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        search_tile, "node bigint, component bigint"
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the components of similar texts in a tile, returning one edge per merge.

    Exact similarity is computed only for pairs that share enough weight and aren't already connected.
    """
    shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
    overlap = shingles.shared_mass()
    labels = tile["component"].to_numpy().copy()
    edges = []
    for left in range(len(shingles)):
        is_candidate = similarity.may_hold(
            overlap[left, :left], overlap[:left, left]
        ) & (labels[:left] != labels[left])
        for right in np.flatnonzero(is_candidate):
            low, high = sorted((labels[left], labels[right]))
            if low != high and similarity.holds(shingles, left, right):
                edges.append((high, low))
                labels[labels == high] = low
    node, component = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "component": component})
