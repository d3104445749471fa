"""Exact top-k vector search with coarse-to-fine pruning based on segment statistics.

See Hwang et al., "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", CVPR 2012. Vectors
are split into segments, and each segment of n components is summarized by its mean and standard
deviation, both scaled by sqrt(n). The summaries preserve norms and never increase distances, so they
give a lower bound on the distance and an upper bound on the inner product. Finer segments tighten the bounds.

Query blocks are paired with candidate blocks in tiles of bounded size, and only each tile's top
matches are shuffled. The number of tiles grows with the product of the two input sizes, so tiles are
processed in sequential waves, and peak shuffle disk usage grows only with the sum of the input sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rillmark.llm import batches
from rillmark.llm.tables import store, materialize_sequentially
from rillmark.operators.ranking import RANK, top_n_per_group
from rillmark.operators.unions import union_all
from rillmark.plans.sizing import get_parallelism

Metric = Literal["inner_product", "squared_distance"]

# Batch sizes within a tile: queries and candidates per comparison, and pairs per exact scoring step.
_QUERY_STEP = 256
_CANDIDATE_STEP = 2048
_PAIR_STEP = 2048
# Bounds are relaxed by this fraction of the squared norms, so that rounding errors never prune a match.
_TOLERANCE = 1e-9
# If more than this fraction of pairs remain after pruning, a matrix product is faster than scoring each pair.
_DENSITY_THRESHOLD = 1 / 32
# Tiles per wave, as a multiple of the input block count or the task count, whichever is larger.
_WAVE_TILES = 2


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    exclude_self: bool = False,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` best candidates per query, with columns ``query_id``, ``rank``, the key and ``score``.

    Candidates are ranked by highest inner product or lowest squared distance, with ties broken by the
    smaller key. Integer vectors get exact integer scores, clamped to the 64-bit range. Shorter vectors
    are zero-padded. Rows with a null key or vector, or with a null or non-finite component, are ignored.
    Duplicate query rows are deduplicated; duplicate candidate rows are ranked separately.
    ``exclude_self`` skips candidates with the same key as the query. Each block holds about
    ``block_values`` vector components. All other input columns are dropped.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive, and the metric inner_product or squared_distance"
        )
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integral else "double"
    queries, candidates = (
        _deduplicate_vectors(df, key_col, vector_col, element_type)
        for df in (queries, candidates)
    )
    num_query_blocks = _block_count(queries, block_values)
    num_candidate_blocks = _block_count(candidates, block_values)
    schema = f"query_id {queries.dtypes[0][1]}, row_hash bigint, key {candidates.dtypes[0][1]}, score {element_type}"
    by_score = desc("score") if metric == "inner_product" else asc("score")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _TileSearch(k, metric, exclude_self).run(query_table, candidate_table)

    def search_wave(wave: range) -> DataFrame:
        query_block = pmod("row_hash", num_query_blocks)
        candidate_block = pmod("row_hash", num_candidate_blocks)
        wave_queries = queries.where(query_block.between(wave[0], wave[-1]))
        query_groups = _group_by_tile(
            wave_queries, query_block, _explode_block_range(range(num_candidate_blocks))
        )
        matches = query_groups.cogroup(
            _group_by_tile(candidates, _explode_block_range(wave), candidate_block)
        ).applyInArrow(search_tile, schema)
        top_matches = top_n_per_group(
            matches, ["query_id", "row_hash"], [by_score, "key"], k
        )
        return top_matches.select(
            "query_id", col(RANK).alias("rank"), col("key").alias(key_col), "score"
        )

    *earlier_waves, last_wave = plan_waves(
        num_query_blocks, num_candidate_blocks, get_parallelism(queries.sparkSession)
    )
    return union_all(
        search_wave(last_wave),
        materialize_sequentially(
            queries.sparkSession, map(search_wave, earlier_waves), "neighbours"
        ),
    )


def plan_waves(
    num_query_blocks: int, num_candidate_blocks: int, tasks: int
) -> list[range]:
    """Split the query blocks into waves: consecutive ranges that are each searched against all candidates."""
    step = (
        _WAVE_TILES
        * max(num_query_blocks + num_candidate_blocks, tasks)
        // num_candidate_blocks
    )
    return [
        range(start, min(start + step, num_query_blocks))
        for start in range(0, num_query_blocks, step)
    ]


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def summarize(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Split vectors into roughly equal segments and return each segment's scaled mean and standard deviation."""
    starts = np.linspace(0, vectors.shape[1], num_segments, endpoint=False).astype(int)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def _deduplicate_vectors(
    df: DataFrame, key_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return the distinct valid rows with a ``count``. Duplicates would all hash to one block and cause skew."""
    vectors_df = df.select(
        col(key_col).alias("key"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    distinct_df = (
        vectors_df.where(col("key").isNotNull() & is_valid_vector(col("vector")))
        .groupBy("key", "vector")
        .count()
    )
    return store(
        distinct_df.withColumn("row_hash", xxhash64("key", "vector")), "vectors"
    )


def _explode_block_range(blocks: range) -> Column:
    return explode(sequence(lit(blocks[0]).cast("bigint"), lit(blocks[-1])))


def _group_by_tile(
    df: DataFrame, query_block: Column, candidate_block: Column
) -> GroupedData:
    tile_cols = {"query_block": query_block, "candidate_block": candidate_block}
    return df.withColumns(tile_cols).groupBy(*tile_cols)


def _block_count(df: DataFrame, block_values: int) -> int:
    (total_values,) = df.agg(F.sum(size("vector") + 1)).first()
    return (total_values or 0) // block_values + 1


@dataclass(frozen=True)
class _Vectors:
    """A matrix of vectors with their squared norms and their segment summaries at each resolution."""

    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, vectors: pa.ListArray, dim: int) -> _Vectors:
        flat = vectors.flatten().to_numpy()
        values = np.zeros((len(vectors), dim), flat.dtype)
        values[np.arange(dim) < batches.list_lengths(vectors)[:, None]] = flat
        resolutions = sorted({-(-dim // segment_size) for segment_size in (32, 8, 2)})
        return cls(
            values,
            np.square(values, dtype=float).sum(axis=1),
            [summarize(values, n) for n in resolutions],
        )


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search within one tile. Maximizes similarity (*merit*): inner product or negative squared distance."""

    k: int
    metric: Metric
    exclude_self: bool

    def run(self, query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("key")
        candidate_table = candidate_table.take(
            np.repeat(
                np.arange(len(candidate_table)),
                np.minimum(candidate_table["count"].to_numpy(), self.k),
            )
        )
        vector_arrays = [
            table["vector"].combine_chunks() for table in (query_table, candidate_table)
        ]
        dim = max(
            batches.list_lengths(vectors).max(initial=1) for vectors in vector_arrays
        )
        queries, candidates = (_Vectors.of(vectors, dim) for vectors in vector_arrays)
        keys = [table["key"].to_numpy() for table in (query_table, candidate_table)]
        query_batches = np.array_split(
            np.arange(len(query_table)), len(query_table) // _QUERY_STEP + 1
        )
        results = [
            self._scan(query_batch, queries, candidates, *keys)
            for query_batch in query_batches
        ]
        query_idx, candidate_idx, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": query_table["key"].take(query_idx),
                "row_hash": query_table["row_hash"].take(query_idx),
                "key": candidate_table["key"].take(candidate_idx),
                "score": scores if self.metric == "inner_product" else -scores,
            }
        )

    def _scan(
        self,
        query_batch: np.ndarray,
        queries: _Vectors,
        candidates: _Vectors,
        query_keys: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, candidate indices and similarity scores of the top matches.

        Candidate batches start small to raise the pruning thresholds before the larger batches run.
        """
        best = np.empty(0, int), np.empty(0, int), np.empty(0, queries.values.dtype)
        thresholds = np.full(len(query_keys), -np.inf)
        offset = 0
        while offset < len(keys):
            candidate_batch = np.arange(
                offset,
                min(offset + min(offset + self.k + 1, _CANDIDATE_STEP), len(keys)),
            )
            query_idx, candidate_idx = self._survivors(
                query_batch, candidate_batch, queries, candidates, thresholds
            )
            scores = self._merits(queries, query_idx, candidates, candidate_idx)
            is_eligible = scores >= thresholds[query_idx]
            if self.exclude_self:
                is_eligible &= query_keys[query_idx] != keys[candidate_idx]

            query_idx, candidate_idx, scores = (
                np.append(old, new[is_eligible])
                for old, new in zip(best, (query_idx, candidate_idx, scores))
            )
            order = np.lexsort((candidate_idx, -scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top = order[rank < self.k]
            kth = order[rank == self.k - 1]
            best, thresholds[query_idx[kth]] = (
                query_idx[top],
                candidate_idx[top],
                scores[top],
            ), scores[kth]
            offset += len(candidate_batch)
        return best

    def _survivors(
        self,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        queries: _Vectors,
        candidates: _Vectors,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose upper bound meets the query's threshold at every level, pruning after each."""

        def meets_threshold(
            query_matrix: np.ndarray, candidate_matrix: np.ndarray
        ) -> np.ndarray:
            bound = np.matmul(
                query_matrix[query_idx], candidate_matrix[candidate_idx].T, dtype=float
            )
            query_norms = queries.norms[query_idx, None]
            candidate_norms = candidates.norms[candidate_idx]
            if self.metric == "squared_distance":
                bound = 2 * bound - query_norms - candidate_norms
            return bound >= thresholds[query_idx, None] - _TOLERANCE * (
                query_norms + candidate_norms.max(initial=0)
            )

        mask = np.ones((len(query_idx), len(candidate_idx)), bool)
        for summaries in zip(queries.levels, candidates.levels):
            mask &= meets_threshold(*summaries)
            rows, columns = mask.any(axis=1), mask.any(axis=0)
            query_idx, candidate_idx, mask = (
                query_idx[rows],
                candidate_idx[columns],
                mask[rows].compress(columns, axis=1),
            )
        if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
            mask &= meets_threshold(queries.values, candidates.values)
        rows, columns = np.nonzero(mask)
        return query_idx[rows], candidate_idx[columns]

    def _merits(
        self,
        queries: _Vectors,
        query_idx: np.ndarray,
        candidates: _Vectors,
        candidate_idx: np.ndarray,
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), queries.values.dtype)
        int64_max = np.iinfo(np.int64).max
        for start in range(0, len(query_idx), _PAIR_STEP):
            batch = slice(start, start + _PAIR_STEP)
            left = queries.values[query_idx[batch]]
            right = candidates.values[candidate_idx[batch]]
            scores[batch] = self._merit(left, right)
            magnitude_bound = (
                2
                * (
                    queries.norms[query_idx[batch]]
                    + candidates.norms[candidate_idx[batch]]
                ).max()
            )
            if scores.dtype.kind == "i" and magnitude_bound >= int64_max:
                approx = self._merit(left.astype(float), right.astype(float))
                scores[batch] = np.where(
                    np.abs(approx) < int64_max,
                    scores[batch],
                    np.sign(approx).astype(int) * int64_max,
                )
        return scores

    def _merit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.metric == "squared_distance":
            left, right = left - right, right - left
        return np.einsum("ij,ij->i", left, right)
