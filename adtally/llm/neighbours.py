"""Approximate nearest neighbours by cosine similarity: cross-polytope LSH with exact reranking.

Each vector is hashed to one bucket per table, and the number of buckets grows with the collection.
Each query probes several buckets per table. Queries and vectors are co-located in tiles of bounded
size, which compute exact cosine similarities and emit only each query's top k. The number of probes
is tuned against a brute-force search on a bounded sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.cross_polytope import CrossPolytopeHash
from adtally.llm.tasks import (
    Batches,
    map_batches,
    map_tiles,
    matrix_to_list_array,
    run_bounds,
)
from adtally.operators.joins import join_lookup_table
from adtally.sources.scratch import materialize

log = logging.getLogger(__name__)

# Query ids, vector ids and their cosine similarities.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Maximum number of elements in any temporary matrix within a task.
_MAX_MATRIX_CELLS = 1 << 22

# Upper bound on the rounding error of a matrix product; near-ties are resolved by rescoring each pair.
_ROUNDING_TOLERANCE = 1e-12


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vectors = df.select(F.col("vec_id").cast("bigint"), vector)
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two to avoid overflow."""
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k(partial_results: list[ScoredPairs], k: int) -> ScoredPairs:
    """Return the ``k`` highest-scoring distinct vector ids for each query."""
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    query_ids, vec_ids, scores = map(
        np.concatenate, zip(empty, *partial_results, strict=True)
    )
    order = np.lexsort((-scores, vec_ids, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    bounds = run_bounds(query_ids[order])
    order = order[np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]
    return query_ids[order], vec_ids[order], scores[order]


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[ScoredPairs]:
    """Yield each query's top ``k`` vectors by exact cosine. A pair scores the same in every tile."""
    if not len(vec_ids):
        return
    query_norms = np.linalg.norm(queries, axis=1)
    vec_norms = np.linalg.norm(vectors, axis=1)
    n_candidates = min(len(vec_ids), k + len(vec_ids) - len(np.unique(vec_ids)))
    chunk_size = max(1, _MAX_MATRIX_CELLS // vectors.size)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_scores = (
            queries[chunk] @ vectors.T / np.outer(query_norms[chunk], vec_norms)
        )
        not_self = query_ids[chunk, None] != vec_ids
        approx_scores[~not_self] = -np.inf
        cutoff = (
            np.partition(approx_scores, -n_candidates, axis=1)[:, [-n_candidates]]
            - _ROUNDING_TOLERANCE
        )
        query_idx, vec_idx = np.nonzero(not_self & (approx_scores >= cutoff))
        query_idx += start
        scores = (queries[query_idx] * vectors[vec_idx]).sum(axis=1) / (
            query_norms[query_idx] * vec_norms[vec_idx]
        )
        yield _top_k([(query_ids[query_idx], vec_ids[vec_idx], scores)], k)


def _scored_batch(partial_results: list[ScoredPairs], k: int) -> pa.RecordBatch:
    return pa.record_batch(
        [*_top_k(partial_results, k)], names=["query_id", "vec_id", "score"]
    )


def _rank_neighbours(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _with_buckets(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    chunk_size = max(1, _MAX_MATRIX_CELLS // (4 * probes * hasher.dimensions))

    def assign_buckets(batch: pa.RecordBatch) -> Batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = _normalize_rows(
                _to_scaled_matrix(chunk["embedding"], hasher.dimensions)
            )
            yield chunk.append_column(
                "buckets", matrix_to_list_array(hasher.buckets(unit_vectors, probes))
            )

    schema = f"vec_id bigint, embedding {dict(df.dtypes)['embedding']}, buckets array<bigint>"
    hashed = map_batches(df, assign_buckets, schema)
    return materialize(
        hashed.withColumn("salt", F.xxhash64(F.monotonically_increasing_id()))
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: all valid vectors with their buckets, and the hasher that assigned them."""

    entries: DataFrame
    hasher: CrossPolytopeHash

    def tune(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int
    ) -> tuple[int, float]:
        """Return the fewest probes per table that reach ``target_recall``, and the measured recall.

        Ground truth comes from a brute-force search of all vectors for up to ``sample_size`` queries.
        """
        dimensions = self.hasher.dimensions
        sample = (
            queries.orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(sample_size)
            .toArrow()
        )
        sample = sample.take(
            np.unique(sample["vec_id"].to_numpy(), return_index=True)[1]
        )
        query_ids = sample["vec_id"].to_numpy()
        query_matrix = _to_scaled_matrix(sample["embedding"], dimensions)

        def brute_force_search(batch: pa.RecordBatch) -> Batches:
            vec_ids = batch["vec_id"].to_numpy()
            vectors = _to_scaled_matrix(batch["embedding"], dimensions)
            yield _scored_batch(
                [*_rerank(query_ids, query_matrix, vec_ids, vectors, k)], k
            )

        vectors = self.entries.select("vec_id", "embedding")
        exact_neighbours = _rank_neighbours(
            map_batches(vectors, brute_force_search, _SCORED_SCHEMA), k
        )
        ground_truth = (
            join_lookup_table(self.entries, exact_neighbours, "vec_id", "inner")
            .groupBy("query_id", "vec_id")
            .agg(F.min("buckets"))
            .collect()
        )
        probes = 1
        while ground_truth:
            query_buckets = self.hasher.buckets(
                _normalize_rows(query_matrix), probes
            ).tolist()
            probed = dict(zip(query_ids.tolist(), map(set, query_buckets), strict=True))
            recall = np.mean(
                [
                    not probed[query_id].isdisjoint(buckets)
                    for query_id, _, buckets in ground_truth
                ]
            )
            if recall >= min(target_recall, 1):
                return probes, float(recall)
            probes = ceil(probes * 1.25)
        return probes, 1.0

    def visit(self, queries: DataFrame, k: int, tile_rows: int) -> DataFrame:
        """Probe each query's ``buckets`` and return its top ``k`` neighbours, ranked.

        Skewed buckets are salted into a grid of tiles, with vectors split along one axis and
        queries along the other, so that every pair in a bucket is still compared exactly once.
        """
        is_query = F.col("is_query")
        dimensions = self.hasher.dimensions
        bucket_entries = (
            self.entries.withColumn("is_query", F.lit(False))
            .unionByName(queries.withColumn("is_query", F.lit(True)))
            .select(
                "vec_id",
                "embedding",
                "salt",
                "is_query",
                F.explode("buckets").alias("bucket"),
            )
        )
        skewed_buckets = (
            bucket_entries.groupBy("bucket")
            .agg(
                F.ceil(F.count_if(~is_query) / tile_rows).alias("vector_parts"),
                F.ceil(F.count_if(is_query) / tile_rows).alias("query_parts"),
            )
            .filter("vector_parts > 1 OR query_parts > 1")
        )

        def explode_parts(n_parts: str, is_salted_side: Column) -> Column:
            n_parts = F.greatest(n_parts, F.lit(1))
            salted_part = F.array(F.pmod("salt", n_parts))
            all_parts = F.sequence(F.lit(0), n_parts - 1)
            return F.explode(F.when(is_salted_side, salted_part).otherwise(all_parts))

        def search_tiles(tiles: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
            ids = tiles["vec_id"].to_numpy()
            query_mask = tiles["is_query"].to_numpy()
            matrix = _to_scaled_matrix(tiles["embedding"], dimensions)
            scored = []
            for start, end in pairwise(bounds):
                tile_idx = np.arange(start, end)
                query_idx = tile_idx[query_mask[tile_idx]]
                vec_idx = tile_idx[~query_mask[tile_idx]]
                scored += _rerank(
                    ids[query_idx], matrix[query_idx], ids[vec_idx], matrix[vec_idx], k
                )
            return _scored_batch(scored, k)

        tiled = (
            join_lookup_table(bucket_entries, skewed_buckets, "bucket")
            .withColumn("vector_part", explode_parts("vector_parts", ~is_query))
            .withColumn("query_part", explode_parts("query_parts", is_query))
            .withColumn("tile", F.xxhash64("bucket", "vector_part", "query_part"))
            .select("tile", "vec_id", "embedding", "is_query")
        )
        return _rank_neighbours(map_tiles(tiled, search_tiles, _SCORED_SCHEMA), k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 200,
    n_tables: int = 8,
    bucket_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``
    and ``score``, the exact cosine similarity in double precision. Ties go to the smaller id, and a
    query never matches its own id. The search is tuned to ``target_recall`` on at most
    ``sample_size`` queries. Queries with fewer than ``k`` results fall back to an exhaustive
    search, so they return fewer than ``k`` only if the collection is too small.

    Rows are ignored if their id is null, or if their vector is null, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Rows that share an id are treated as one,
    using their best score. If either input is empty, the result is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = materialize(_filter_valid_vectors(queries))
    n_vectors, max_length = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dimensions = max(
        max_length or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    bits_per_polytope = (dimensions - 1).bit_length() + 1
    bits = max(bits_per_polytope, (n_vectors // bucket_rows).bit_length())
    hasher = CrossPolytopeHash(dimensions, bits, n_tables, seed)
    index = NeighbourIndex(_with_buckets(vectors, hasher, 1), hasher)
    probes, sample_recall = index.tune(queries, k, target_recall, sample_size)
    log.info(
        "%d probes per table reach a recall of %.3f on the sample",
        probes,
        sample_recall,
    )
    hashed_queries = _with_buckets(queries, hasher, probes)
    tile_rows = 2 * bucket_rows
    neighbours = materialize(index.visit(hashed_queries, k, tile_rows))
    complete_ids = neighbours.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete_queries = materialize(
        hashed_queries.drop("buckets").join(complete_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return neighbours
    first_table_buckets = F.sequence(
        F.lit(0).cast("bigint"), F.lit(hasher.buckets_per_table - 1)
    )
    fallback_neighbours = index.visit(
        incomplete_queries.withColumn("buckets", first_table_buckets), k, tile_rows
    )
    return _rank_neighbours(neighbours.union(fallback_neighbours), k)
