"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import with_columns_computed_once
from saltwing.llm.arrays import (
    flatten_lists,
    group_indices_by_key,
    sizes_to_segment_ids,
)
from saltwing.llm.inputs import prepare_vectors

# Target number of postings per task for each side (queries and candidates).
TILE_POSTINGS = 2_000_000

# Score matrix dimensions, chosen to fit in the CPU cache.
_CANDIDATE_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 256

# Inner products of vectors below this squared norm cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**62

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise_vectors(
    df: DataFrame,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantise dense vectors into sparse rows (`vec_id`, `terms`, `weights`), mapping each x to floor(scale * x).

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm large
    enough to overflow an int64 score. Zero and empty vectors are kept with no terms. Rows are deduplicated by id,
    keeping the maximum vector.
    """
    vectors = prepare_vectors(df, id_col, vector_col).dropna()
    scaled = with_columns_computed_once(
        vectors,
        dense=F.transform("vector", lambda x: F.floor(x.cast("double") * scale)),
    )
    dense = F.col("dense")
    squared_norm = F.aggregate(
        dense, F.lit(0.0), lambda acc, weight: acc + weight.cast("double") * weight
    )
    return scaled.where(squared_norm < _MAX_SQUARED_NORM).select(
        "vec_id",
        F.array_compact(
            F.transform(dense, lambda weight, term: F.when(weight != 0, term))
        ).alias("terms"),
        F.array_remove(dense, 0).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    tile_postings: int = TILE_POSTINGS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs use the sparse format of `quantise_vectors` and are read twice. Every candidate is scored, and scores 0
    if it shares no term with the query. Ties are broken by ascending id. `skip_own` excludes self-matches by id.
    The result is empty if either input is empty.

    Queries are partitioned into blocks and candidates into shards. Each task scores one tile (a block against a
    shard), so neither input has to fit in memory. Only each tile's top hits are passed to the final merge.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    min_partitions = math.isqrt(
        4 * queries.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks, num_shards = (
        max(min_partitions, math.ceil(_count_postings(df) / tile_postings))
        for df in (queries, candidates)
    )
    tiled_queries = queries.select(
        "vec_id",
        "terms",
        "weights",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    tiled_candidates = candidates.select(
        "vec_id",
        "terms",
        "weights",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(block, shard, k + skip_own), _HITS_SCHEMA
        )

    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_candidates.groupBy("block", "shard")
    )
    hits = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    hits = hits.where("query_id != vec_id") if skip_own else hits
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _count_postings(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


class _InvertedIndex(NamedTuple):
    """An index over a batch of sparse vectors, mapping each term to its row positions and weights."""

    ids: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]
    greatest_length: float


def _build_indexes(vectors: pa.Table, batch_size: int) -> Iterator[_InvertedIndex]:
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        sizes, terms = flatten_lists(batch["terms"])
        weights, positions = flatten_lists(batch["weights"])[1], sizes_to_segment_ids(
            sizes
        )
        postings = {
            term: (positions[indices], weights[indices])
            for term, indices in group_indices_by_key(terms)
        }
        squared_norms = np.bincount(positions, weights.astype(float) ** 2)
        yield _InvertedIndex(
            batch["vec_id"].to_numpy(),
            postings,
            math.sqrt(squared_norms.max(initial=0)),
        )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the shard's top k candidates for each query in the block. Candidates stay sorted by id to break ties."""
    candidate_indexes = list(
        _build_indexes(shard.sort_by("vec_id"), _CANDIDATE_BATCH_SIZE)
    )
    for queries in _build_indexes(block, _QUERY_BATCH_SIZE):
        scores = ids = np.empty((len(queries.ids), 0), np.int64)
        for candidates in candidate_indexes:
            new_scores = _accumulate_scores(queries, candidates).T
            scores = np.hstack([scores, new_scores])
            ids = np.hstack([ids, np.broadcast_to(candidates.ids, new_scores.shape)])
            if scores.shape[1] > k:
                is_top_k = _top_k_mask(scores, k)
                scores = scores[is_top_k].reshape(-1, k)
                ids = ids[is_top_k].reshape(-1, k)
        yield pa.record_batch(
            [np.repeat(queries.ids, ids.shape[1]), ids.ravel(), scores.ravel()],
            _HITS_SCHEMA,
        )


def _accumulate_scores(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Compute the dense candidate-by-query scores in the smallest integer dtype that fits every partial sum."""
    dtype = np.min_scalar_type(
        -math.ceil(queries.greatest_length * candidates.greatest_length) - 2
    )
    scores = np.zeros((len(candidates.ids), len(queries.ids)), dtype)
    for term in queries.postings.keys() & candidates.postings.keys():
        query_positions, query_weights = queries.postings[term]
        candidate_positions, candidate_weights = candidates.postings[term]
        if 16 * len(query_positions) < len(queries.ids):
            scores[np.ix_(candidate_positions, query_positions)] += np.outer(
                candidate_weights, query_weights
            ).astype(dtype)
        else:
            # Adding dense rows, with zeros for the other queries, is much faster than indexing individual cells.
            dense_query_weights = np.zeros(len(queries.ids), dtype)
            dense_query_weights[query_positions] = query_weights
            scores[candidate_positions] += np.outer(
                candidate_weights.astype(dtype), dense_query_weights
            )
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row using partition selection. Ties go to the lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    return is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )
