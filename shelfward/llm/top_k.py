"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into a few slices. Each slice yields a list of partial scores per query, and a vector's
score is its sum over the lists (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004).

1. Take the top k vectors from each list. The k-th best score among them is a lower bound, used as the cutoff.
2. Select the entries in each list that reach the cutoff divided by the number of lists. Prune vectors with no
   selected entry, which cannot reach the cutoff, and vectors whose upper bound is below it.
3. Look up the missing entries of the remaining vectors and rank them by exact score.

Each task holds the lists for one block of queries and one shard of vectors, so neither input has to fit in
memory. All partial scores for a vector are in the same task, so phases two and three run in one pass. In either
pass, a task emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfward.llm.frames import checkpoint_and_release_shuffles

SLICES = 2
BLOCK_QUERIES = 1 << 15
SHARD_VECTORS = 1 << 15

_ENTRY_BATCH_SIZE = 1 << 20
_NO_CUTOFF = -(1 << 62)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Maps partial scores indexed by (slice, query, vector), per-query cutoffs and k to candidate (query, vector) indices.
Phase = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Return null for a null vector or a null or non-finite component."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(component * scale))
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    slices: int = SLICES,
    block_queries: int = BLOCK_QUERIES,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's highest inner products, up to ``k`` per query.

    Both inputs need a ``vec_id`` and an integer ``vector``. Matches on a query's own id are excluded, and ties go
    to the smaller id. Rows with a null id, vector or component are ignored, and shorter vectors are zero-padded.
    Every row of ``vectors`` is a candidate, including duplicates. Queries are deduplicated by id, keeping the
    maximum vector. Empty input returns no rows. The job fails if scores could overflow 62 bits.
    """
    queries = checkpoint_and_release_shuffles(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    vectors = checkpoint_and_release_shuffles(_filter_valid_vectors(vectors))
    num_blocks = math.ceil(queries.count() / block_queries) or 1
    min_shards = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_shards = max(math.ceil(vectors.count() / shard_vectors), min_shards)

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))
        )
        return df.withColumns(
            {
                partition_col: F.pmod(F.xxhash64("vec_id", "vector"), num_partitions),
                replica_col: replica_id,
            }
        )

    def run_phase(query_df: DataFrame, phase: Phase) -> DataFrame:
        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_tile(block, shard, phase, k, slices), _HITS_SCHEMA
            )

        tiles = assign_tiles(
            query_df, "block", num_blocks, "shard", num_shards
        ).groupBy("block", "shard")
        tiles = tiles.cogroup(
            assign_tiles(vectors, "shard", num_shards, "block", num_blocks).groupBy(
                "block", "shard"
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        hits = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    initial_hits = run_phase(
        queries.withColumn("cutoff", F.lit(_NO_CUTOFF)), _top_candidates
    )
    cutoffs = initial_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    queries_with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(_NO_CUTOFF))
    )
    return run_phase(
        checkpoint_and_release_shuffles(queries_with_cutoffs), _threshold_candidates
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _top_candidates(
    lists: np.ndarray, cutoffs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    is_candidate = np.zeros(lists.shape[1:], bool)
    limit = min(k, lists.shape[2])
    for partial_scores in lists:
        np.put_along_axis(
            is_candidate, partial_scores.argpartition(-limit)[:, -limit:], True, axis=1
        )
    return np.nonzero(is_candidate)


def _threshold_candidates(
    lists: np.ndarray, cutoffs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    thresholds = -(-cutoffs // len(lists))
    query_idx, vector_idx = np.nonzero((lists >= thresholds[:, None]).any(axis=0))
    upper_bounds = np.maximum(
        lists[:, query_idx, vector_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    is_candidate = upper_bounds >= cutoffs[query_idx]
    return query_idx[is_candidate], vector_idx[is_candidate]


def _search_tile(
    block: pa.Table, shard: pa.Table, phase: Phase, k: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` exact scores among the candidates selected by ``phase``."""
    if not (len(block) and len(shard)):
        return
    query_matrix, vector_matrix = _to_padded_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    vector_slices = [
        np.ascontiguousarray(part.T)
        for part in np.array_split(vector_matrix, slices, axis=1)
    ]
    vec_ids = shard["vec_id"].to_numpy()
    batch_size = max(1, _ENTRY_BATCH_SIZE // len(shard))
    for start in range(0, len(block), batch_size):
        query_ids, cutoffs = (
            block[name][start : start + batch_size].to_numpy()
            for name in ("vec_id", "cutoff")
        )
        query_slices = np.array_split(
            query_matrix[start : start + batch_size], slices, axis=1
        )
        partial_scores = np.array(
            [*map(np.matmul, query_slices, vector_slices)], np.int64
        )
        is_self_match = query_ids[:, None] == vec_ids
        partial_scores[:, is_self_match] = _NO_CUTOFF // slices

        query_idx, vector_idx = phase(partial_scores, cutoffs, k)
        scores = partial_scores[:, query_idx, vector_idx].sum(axis=0)
        hits = np.flatnonzero(
            (scores >= cutoffs[query_idx]) & ~is_self_match[query_idx, vector_idx]
        )
        hits = hits[
            np.lexsort((vec_ids[vector_idx[hits]], -scores[hits], query_idx[hits]))
        ]
        hits = hits[
            np.arange(len(hits)) - query_idx[hits].searchsorted(query_idx[hits]) < k
        ]
        yield pa.record_batch(
            [query_ids[query_idx[hits]], vec_ids[vector_idx[hits]], scores[hits]],
            _HITS_SCHEMA,
        )


def _to_padded_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad the inputs into equal-width matrices. Use doubles when they are exact, as they multiply much faster."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(int(row_lengths.max()) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    float_matrices = [matrix.astype(float) for matrix in matrices]
    score_upper_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in float_matrices
    )
    if score_upper_bound >= -_NO_CUTOFF:
        raise OverflowError(
            "the inner products of these vectors may not fit into 62 bits"
        )
    return float_matrices if score_upper_bound < 1 << 52 else matrices
