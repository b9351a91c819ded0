"""Exact top-k inner-product search using columnar branch and bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched independently. Within a
pair, vectors use a columnar layout with one array per block of dimensions. Scores accumulate one array at a time, and
a candidate is pruned once the norm of its remaining dimensions shows that it cannot reach the query's k-th best score.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.tasks import ship_library

QUANTIZATION_SCALE = 1024
BLOCK_COMPONENTS = 1 << 21

_DIMENSION_BLOCK_SIZE = 16
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense matrix multiplication.
_SPARSE_THRESHOLD = 1 / 16
_ROUNDING_TOLERANCE = 1e-9


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return `vec_id` and `vector`, where each component `x` of `embedding` is quantized to `floor(x * scale)`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class _ColumnarVectors:
    """Vectors split into blocks of dimensions, with the norm of the remaining dimensions after each block."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.exact = ids, matrix
        split_points = range(
            _DIMENSION_BLOCK_SIZE, matrix.shape[1], _DIMENSION_BLOCK_SIZE
        )
        self.blocks = [
            block.astype(np.float64, order="C")
            for block in np.hsplit(matrix, split_points)
        ]
        squared_norms = np.array(
            [
                *(np.square(block).sum(axis=1) for block in self.blocks),
                np.zeros(len(ids)),
            ]
        )
        norms, *self.beyond = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        self.longest = norms.max()


def _prune_candidates(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose score upper bound reaches the query's threshold."""
    tolerance = _ROUNDING_TOLERANCE * queries.longest * candidates.longest
    is_non_self = queries.ids[:, None] != candidates.ids
    scores = np.where(is_non_self, 0.0, -np.inf)
    should_init_thresholds = np.isneginf(thresholds).any() and len(candidates.ids) >= k
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.beyond, candidates.beyond
    )
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += query_block @ candidate_block.T
        tail_bounds = np.outer(query_tail_norms, candidate_tail_norms)
        if should_init_thresholds:
            thresholds = np.maximum(
                thresholds, np.partition(scores - tail_bounds, -k, axis=1)[:, -k]
            )
        is_active = scores + tail_bounds >= (thresholds - tolerance)[:, None]
        if np.count_nonzero(is_active) < _SPARSE_THRESHOLD * is_active.size:
            break

    query_idx, candidate_idx = np.nonzero(is_active & is_non_self)
    scores = scores[query_idx, candidate_idx]
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += np.einsum(
            "ij,ij->i", query_block[query_idx], candidate_block[candidate_idx]
        )
        is_active = (
            scores + query_tail_norms[query_idx] * candidate_tail_norms[candidate_idx]
            >= thresholds[query_idx] - tolerance
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx


def _search_top_k(
    queries: _ColumnarVectors, candidate_batches: list[_ColumnarVectors], k: int
) -> np.ndarray:
    """Return each query's top k as three rows: query id, candidate id and score. Batches must ascend by id."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in candidate_batches:
        if queries.longest * batch.longest >= 2.0**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        query_idx, candidate_idx = _prune_candidates(queries, batch, thresholds, k)
        scores = np.einsum(
            "ij,ij->i", queries.exact[query_idx], batch.exact[candidate_idx]
        )
        top_k = np.hstack([top_k, [query_idx, batch.ids[candidate_idx], scores]])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        # Later candidates never have smaller ids, so they must strictly exceed the k-th score.
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1
        top_k = top_k[:, rank < k]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, num_dims: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_matrix = _to_matrix(queries["query"], num_dims)
        candidate_matrix = _to_matrix(candidates["vector"], num_dims)
        dims_by_magnitude = np.argsort(
            -np.abs(query_matrix).mean(axis=0) * np.abs(candidate_matrix).mean(axis=0)
        )

        def split_into_batches(
            ids: np.ndarray, matrix: np.ndarray, batch_size: int
        ) -> list[_ColumnarVectors]:
            slices = (
                slice(start, start + batch_size)
                for start in range(0, len(ids), batch_size)
            )
            return [
                _ColumnarVectors(
                    ids[batch_slice], matrix[batch_slice, dims_by_magnitude]
                )
                for batch_slice in slices
            ]

        candidate_batches = split_into_batches(
            candidates["vec_id"].to_numpy(), candidate_matrix, _CANDIDATE_BATCH_SIZE
        )
        results += [
            _search_top_k(batch, candidate_batches, k)
            for batch in split_into_batches(
                queries["query_id"].to_numpy(), query_matrix, _QUERY_BATCH_SIZE
            )
        ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _explode_cell_ids(
    block_id: Column, stride: int, num_other_blocks: int, other_stride: int
) -> Column:
    first_cell = block_id * stride
    return F.explode(
        F.sequence(
            first_cell,
            first_cell + (num_other_blocks - 1) * other_stride,
            F.lit(other_stride).cast("long"),
        )
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize_embeddings`. A query never matches its own id, and ties go
    to the smaller id. Queries are deduplicated by id, keeping the maximum vector; duplicate candidates can occupy
    multiple ranks. Short vectors are zero-padded. Each task holds about `block_components` values from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.max("vector").alias("query")
    )
    num_queries, num_query_dims = queries.agg(
        F.count("*"), F.max(F.size("query"))
    ).first()
    num_candidates, num_dims = candidates.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    num_dims = max(num_dims or 1, num_query_dims or 1)
    num_query_blocks = max(ceil(num_queries * num_dims / block_components), 1)
    blocks_for_parallelism = min(
        ceil(spark.sparkContext.defaultParallelism / num_query_blocks),
        num_candidates // _CANDIDATE_BATCH_SIZE,
    )
    num_candidate_blocks = max(
        ceil(num_candidates * num_dims / block_components), blocks_for_parallelism, 1
    )

    queries = queries.withColumn(
        "cell",
        _explode_cell_ids(
            F.pmod(F.xxhash64("query_id"), F.lit(num_query_blocks)),
            num_candidate_blocks,
            num_candidate_blocks,
            1,
        ),
    )
    candidate_block_id = F.pmod(
        F.xxhash64("vec_id", "vector"), F.lit(num_candidate_blocks)
    )
    candidates = candidates.select(
        "vec_id",
        "vector",
        _explode_cell_ids(
            candidate_block_id, 1, num_query_blocks, num_candidate_blocks
        ).alias("cell"),
    )
    cell_top_k_df = (
        queries.groupBy("cell")
        .cogroup(candidates.groupBy("cell"))
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k, num_dims),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return cell_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
