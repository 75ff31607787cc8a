"""Exact maximum inner product search using norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine, so a query's k-th best score so far (its threshold,
the ``floor`` column) gives the minimum cosine for a vector of a given norm. Vectors are sorted by norm and
partitioned into slabs, and queries are hashed into blocks. The highest-norm slab sets the initial thresholds, then
each block is searched against the slabs that survive norm pruning. A task holds one block and one slab, and
nothing is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hooplake.errors import InvalidDefinitionError
from hooplake.llm.arrays import unpack_lists
from hooplake.llm.corpus import read_corpus
from hooplake.operators.sequences import with_running_sums
from hooplake.operators.shapes import with_columns_no_pushdown
from hooplake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SLAB_VECTORS = 8_192
BLOCK_QUERIES = 4_096
# A bucket ends where norms drop below this fraction of its largest norm, subject to these min and max sizes.
BUCKET_LENGTH_RATIO = 0.9
BUCKET_SIZES = (32, 256)
# Below this cosine, coordinate pruning eliminates too few candidates to be worth the cost.
COORDINATE_PRUNING_THRESHOLD = 0.8
FOCUS_COORDINATES = 4
# Every bound is relaxed by this much so that rounding errors never prune a tie.
TOLERANCE = 1e-7
# Up to these norms, an inner product fits in a long and a double, respectively.
MAX_INTEGER_NORM = 3e9
MAX_FLOAT_NORM = 1e150
# Below this product of two norms, every integer partial sum is exact as a double, so BLAS can be used.
EXACT_DOUBLE_LIMIT = 2.0**52


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    slab_vectors: int = SLAB_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``, and extra columns are ignored. Scores are exact longs if both
    have integer embeddings, and doubles otherwise. Ties go to the smaller id, and ``skip_own`` excludes vectors with
    the query's id. Vectors with fewer dimensions are zero-padded. A row is dropped if its id, vector or any component
    is null or non-finite, or if its inner products could overflow. Duplicate vectors are ranked separately, while
    queries are deduplicated by id, keeping the maximum embedding. If either input is empty, so is the result.
    """
    if k < 1:
        raise InvalidDefinitionError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )

    distinct_queries = queries.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    valid_queries, query_count = materialize_with_count(
        _with_vector_norm(distinct_queries, score_type)
    )
    num_blocks = max(1, math.ceil(query_count / block_queries))
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    ranked_vectors = with_running_sums(
        _with_vector_norm(vectors, score_type),
        [],
        [F.desc("length"), "vec_id"],
        {"place": F.lit(1)},
    )
    slabs = ranked_vectors.withColumn("slab", F.expr(f"(place - 1) DIV {slab_vectors}"))

    def search_slabs(query_df: DataFrame, first_slab: int, last_slab: int) -> DataFrame:
        query_tiles = query_df.withColumn(
            "slab", _explode_range(first_slab, last_slab)
        ).groupBy("block", "slab")
        selected_slabs = slabs.filter(F.col("slab").between(first_slab, last_slab))
        vector_tiles = selected_slabs.withColumn(
            "block", _explode_range(0, num_blocks - 1)
        ).groupBy("block", "slab")
        return query_tiles.cogroup(vector_tiles).applyInArrow(
            lambda block, slab: _search_tile(block, slab, k, skip_own),
            f"query_id long, vec_id long, score {score_type}",
        )

    candidates = materialize(
        search_slabs(valid_queries.withColumn("floor", F.lit(-math.inf)), 0, 0)
    )
    kth_score = F.when(F.count("*") == k, F.min("score"))
    thresholds = candidates.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    threshold = F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
    queries_with_threshold, metrics = materialize_with_metrics(
        valid_queries.join(thresholds, "vec_id", "left").withColumn("floor", threshold),
        length=F.min(F.zeroifnull(F.try_divide("floor", "length"))),
    )
    if (
        last_slab := slabs.filter(
            F.col("length") >= (metrics["length"] or 0) * (1 - TOLERANCE)
        )
        .agg(F.max("slab"))
        .first()[0]
    ):
        candidates = candidates.unionByName(
            search_slabs(queries_with_threshold, 1, last_slab)
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last)))


def _with_vector_norm(df: DataFrame, element_type: str) -> DataFrame:
    """Add the L2 norm as ``length``, dropping rows with a null id or a null, non-finite or out-of-range norm."""
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    )
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    is_in_range = F.col("length") <= (
        MAX_INTEGER_NORM if element_type == "bigint" else MAX_FLOAT_NORM
    )
    return with_columns_no_pushdown(
        typed.filter("vec_id IS NOT NULL"), length=F.sqrt(squared_norm)
    ).filter(is_in_range)


def _search_tile(block: pa.Table, slab: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the slab's top ``k`` vectors for each query in the block, excluding scores below the query's threshold."""
    slab = slab.sort_by("place")
    queries, vectors = _to_matrices(block["embedding"], slab["embedding"])
    query_ids = block["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    ids = slab["vec_id"].to_numpy()
    norms = slab["length"].to_numpy()
    thresholds = block["floor"].to_numpy().copy()
    score_type = vectors.dtype
    if query_norms.max(initial=0) * norms.max(initial=0) < EXACT_DOUBLE_LIMIT:
        queries = queries.astype(float, copy=False)
        vectors = vectors.astype(float, copy=False)
    best = np.zeros(0, np.int64), ids[:0], np.zeros(0, vectors.dtype)

    for bucket in _bucket_by_norm(norms):
        candidates = [best]
        for query_idx, vec_idx, score in _find_pairs_above_threshold(
            queries, query_norms, thresholds, vectors[bucket], norms[bucket]
        ):
            is_eligible = (query_ids[query_idx] != ids[bucket][vec_idx]) | (
                not skip_own
            )
            candidates.append(
                (
                    query_idx[is_eligible],
                    ids[bucket][vec_idx[is_eligible]],
                    score[is_eligible],
                )
            )
        query_idx, vec_id, score = map(np.concatenate, zip(*candidates))
        order = np.lexsort((vec_id, -score, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        thresholds[query_idx[kth_idx]] = np.maximum(
            thresholds[query_idx[kth_idx]], score[kth_idx]
        )
        best = query_idx[top_idx], vec_id[top_idx], score[top_idx]
    return pa.table(
        {
            "query_id": query_ids[best[0]],
            "vec_id": best[1],
            "score": best[2].astype(score_type),
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    unpacked = [unpack_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in unpacked)
    matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in unpacked
    ]
    for matrix, (values, offsets) in zip(matrices, unpacked):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices


def _bucket_by_norm(norms: np.ndarray) -> Iterator[slice]:
    start = 0
    while start < len(norms):
        bucket_size = np.count_nonzero(
            norms[start:] >= BUCKET_LENGTH_RATIO * norms[start]
        )
        yield slice(start, start := start + int(np.clip(bucket_size, *BUCKET_SIZES)))


def _find_pairs_above_threshold(
    queries: np.ndarray,
    query_norms: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    norms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, vector indices and scores for all pairs in a bucket that meet the query's threshold.

    The local threshold is the minimum cosine for the bucket's highest-norm vector. Above 1, the query
    skips the bucket. A high value enables coordinate pruning, and a low one uses norm pruning only.
    """
    is_bounded = (thresholds > 0) & (query_norms > 0)
    min_norms = np.divide(
        thresholds, query_norms, out=np.zeros(len(thresholds)), where=is_bounded
    ) * (1 - TOLERANCE)
    can_match = min_norms <= norms[0]
    use_coordinate_pruning = min_norms > COORDINATE_PRUNING_THRESHOLD * norms[0]

    if len(active_idx := np.flatnonzero(can_match & ~use_coordinate_pruning)):
        scores = queries[active_idx] @ vectors[norms >= min_norms[active_idx].min()].T
        query_idx, vec_idx = np.nonzero(scores >= thresholds[active_idx, None])
        yield active_idx[query_idx], vec_idx, scores[query_idx, vec_idx]

    if len(active_idx := np.flatnonzero(can_match & use_coordinate_pruning)):
        unit_vectors = vectors / np.where(norms > 0, norms, 1)[:, None]
        min_cosines = min_norms[active_idx] / norms[0]
        is_candidate = _compute_candidate_mask(
            queries[active_idx] / query_norms[active_idx, None],
            min_cosines,
            unit_vectors,
        )
        is_candidate &= norms >= min_norms[active_idx, None]
        for vec_idx in np.flatnonzero(is_candidate.any(axis=0)):
            candidate_idx = active_idx[is_candidate[:, vec_idx]]
            scores = queries[candidate_idx] @ vectors[vec_idx]
            meets_threshold = scores >= thresholds[candidate_idx]
            yield candidate_idx[meets_threshold], np.full(
                meets_threshold.sum(), vec_idx
            ), scores[meets_threshold]


def _compute_candidate_mask(
    unit_queries: np.ndarray, min_cosines: np.ndarray, unit_vectors: np.ndarray
) -> np.ndarray:
    """Return a mask of unit vectors that could meet each query's minimum cosine, based on its largest coordinates.

    By the triangle inequality, the angles of two vectors to an axis differ by at most the angle between them.
    """
    angles = np.arccos(unit_vectors.clip(-1, 1))
    query_angles = np.arccos(unit_queries.clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None] + math.sqrt(TOLERANCE)
    is_candidate = np.ones((len(min_cosines), len(unit_vectors)), bool)
    for axis in np.argsort(-np.abs(unit_queries))[:, :FOCUS_COORDINATES].T:
        is_candidate &= (
            np.abs(angles.T[axis] - np.take_along_axis(query_angles, axis[:, None], 1))
            <= max_angles
        )
    return is_candidate


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner product neighbors for every 20th id, with embeddings quantized to steps of 1/64."""

    def quantize(x: Column) -> Column:
        scaled = 64 * x.cast("double")
        return F.when(F.abs(scaled) <= MAX_INTEGER_NORM, F.floor(scaled))

    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
