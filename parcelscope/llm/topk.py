"""Exact top-k search by inner product, with the three-phase uniform threshold method (Cao and Wang, 2004).

A score is the sum of m partial scores, one for each slice of the dimensions. Candidates are hash-partitioned into
shards and queries into blocks. A task processes one shard and one block, so it has m local score lists per query.

1. The top entries of all lists are gathered. The k-th best total among them is the cutoff, a lower bound on the
   true k-th score.
2. The cutoff is sent to every shard. A total that reaches it has a partial score of at least cutoff / m, so only
   entries that reach that uniform threshold are needed.
3. The remaining partial scores of those entries are looked up, and the exact totals that reach the cutoff are ranked.

A shard's lists are colocated in one task, so lookups need no shuffle and the last phase emits about k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.batches import unpack_lists
from parcelscope.llm.frames import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1
SCORES_PER_STEP = 1 << 20

CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    all_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_slices: int = 2,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need a ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and the candidate with
    the query's own id is excluded. Rows with a null id, vector or component are dropped. Duplicate ids keep the
    greatest vector. Shorter vectors are zero-padded, and scores saturate at 64 bits.
    """
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    n_blocks = queries.count() // block_rows + 1
    n_shards = candidates.count() // shard_rows + 1

    def rank_candidates(
        query_df: DataFrame, selector: CandidateSelector, shard_limit: int
    ) -> DataFrame:
        candidate_shards = candidates.select(
            "*",
            _hash_partition_id(n_shards).alias("shard"),
            _explode_partition_ids(n_blocks).alias("block"),
        )
        query_blocks = query_df.select(
            "*",
            _explode_partition_ids(n_shards).alias("shard"),
            _hash_partition_id(n_blocks).alias("block"),
        )
        cells = query_blocks.groupBy("shard", "block").cogroup(
            candidate_shards.groupBy("shard", "block")
        )
        entries = cells.applyInArrow(
            lambda block, shard: _search_cell(
                block, shard, n_slices, selector, shard_limit
            ),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return entries.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )

    no_cutoff = F.lit(LOWEST).cast("long")
    initial_shard_limit = min(k, math.ceil(2 * k / n_shards))
    initial_results = rank_candidates(
        queries.withColumn("cutoff", no_cutoff),
        partial(_top_per_list_mask, k),
        initial_shard_limit,
    )
    cutoffs = initial_results.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")
    )
    queries_with_cutoff = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", no_cutoff)
    )
    return rank_candidates(
        materialize(queries_with_cutoff), _uniform_threshold_mask, k
    ).where(F.col("rank") <= k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.max("vector").cast("array<long>").alias("vector")))


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _top_per_list_mask(
    depth: int, parts: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates in the top ``depth`` of any list. ``parts`` has axes (slice, query, candidate)."""
    kth = max(0, parts.shape[2] - depth)
    return (parts >= np.partition(parts, kth, axis=2)[:, :, kth, None]).any(axis=0)


def _uniform_threshold_mask(parts: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Return a mask of candidates with any partial score of at least the query's cutoff divided by the slice count."""
    return (parts >= (cutoffs // len(parts)).astype(parts.dtype)[:, None]).any(axis=0)


def _search_cell(
    block: pa.Table, shard: pa.Table, n_slices: int, selector: CandidateSelector, k: int
) -> pa.Table:
    """For each query in a block, return the top ``k`` selected candidates whose exact score reaches its cutoff."""
    results = [np.empty((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        query_ids = block["vec_id"].to_numpy()
        cutoffs = block["cutoff"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        query_slices, candidate_slices = _to_sliced_matrices(
            block["vector"], shard["vector"], n_slices
        )
        batch_size = max(1, SCORES_PER_STEP // (n_slices * len(vec_ids)))
        for start in range(0, len(query_ids), batch_size):
            partial_scores = query_slices[
                :, start : start + batch_size
            ] @ candidate_slices.transpose(0, 2, 1)
            rows, columns = np.divmod(
                np.flatnonzero(
                    selector(partial_scores, cutoffs[start : start + batch_size])
                ),
                len(vec_ids),
            )
            scores = np.clip(
                partial_scores[:, rows, columns].sum(axis=0), LOWEST, HIGHEST
            ).astype(np.int64)
            entries = np.stack([query_ids[start + rows], vec_ids[columns], scores])
            is_eligible = (scores >= cutoffs[start + rows]) & (entries[0] != entries[1])
            results.append(_top_k_per_query(entries[:, is_eligible], k))
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = entries
    entries = entries[:, np.lexsort((vec_ids, ~scores, query_ids))]
    return entries[
        :, np.arange(len(scores)) - np.searchsorted(entries[0], entries[0]) < k
    ]


def _to_sliced_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray, n_slices: int
) -> list[np.ndarray]:
    """Convert both columns to (slice, row, dimension) arrays: doubles if all products stay exact, else Python ints."""
    unpacked = [
        (np.diff(offsets), values)
        for offsets, values in map(unpack_lists, (queries, candidates))
    ]
    width = n_slices * math.ceil(
        max(lengths.max(initial=1) for lengths, _ in unpacked) / n_slices
    )
    score_bound = width * math.prod(
        np.abs(values.astype(float)).max(initial=1) for _, values in unpacked
    )
    matrices = []
    for lengths, values in unpacked:
        matrix = np.zeros(
            (len(lengths), width), float if score_bound < 2**52 else object
        )
        matrix[np.arange(width) < lengths[:, None]] = values
        matrices.append(
            matrix.reshape(len(lengths), n_slices, -1).transpose(1, 0, 2).copy()
        )
    return matrices
