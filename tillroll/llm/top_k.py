"""Exact top-k inner product search with block-max pruning.

See Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024. A *term* is a
(dimension, sign) pair. Each block, a short range of vectors, stores the maximum weight of every term, which gives an
upper bound on a query's scores in that block. Blocks are scanned in descending order of that bound and scored from
their forward index, until the bound falls below the query's k-th best score.

Vectors are hash-partitioned into shards and queries into batches, both of bounded size. Each task searches one shard
for one batch.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import map_groups
from tillroll.sources.scratch import materialize_with_metrics

_VECTORS_PER_BLOCK = 8
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class BlockIndex:
    """A block-max index: vector ``ids``, the ``forward`` index, and each block's per-term ``maxima``."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "BlockIndex":
        """Build the index, ordering vectors so that similar ones share a block, which keeps the upper bounds tight."""
        order = _kd_tree_order(vectors.astype(float), np.arange(len(ids)))
        padded_order = np.pad(order, (0, -len(order) % _VECTORS_PER_BLOCK), "edge")
        forward = vectors[padded_order].reshape(
            len(padded_order) // _VECTORS_PER_BLOCK, _VECTORS_PER_BLOCK, -1
        )
        return cls(
            ids[order], forward, np.hstack([forward.max(axis=1), -forward.min(axis=1)])
        )

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the IDs and scores of the top ``k`` vectors, excluding ``own_id``, and the count of blocks scanned."""
        upper_bounds = _clip_to_int64(
            self.maxima @ np.concatenate([np.maximum(query, 0), np.maximum(-query, 0)])
        )
        pending_blocks = np.argsort(upper_bounds, kind="stable")[::-1]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        num_scanned = 0
        while len(pending_blocks):
            # Scan blocks in batches of increasing size to avoid one Python iteration per block.
            block_batch, pending_blocks = np.split(pending_blocks, [k + num_scanned])
            positions = (
                block_batch[:, None] * _VECTORS_PER_BLOCK
                + np.arange(_VECTORS_PER_BLOCK)
            ).ravel()
            batch_scores = _clip_to_int64(
                self.forward[block_batch].reshape(len(positions), -1) @ query
            )
            threshold = scores[-1] if len(scores) == k else _INT64_INFO.min
            hits = np.flatnonzero(
                (batch_scores >= threshold) & (positions < len(self.ids))
            )
            hits = hits[self.ids[positions[hits]] != own_id]
            ids = np.concatenate([ids, self.ids[positions[hits]]])
            scores = np.concatenate([scores, batch_scores[hits]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scanned = num_scanned + len(block_batch)
            if len(scores) == k:
                # Keep blocks whose bound equals the k-th score, since they may contain a tie with a smaller ID.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return ids, scores, num_scanned


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_vectors: int = 16_384,
    batch_queries: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Each component x is quantized to floor(``scale`` * x),
    and the score is the exact inner product of those integers, clamped to the range of a long. Ties are broken by the
    smaller ``vec_id``, and a query never matches its own ID. Missing dimensions are treated as 0. Rows with a null ID
    or vector, or with a null, infinite or NaN component, are dropped. Duplicate rows are treated as separate
    candidates or separate queries.
    """
    numbered_queries = _filter_valid_vectors(queries).withColumn(
        "query_no", F.monotonically_increasing_id()
    )
    queries, metrics = materialize_with_metrics(numbered_queries, count=F.count("*"))
    num_shards = max(math.ceil(vectors.count() / shard_vectors), 1)
    num_batches = max(math.ceil(metrics["count"] / batch_queries), 1)

    # At most k duplicates of a row can be in a query's top k, so cap the count to keep them from skewing their shard.
    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "embedding")
        .agg(F.least(F.count("*"), F.lit(k)).alias("copies"))
    )
    sharded_vectors = deduplicated.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards))
    )
    batched_queries = queries.withColumn(
        "batch", F.pmod(F.xxhash64("query_no"), F.lit(num_batches))
    )
    replicated = sharded_vectors.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    ).unionByName(
        batched_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        ),
        allowMissingColumns=True,
    )
    schema = "query_no long, query_id long, vec_id long, score long"
    shard_top_k = map_groups(
        replicated, ["shard", "batch"], schema, partial(_search_shard, k=k, scale=scale)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return rows.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _search_shard(rows: pa.Table, k: int, scale: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    query_numbers = rows["query_no"].fill_null(-1).to_numpy()
    vectors = _quantize(rows["embedding"].combine_chunks(), scale)
    candidates = np.repeat(np.arange(len(ids)), rows["copies"].fill_null(0).to_numpy())
    results = [np.zeros((0, 4), np.int64)]
    if len(candidates):
        index = BlockIndex.of(ids[candidates], vectors[candidates])
        for query_idx in np.flatnonzero(query_numbers >= 0):
            top_ids, scores, _ = index.search(vectors[query_idx], k, ids[query_idx])
            results.append(
                np.column_stack(
                    np.broadcast_arrays(
                        query_numbers[query_idx], ids[query_idx], top_ids, scores
                    )
                )
            )
    return pa.table(
        list(np.concatenate(results).T), ["query_no", "query_id", "vec_id", "score"]
    )


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Quantize to an integer-valued matrix: float64 if that keeps all inner products exact, otherwise Python ints."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(lengths), max(lengths.max(), 1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    vectors = np.floor(scale * vectors.clip(-1e100, 1e100))
    if np.abs(vectors).max() ** 2 * vectors.shape[1] < 2**53:
        return vectors
    return np.frompyfunc(int, 1, 1)(vectors)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_INT64_INFO.min, _INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def _kd_tree_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``rows`` in k-d tree order, splitting at a block boundary along the highest-variance dimension."""
    if len(rows) <= _VECTORS_PER_BLOCK:
        return rows
    rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    mid = _VECTORS_PER_BLOCK * math.ceil(len(rows) / _VECTORS_PER_BLOCK / 2)
    return np.concatenate(
        [_kd_tree_order(vectors, rows[:mid]), _kd_tree_order(vectors, rows[mid:])]
    )
