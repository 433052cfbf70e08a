"""Test the pruned top-k search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillroll.llm import queries, top_k


def create_embeddings_df(spark, rows):
    return corpus.table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_vectors(vectors: list[tuple]) -> list[tuple]:
        non_null = [
            (vec_id, values)
            for vec_id, values in vectors
            if None not in (vec_id, values) and None not in values
        ]
        finite = [
            (vec_id, values)
            for vec_id, values in non_null
            if all(map(math.isfinite, values))
        ]
        return [
            (vec_id, [math.floor(1024 * x) for x in values])
            for vec_id, values in finite
        ]

    results = []
    for query_id, query in quantize_valid_vectors(query_rows):
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in quantize_valid_vectors(rows)
            if vec_id != query_id
        ]
        neighbors = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return results


def test_query_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, large_dir),
        corpus.fetch_sql_rows(large_dir, "nearest_embeddings"),
    )


def test_handles_ties_and_edge_case_vectors_across_shards_and_batches(spark):
    edge_cases = [None, [], [0.5], [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    edge_cases += [[1e30, -1e9], [2.0**20 + 2**-10] * 5, [-1e-9]]
    rows = [
        *enumerate(
            edge_cases
            + (np.random.default_rng(0).integers(-2, 3, (400, 3)) / 2).tolist()
        ),
        (None, [1.0]),
    ]
    rows += [(1000, [1.0, 1.0, 1.0])] * 30
    query_rows = rows[:25] + rows[-2:]
    input_dfs = (
        corpus.with_conflicting_columns(create_embeddings_df(spark, input_rows))
        for input_rows in (rows, query_rows)
    )
    assert_same_rows(
        top_k.exact_top_k(*input_dfs, k=7, shard_vectors=150, batch_queries=10),
        brute_force_top_k(rows, query_rows, 7),
    )


def test_returns_all_vectors_when_fewer_than_k(spark):
    rows = [(1, [1.0]), (2, [-1.0])]
    for candidate_rows, query_rows in (
        (rows, rows),
        (rows[:1], rows[:1]),
        ([], rows),
        (rows, []),
    ):
        assert_same_rows(
            top_k.exact_top_k(
                create_embeddings_df(spark, candidate_rows),
                create_embeddings_df(spark, query_rows),
            ),
            brute_force_top_k(candidate_rows, query_rows, 10),
        )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = np.floor(
        rng.normal(0, 500, (40, 16))[rng.integers(0, 40, 4000)]
        + rng.normal(0, 30, (4000, 16))
    )
    index = top_k.BlockIndex.of(np.arange(4000), points)
    for query in points[:20]:
        ids, scores, blocks_scanned = index.search(query, 10, own_id=-1)
        assert (
            ids.tolist() == np.argsort(-(points @ query), kind="stable")[:10].tolist()
        )
        assert (
            scores.tolist() == (points[ids] @ query).tolist()
            and blocks_scanned < len(index.maxima) / 4
        )
