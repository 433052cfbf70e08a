"""Test basket, graph and similarity mining against brute force, with thresholds lowered to cover every code path."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tillroll import plain_sql
from tillroll.learning import categories, recommend
from tillroll.mining import basket_blocks, baskets, look_alikes, near_texts, network
from tillroll.mining.overlaps import Overlaps
from tillroll.operators.components import connected_components
from tillroll.operators.pieces import CHUNK_SIZE
from tillroll.sources.tables import read_model


def sales(basket_items: list[list[str]]) -> list[tuple]:
    return [(str(i), i, "2023-01-01", codes) for i, codes in enumerate(basket_items)]


def compute_reference_centrality(data_dir: str) -> list[tuple]:
    """Compute neighbour counts and PageRank by power iteration on the dense weight matrix."""
    codes_by_invoice = defaultdict(list)
    for invoice_no, code in fetch_sql_rows(
        data_dir, plain_sql.statement("basket_items")
    ):
        codes_by_invoice[invoice_no].append(code)
    codes = sorted({code for basket in codes_by_invoice.values() for code in basket})
    incidence = np.array(
        [[code in basket for code in codes] for basket in codes_by_invoice.values()],
        dtype=float,
    )
    weights = incidence.T @ incidence - np.diag(incidence.sum(axis=0))
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(len(codes), 1 / len(codes))
            for row in weights
        ]
    )
    ranks = np.linalg.matrix_power(0.85 * transitions + 0.15 / len(codes), 500)[0]
    return list(zip(codes, np.count_nonzero(weights, axis=1).tolist(), ranks.tolist()))


@pytest.mark.parametrize("piece_size", [2, 5])
def test_chunked_baskets_match_sql(spark, awkward_dir, piece_size):
    baskets_df = baskets.build_baskets(read_model(spark, awkward_dir), piece_size)
    assert not baskets_df.filter("pieces > 1").isEmpty()
    assert_matches_sql(
        baskets.product_pair_affinity(baskets_df), awkward_dir, "product_pair_affinity"
    )
    assert_matches_sql(
        baskets.frequent_product_sets(baskets_df), awkward_dir, "frequent_product_sets"
    )
    families_df = network.product_families(
        baskets_df, read_model(spark, awkward_dir).goods()
    )
    assert_matches_sql(families_df, awkward_dir, "product_families")


def test_grouped_and_pairwise_overlaps_give_same_families_recommendations_and_embeddings(
    spark, tmp_path
):
    rng = random.Random(6)
    codes = [f"P{i}" for i in range(60)]
    large_baskets = [
        codes[:40],
        codes[:40],
        codes[5:45],
        codes[10:50],
        codes[35:],
        codes[45:],
        codes[48:],
    ]
    basket_items = [
        *large_baskets,
        *(rng.sample(codes[::2], 3) for _ in range(40)),
        *[codes[:2]] * 20,
    ]
    model = read_model(
        spark, shop.write_tables(tmp_path, shop.build_tables(sales(basket_items)))
    )
    embedding_cols = [
        F.hash("stock_code", F.lit(name)).cast("double").alias(name)
        for name in categories._EMBEDDING_COLUMNS
    ]
    results = []
    for chunk_size in (6, CHUNK_SIZE):
        baskets_df = baskets.build_baskets(model, chunk_size)
        embeddings_df = categories._embed_co_purchases(
            model.products.select("stock_code", *embedding_cols),
            Overlaps.of(baskets_df, 3),
        )
        recommendations_df = recommend.recommend_products(
            model, count=3, piece_size=chunk_size
        )
        results.append(
            [
                network.product_families(baskets_df, model.goods(), min_pct=60),
                recommendations_df,
                embeddings_df,
            ]
        )
    for grouped_df, pairwise_df in zip(*results):
        assert_same_rows(grouped_df, pairwise_df)


@pytest.mark.parametrize("piece_size", [3, CHUNK_SIZE])
def test_centrality_matches_reference_pagerank(spark, tmp_path, piece_size):
    rng = random.Random(3)
    codes = [f"P{i}" for i in range(30)]
    basket_items = [rng.sample(codes, rng.choice([1, 2, 3, 5, 9])) for _ in range(25)]
    data_dir = shop.write_tables(
        tmp_path,
        shop.build_tables(sales([*basket_items, ["ALONE", "POST"], ["X", "Y", "Y"]])),
    )
    centrality_df = network.product_centrality(
        baskets.build_baskets(read_model(spark, data_dir), piece_size)
    )
    for actual, expected in zip(
        sorted(collect_rows(centrality_df)),
        compute_reference_centrality(data_dir),
        strict=True,
    ):
        assert actual == (*expected[:2], pytest.approx(expected[2], rel=1e-8))


def test_neighbour_sums_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(basket_blocks, "BLOCK_ITEMS", 10)
    rng = random.Random(5)
    codes = [f"É{number}" for number in range(12)]
    basket_items = [
        *(rng.sample(codes, rng.choice([1, 2, 9])) for _ in range(20)),
        ["ALONE"],
    ]
    values = {code: float(i) for i, code in enumerate(codes[3:], 1)}
    expected = defaultdict(float)
    for basket in basket_items:
        for code in basket:
            expected[code] += sum(
                values.get(neighbour, 0) for neighbour in basket if neighbour != code
            )
    with basket_blocks.neighbour_sums(
        baskets.build_baskets(shop.build_model(spark, sales(basket_items)))
    ) as sum_neighbours:
        actual_df = sum_neighbours(
            spark.createDataFrame(
                list(values.items()), "stock_code string, value double"
            )
        )
        assert_same_rows(actual_df, list(expected.items()))


def test_counts_avoid_pair_explosion_on_full_catalogue_invoices(spark, tmp_path):
    catalogue = [f"P{i}" for i in range(60_000)]
    tables = shop.build_tables(
        sales([catalogue, catalogue[1:], ["P1", "P2", "EXTRA"], ["P0", "P3"]])
    )
    baskets_df = baskets.build_baskets(
        read_model(spark, shop.write_tables(tmp_path, tables))
    )
    assert collect_rows(baskets.count_shared_baskets(baskets_df, min_shared=3)) == [
        ("P1", "P2", 3)
    ]
    counts_df = network.count_neighbours(baskets_df).groupBy("neighbours").count()
    assert_same_rows(counts_df, [(2, 1), (59_999, 59_998), (60_000, 2)])


def test_linear_size_outputs_avoid_pair_explosion_on_full_catalogue_invoices(
    spark, tmp_path
):
    catalogue = [f"MUG {i:05d}" for i in range(30_000)]
    two_item_baskets = [catalogue[i : i + 2] for i in range(0, 2000, 2)]
    tables = shop.build_tables(
        sales([catalogue, catalogue, catalogue[:-1], *two_item_baskets])
    )
    model = read_model(spark, shop.write_tables(tmp_path, tables))
    families_df = network.product_families(baskets.build_baskets(model), model.goods())
    assert_same_rows(
        families_df.drop("stock_code").distinct(),
        [(catalogue[0], 29_999), (catalogue[-1], 1)],
    )
    recommendations_df = (
        recommend.recommend_products(model)
        .filter("customer_id = 3")
        .orderBy("list_rank")
    )
    assert [row.stock_code for row in recommendations_df.collect()] == catalogue[2:12]
    assert (
        categories.categorize_products(model).filter("category_label = 'MUG'").count()
        == 30_000
    )


def test_frequent_itemsets_are_capped_at_five_products(spark):
    baskets_df = baskets.build_baskets(
        shop.build_model(spark, sales([list("ABCDEFG")] * 10 + [["A", "Z"]] * 9))
    )
    expected = [
        ("|".join(codes), size, 10, 10 / 19)
        for size in range(2, 6)
        for codes in combinations("ABCDEFG", size)
    ]
    assert_same_rows(baskets.frequent_product_sets(baskets_df), expected)


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(10, 210), 200)
    edges = [sorted(edge) for edge in zip(chain, chain[1:])] + [[1, 300], [2, 300]]
    components_df = connected_components(
        spark.createDataFrame(edges, "low long, high long")
    )
    assert_same_rows(
        components_df, [(node, 10) for node in chain] + [(1, 1), (2, 1), (300, 1)]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "medium_dir"])
def test_similar_customers_have_no_false_positives_and_high_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = collect_rows(look_alikes.similar_customers(read_model(spark, data_dir)))
    expected = set(
        fetch_sql_rows(data_dir, plain_sql.statement("all_similar_customers"))
    )
    assert (
        expected
        and set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.9 * len(expected)
    )


def test_splitting_every_bucket_preserves_all_pairs(spark, small_dir):
    model = read_model(spark, small_dir)
    assert_same_rows(
        look_alikes.similar_customers(model, crowd=1),
        look_alikes.similar_customers(model),
    )


def test_customers_sharing_only_best_sellers_are_not_compared(spark):
    basket_items = [
        [*"ABCDEFGH", f"X{customer}", f"Y{customer}"] for customer in range(20_000)
    ]
    model = shop.build_model(spark, sales([*basket_items, [*basket_items[7], "Z"]]))
    assert collect_rows(look_alikes.similar_customers(model)) == [
        (7, 20_000, 10, 10 / 11)
    ]


def test_customers_with_identical_product_sets_share_matches(spark):
    codes = list("ABCDEFGHIJ")
    num_identical = CHUNK_SIZE + 20
    model = shop.build_model(
        spark, sales([codes] * num_identical + [[*codes, "K"], codes[:9]])
    )
    expected = [
        (low, high, 10, 10 / 11 if high == num_identical else 1.0)
        for low, high in combinations(range(num_identical + 1), 2)
    ]
    assert_same_rows(look_alikes.similar_customers(model), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [2, 256])
def test_finds_all_near_duplicate_descriptions(spark, crowd):
    rng = random.Random(9)
    texts = ["", "", "A", "B", "ABC"]
    for base in ("MUG", "RED TIN MUG", "A VERY LONG WALNUT BREAD BOARD, SET OF 4"):
        for _ in range(25):
            text = base
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", " ", "é", "\U0001d400"])
                    + text[pos + rng.randrange(2) :]
                )
            texts.append(text)
    products = [(f"P{i:03d}", text, 1, None) for i, text in enumerate(texts)]
    distances = [
        (a[0], b[0], edit_distance(a[1], b[1]))
        for a, b in combinations(products, 2)
        if a[1] and b[1]
    ]
    actual_df = near_texts.similar_product_descriptions(
        shop.create_df(spark, "products", products), crowd
    )
    assert_same_rows(actual_df, [pair for pair in distances if pair[2] <= 2])


def test_long_descriptions_are_compared_without_truncation(spark):
    prefix = "OAK SHELF " * 500
    products = [
        (code, prefix + suffix, 1, None)
        for code, suffix in (("A", "1234"), ("B", "12"), ("C", "WXYZ"))
    ]
    assert collect_rows(
        near_texts.similar_product_descriptions(
            shop.create_df(spark, "products", products)
        )
    ) == [("A", "B", 2)]
