"""Evaluate the ML models on the holdout quarter, compare them with simple baselines and check for data leakage."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_same_rows, fetch_sql_rows
from tillroll import plain_sql
from tillroll.analytics.rfm import rfm_scores
from tillroll.learning import (
    categories,
    clusters,
    demand,
    outlook,
    queries,
    recommend,
    return_risk,
    unusual,
)
from tillroll.schema import QUARTER_START
from tillroll.sources.tables import read_model


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_non_learned_columns_match_sql(
    result_df, data_dir: str, query_name: str, *prediction_cols: str
) -> None:
    """Assert that the result matches the reference SQL query, ignoring the prediction columns."""
    assert_same_rows(
        result_df.drop(*prediction_cols),
        fetch_sql_rows(data_dir, plain_sql.statement(query_name)),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize(
    ("query", "facts", "learned"),
    [
        (queries.predict_lapse, "lapse_outcomes", "lapse_probability"),
        (queries.predict_customer_spend, "spend_outcomes", "predicted_spend"),
        (queries.predict_order_returns, "return_outcomes", "return_probability"),
        (queries.forecast_product_demand, "demand_outcomes", "forecast_units"),
    ],
)
def test_labels_match_reference_sql_and_predictions_are_in_range(
    spark, request, tables, query, facts, learned
):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_non_learned_columns_match_sql(result_df, data_dir, facts, learned)
    assert (
        result_df.toPandas()[learned]
        .between(0, 1 if "probability" in learned else 10**6)
        .all()
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (outlook.predict_lapse, "lapsed"),
        (outlook.predict_customer_spend, "actual_spend"),
        (demand.forecast_product_demand, "actual_units"),
        (recommend.recommend_products, "bought_later"),
    ],
)
def test_predictions_do_not_leak_holdout_data(spark, small_dir, predict, outcome):
    model = read_model(spark, small_dir)
    assert_same_rows(
        predict(model).drop(outcome), predict(model.before(QUARTER_START)).drop(outcome)
    )


def test_every_labeled_quarter_yields_a_training_example(spark):
    model = shop.build_model(
        spark, [("1", 1, "2020-12-31 23:59", ["A"]), ("2", 1, "2021-04-01", ["A"])]
    )
    train_df, _ = outlook._build_customer_snapshots(model, QUARTER_START)
    assert_same_rows(
        train_df.select("quarters_back", "lapsed"),
        [(lag, int(lag != 10)) for lag in range(1, 12)],
    )


def test_return_predictions_do_not_leak_future_invoices(spark, medium_dir):
    model = read_model(spark, medium_dir)
    truncated_df, full_df = (
        return_risk.predict_order_returns(dataset)
        for dataset in (model.before("2023-11-10"), model)
    )
    assert_same_rows(
        truncated_df.drop("returned"),
        full_df.join(truncated_df, "invoice_no", "left_semi").drop("returned"),
    )


def test_lapse_probabilities_keep_up_with_recency_baseline_and_are_calibrated(
    spark, medium_dir
):
    pdf = queries.predict_lapse(spark, medium_dir).toPandas()
    assert (
        area_under_roc(pdf.lapsed, pdf.lapse_probability)
        >= area_under_roc(pdf.lapsed, pdf.silent_days) - 0.03
    )
    assert abs(pdf.lapse_probability.mean() - pdf.lapsed.mean()) <= 0.15


def test_predicted_spend_outperforms_previous_quarter_baseline(spark, medium_dir):
    pdf = queries.predict_customer_spend(spark, medium_dir).toPandas()
    rank_correlation = pdf.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.previous_spend
    assert 0.5 <= pdf.predicted_spend.sum() / pdf.actual_spend.sum() <= 2


def test_return_probabilities_meet_minimum_auc_and_are_calibrated(spark, large_dir):
    pdf = queries.predict_order_returns(spark, large_dir).toPandas()
    assert area_under_roc(pdf.returned, pdf.return_probability) >= 0.6
    assert 0.5 <= pdf.return_probability.mean() / pdf.returned.mean() <= 2


def test_demand_forecast_outperforms_recent_mean_baseline(spark, medium_dir):
    pdf = queries.forecast_product_demand(spark, medium_dir).toPandas()
    abs_errors = (
        pdf[["forecast_units", "baseline_units"]]
        .sub(pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_units < 0.9 * abs_errors.baseline_units


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_recommendations_fill_top_k_with_unpurchased_products_and_outperform_popularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT DISTINCT customer_id, stock_code, invoice_date < '{QUARTER_START}'
        FROM ({plain_sql.statement("product_lines")}) WHERE is_cancelled = 0 AND customer_id <> -1
    """
    purchases = pd.DataFrame(
        fetch_sql_rows(data_dir, sql), columns=["customer", "code", "past"]
    )
    history = purchases[purchases.past]
    holdout_pairs = set(
        zip(purchases.customer[~purchases.past], purchases.code[~purchases.past])
    )
    popular_codes = (
        history.groupby("code").size().sort_values(ascending=False, kind="stable").index
    )

    recs = (
        queries.recommend_products(spark, data_dir).toPandas().sort_values("list_rank")
    )
    assert set(recs.customer_id) <= set(history.customer)
    assert list(recs.bought_later) == [
        pair in holdout_pairs for pair in zip(recs.customer_id, recs.stock_code)
    ]
    baseline_hits = 0
    for customer, purchased in history.groupby("customer").code:
        candidates, customer_recs = (
            popular_codes[~popular_codes.isin(purchased)],
            recs[recs.customer_id == customer],
        )
        assert list(customer_recs.list_rank) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            customer_recs.stock_code.is_unique
            and customer_recs.stock_code.isin(candidates).all()
        )
        baseline_hits += sum(
            (customer, code) in holdout_pairs for code in candidates[:10]
        )
    assert tables == "awkward_dir" or recs.bought_later.sum() > 1.2 * baseline_hits


def test_customer_clusters_have_lower_inertia_than_spend_quintiles(spark, medium_dir):
    model = read_model(spark, medium_dir)
    feature_cols = ["days_since_last_order", "frequency", "monetary"]
    pdf = (
        clusters.customer_clusters(model)
        .join(rfm_scores(model), ["customer_id", *feature_cols], "full")
        .toPandas()
    )
    features = np.log1p(pdf[feature_cols].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.cluster_id).mean()
    nearest_cluster = centroids.index[
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    ]

    def compute_inertia(labels: pd.Series) -> float:
        return (
            (features - features.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert (
        set(pdf.cluster_id) == {1, 2, 3, 4, 5}
        and (nearest_cluster == pdf.cluster_id).mean() >= 0.95
    )
    assert compute_inertia(pdf.cluster_id) <= 0.75 * compute_inertia(pdf.monetary_score)


@pytest.mark.parametrize("count", [1, 3])
def test_identical_customers_share_a_cluster(spark, count):
    model = shop.build_model(
        spark,
        [(str(customer), customer, "2023-01-01", ["A"]) for customer in range(count)],
    )
    assert [row.cluster_id for row in clusters.customer_clusters(model).collect()] == [
        1
    ] * count


def test_categories_use_descriptions_and_fall_back_to_co_purchases(spark):
    product_types = {"M": "COFFEE MUG", "S": "GARDEN SPADE", "W": "WAX CANDLE"}
    descriptions = {
        f"{prefix}{i}": f"{colour} {name}"
        for prefix, name in product_types.items()
        for i, colour in enumerate("RGBY")
    }
    descriptions |= {"WORDLESS": "", "UNSOLD": ""}
    baskets = [
        [code for code in descriptions if code[0] == prefix] for prefix in product_types
    ] * 3
    model = shop.build_model(
        spark, [(str(i), 1, "2023-01-01", codes) for i, codes in enumerate(baskets)]
    )
    products_df = shop.create_df(
        spark,
        "products",
        [(code, text, 1, None) for code, text in descriptions.items()],
    )

    rows = categories.categorize_products(
        replace(model, products=products_df), categories=3
    ).collect()
    labels = {
        "M": "COFFEE / MUG",
        "S": "GARDEN / SPADE",
        "W": "CANDLE / WAX",
        "U": categories.UNCATEGORIZED,
    }
    assert {row.stock_code: row.category_label for row in rows} == {
        code: labels[code[0]] for code in descriptions
    }
    assert sum(row.net_revenue for row in rows) == model.invoice_lines.count()


def test_injected_anomalies_rank_highest_for_review(spark):
    rng = random.Random(2)

    def generate_normal_lines() -> list[tuple]:
        return [
            (code, rng.randint(2, 4), "5")
            for code in rng.sample("ABCDEF", rng.randint(2, 4))
        ]

    invoices = [
        (str(i), i % 20, f"2023-01-01 {10 + i % 6}:00", generate_normal_lines())
        for i in range(400)
    ]
    invoices += [
        ("price", 1, "2023-01-02 10:00", [*generate_normal_lines(), ("A", 3, "0.05")]),
        ("timing", 2, "2023-01-02 03:00", generate_normal_lines()),
        (
            "sign",
            3,
            "2023-01-02 10:00",
            [("A", -3, "5"), ("B", -3, "5"), ("C", -3, "5")],
        ),
        (
            "product_mix",
            4,
            "2023-01-02 10:00",
            [("X", 3, "5"), ("Y", 3, "5"), ("Z", 3, "5")],
        ),
        (
            "quantity",
            5,
            "2023-01-02 10:00",
            [*generate_normal_lines(), ("A", 300, "5")],
        ),
    ]
    scores_df = unusual.unusual_invoice_scores(shop.build_model(spark, invoices))
    assert sorted(row.review_rank for row in scores_df.collect()) == list(range(1, 406))
    assert all(
        row.invoice_no == row.main_reason
        for row in scores_df.where(F.col("review_rank") <= 5).collect()
    )
