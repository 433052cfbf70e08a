"""Validate approximate aggregations, samples and model fits against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tillroll import Model, plain_sql
from tillroll.analytics import prices, queries
from tillroll.operators.constraints import enforce_constraints
from tillroll.operators.flatten import UK_SPELLINGS, flatten_export, inject_defects
from tillroll.operators.sampling import sample_by_customer
from tillroll.plans.queries import sample_model_by_customer
from tillroll.schema import FEE_CODES
from tillroll.sources.tables import read_model


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def repartition_model(model: Model) -> Model:
    return Model(*(table.repartition(5) for table in model.tables().values()))


def assert_binomial(successes: int, trials: int, rate: float) -> None:
    assert (
        abs(successes - rate * trials) <= 5 * math.sqrt(trials * rate * (1 - rate)) + 1
    )


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT coalesce(country, 'ALL'), coalesce(month, 'ALL'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM invoices) JOIN customers USING (customer_id)
        WHERE is_cancelled = 0 AND customer_id <> -1
        GROUP BY CUBE (country, month)
    """
    estimates = queries.approx_distinct_buyers(spark, data_dir).collect()
    assert {row.grain for row in estimates} == {
        "country_month",
        "country",
        "month",
        "total",
    }
    for actual, exact in zip(
        sorted(row[1:] for row in estimates),
        sorted(fetch_sql_rows(data_dir, sql)),
        strict=True,
    ):
        assert actual == (*exact[:3], pytest.approx(exact[3], rel=0.05, abs=2))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT coalesce(invoice_date[:7], 'ALL'), list_sort(list(invoice_value))
        FROM ({plain_sql.statement("write_model")})
        WHERE is_cancelled = 0 AND line_count > 0
        GROUP BY ROLLUP (invoice_date[:7])
    """
    values_by_month = dict(fetch_sql_rows(data_dir, sql))
    for month, count, *quantiles in queries.approx_order_value_quantiles(
        spark, data_dir
    ).collect():
        values = values_by_month.pop(month)
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.002) * count + 1
            assert bisect_right(values, value) >= (probability - 0.002) * count - 1
    assert not values_by_month


def test_dominant_keys_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    fields = ("stock_code", "customer_id", "country")
    rows = fetch_sql_rows(data_dir, f"SELECT {', '.join(fields)} FROM raw_export")
    exact = Counter(
        (name, (value or "").strip(" \t\n\xa0"))
        for row in rows
        for name, value in zip(fields, row)
    )
    approx = {
        (name, value): count
        for name, value, count in queries.approx_dominant_keys(
            spark, data_dir
        ).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.005 * len(rows)} <= set(
        approx
    )
    for key, count in approx.items():
        assert exact[key] >= 0.004 * len(rows) and abs(
            count - exact[key]
        ) <= 0.001 * len(rows)


def test_approx_rfm_scores_match_exact_ranks_within_tolerance(spark, data_dir):
    scores_df = queries.approx_rfm_scores(spark, data_dir)
    sql = f"""
        SELECT customer_id, strftime(max(invoice_date), '%Y-%m-%d %H:%M'), count(DISTINCT invoice_no),
               sum(line_revenue)::DOUBLE
        FROM ({plain_sql.statement("product_lines")})
        WHERE is_cancelled = 0 AND customer_id <> -1
        GROUP BY customer_id
    """
    assert_same_rows(
        scores_df.select(scores_df.columns[:4]), fetch_sql_rows(data_dir, sql)
    )
    rows = scores_df.collect()
    tolerance = 0.01 * len(rows) + 1
    for metric_col, score_col in zip(scores_df.columns[1:4], scores_df.columns[4:]):
        values = sorted(row[metric_col] for row in rows)
        assert len({(row[metric_col], row[score_col]) for row in rows}) == len(
            set(values)
        )
        for row in rows:
            rank = bisect_left(values, row[metric_col])
            assert (
                5 * (rank - tolerance) // len(rows)
                <= row[score_col] - 1
                <= 5 * (rank + tolerance) // len(rows)
            )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_price_index_matches_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    from_clause = f"FROM ({plain_sql.statement('product_lines')}) WHERE is_cancelled = 0 AND unit_price > 0"
    months, codes, log_prices = zip(
        *fetch_sql_rows(
            data_dir, f"SELECT month, stock_code, ln(unit_price) {from_clause}"
        )
    )
    month_dummies, code_dummies = (
        np.array(values)[:, None] == np.unique(values) for values in (months, codes)
    )
    effects = np.linalg.lstsq(
        np.hstack([month_dummies[:, 1:], code_dummies]).astype(float), log_prices
    )[0]
    expected = zip(
        sorted(set(months)),
        month_dummies.sum(axis=0).tolist(),
        (100 * np.exp([0, *effects])).tolist(),
    )
    assert_same_rows(queries.monthly_price_index(spark, data_dir), expected)


def test_price_index_is_null_for_month_without_shared_products(spark):
    sales = [
        [("A", 1, "10")],
        [("Z", 1, "5")],
        [("A", 1, "11"), ("B", 1, "100")],
        [("B", 9, "200")],
    ]
    model = shop.build_model(
        spark,
        [
            (str(month), 1, f"2023-0{month}-01", lines)
            for month, lines in enumerate(sales, 1)
        ],
    )
    expected = [
        ("2023-01", 1, 100.0),
        ("2023-02", 1, None),
        ("2023-03", 2, 110.0),
        ("2023-04", 1, 220.0),
    ]
    assert_same_rows(prices.monthly_price_index(model), expected)


def test_sample_keeps_full_history_for_ten_percent_of_customers_per_country(
    spark, data_dir
):
    sql = """
        SELECT customer_id, country, count(DISTINCT invoice_no), count(quantity), coalesce(sum(line_revenue), 0)::DOUBLE
        FROM customers LEFT JOIN invoices USING (customer_id) LEFT JOIN invoice_lines USING (invoice_no)
        WHERE customer_id <> -1
        GROUP BY ALL
    """
    population = fetch_sql_rows(data_dir, sql)
    sample = collect_rows(sample_model_by_customer(spark, data_dir))
    assert set(sample) <= set(population)
    assert_binomial(len(sample), len(population), 0.1)
    for country, count in Counter(row[1] for row in population).items():
        assert_binomial(sum(row[1] == country for row in sample), count, 0.1)


def test_sample_satisfies_constraints_and_is_deterministic_per_seed(spark, medium_dir):
    model = read_model(spark, medium_dir)
    sample = sample_by_customer(model)
    enforce_constraints(sample)
    assert_same_rows(
        sample.products.select("stock_code"),
        sample.invoice_lines.select("stock_code").distinct(),
    )
    assert_same_rows(
        sample_by_customer(repartition_model(model)).customers, sample.customers
    )
    assert set(collect_rows(sample_by_customer(model, seed=1).customers)) != set(
        collect_rows(sample.customers)
    )


def test_defects_are_injected_at_expected_rates_without_other_changes(
    spark, medium_dir
):
    model = read_model(spark, medium_dir)
    clean = flatten_export(model).toPandas().set_index("src_seq").sort_index()
    rows = inject_defects(model).toPandas().set_index("src_seq").sort_index()
    dirty, duplicates = (
        rows[rows.copy_no == copy_no].drop(columns="copy_no") for copy_no in (0, 1)
    )
    assert len(duplicates) == duplicates.index.nunique() == 25 and duplicates.equals(
        dirty.loc[duplicates.index]
    )

    changed = dirty != clean
    is_product = ~clean.stock_code.isin(FEE_CODES)
    assert not changed[["invoice_no", "quantity", "invoice_date"]].any(axis=None)
    line_defects = {
        "description": [
            (clean.description.str.lower(), 0.08),
            ("  " + clean.description.str.title() + "  ", 0.06),
        ],
        "unit_price": [("0.0", 0.01)],
        "stock_code": [(" " + clean.stock_code + " ", 0.03)],
    }
    for field, defects in line_defects.items():
        defect_counts = [
            (is_product & changed[field] & (dirty[field] == value)).sum()
            for value, _ in defects
        ]
        assert sum(defect_counts) == changed[field].sum()
        for count, (value, rate) in zip(defect_counts, defects):
            assert_binomial(count, (is_product & (clean[field] != value)).sum(), rate)

    assert (dirty.groupby("invoice_no")[["customer_id", "country"]].nunique() == 1).all(
        axis=None
    )
    for field, dirty_values, eligible, rate in (
        ("customer_id", {""}, clean.customer_id != "", 0.06),
        (
            "country",
            set(UK_SPELLINGS[1:]),
            clean.country == UK_SPELLINGS[0],
            0.15 * 3 / 4,
        ),
    ):
        assert (
            set(dirty[field][changed[field]]) == dirty_values
            and eligible[changed[field]].all()
        )
        assert_binomial(
            clean.invoice_no[changed[field]].nunique(),
            clean.invoice_no[eligible].nunique(),
            rate,
        )


def test_defect_injection_is_deterministic_per_seed(spark, small_dir):
    model = read_model(spark, small_dir)
    assert_same_rows(inject_defects(repartition_model(model)), inject_defects(model))
    assert set(collect_rows(inject_defects(model, seed=1))) != set(
        collect_rows(inject_defects(model))
    )
    assert (
        inject_defects(
            shop.build_model(spark, [("1", 1, "2023-01-01", ["A", "B"])])
        ).count()
        == 4
    )
