"""Test the standard reports on inputs small enough to verify by hand. Report assertions depend on row order."""

from datetime import datetime, timedelta

import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillroll.analytics import (
    customers,
    orders,
    products,
    quality,
    retention,
    returns,
    revenue,
    rfm,
)
from tillroll.plans.load import load_export
from tillroll.presentation import format_output
from tillroll.sources.stored_model import open_model


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("model"))
    load_export(shop.export(spark, shop.SAMPLE_EXPORT_ROWS), location)
    return open_model(spark, location)


def shown(report_df) -> list[tuple]:
    return collect_rows(format_output(report_df))


def test_load_stores_first_country_and_most_frequent_description(model):
    assert_same_rows(
        model.customers, [(1, "United Kingdom"), (-1, "Germany"), (2, "france")]
    )
    assert_same_rows(
        format_output(model.products),
        [
            ("A1", "RED MUG", 1, 2.75),
            ("B2", "ZINC POT", 1, 5.0),
            ("C3", "SAMPLE", 1, None),
            ("POST", "POSTAGE", 0, 18.0),
        ],
    )


def test_data_quality_report(model):
    assert shown(quality.data_quality_report(model)) == [
        (quality.GUEST_SHARE, 33.33),
        (quality.CANCELLED_SHARE, 16.67),
        (quality.BAD_PRICE_COUNT, 1),
        (quality.FEE_SHARE, 12.5),
    ]


def test_revenue_is_net_of_cancellations_and_excludes_fees(model):
    expected = [
        ("2023-01", 10, 10),
        ("2023-02", 22, 32),
        ("2023-04", 12, 44),
        ("2023-11", -3, 41),
    ]
    assert shown(revenue.monthly_revenue_running_total(model)) == expected


def test_growth_skips_months_without_transactions(model):
    assert [row[-1] for row in shown(revenue.month_over_month_growth(model))] == [
        None,
        120.0,
        -45.5,
        -125.0,
    ]


def test_growth_is_null_after_zero_revenue_and_flips_sign_after_negative_revenue(spark):
    invoices = [
        (str(month), 1, f"2023-0{month}-01", [("A", units, "1")])
        for month, units in enumerate((0, -4, 2), 1)
    ]
    report_df = revenue.month_over_month_growth(shop.build_model(spark, invoices))
    assert [row[-1] for row in shown(report_df)] == [None, None, -150]


def test_guest_sales_are_attributed_to_first_guest_country(model):
    assert shown(products.top_products_by_country(model)) == [
        ("Germany", 1, "ZINC POT", 18),
        ("Germany", 2, "SAMPLE", 0),
        ("United Kingdom", 1, "RED MUG", 10),
        ("United Kingdom", 2, "ZINC POT", 4),
        ("france", 1, "RED MUG", 12),
    ]
    assert shown(products.top_products_by_country(model, ranks=1, countries=1)) == [
        ("Germany", 1, "ZINC POT", 18)
    ]


def test_tied_best_sellers_share_a_rank(spark):
    model = shop.build_model(
        spark, [("1", 1, "2023-01-01", ["A", "A", "A", "B", "B", "C", "C", "D"])]
    )
    assert [row[1:3] for row in shown(products.top_products_by_country(model))] == [
        (1, "A"),
        (2, "B"),
        (2, "C"),
    ]


def test_recency_counts_whole_days_and_score_can_be_reversed(model):
    assert shown(rfm.rfm_segments(model)) == [
        (1, "United Kingdom", 276, 2, 14, 2, 2, 2, "Lost / Inactive"),
        (2, "france", 211, 1, 12, 1, 1, 1, "Lost / Inactive"),
    ]
    assert [
        row.recency_score
        for row in rfm.rfm_segments(model, recent_is_high=True).collect()
    ] == [1, 2]


def test_every_rfm_segment_is_reachable(spark):
    # Customer ID -> (order day, order count)
    order_profiles = {1: (5, 5), 2: (4, 1), 3: (1, 4), 4: (2, 2), 5: (3, 3)}
    invoices = [
        (f"{c}-{n}", c, f"2023-01-0{day}", ["A"])
        for c, (day, count) in order_profiles.items()
        for n in range(count)
    ]
    segments = (
        rfm.rfm_scores(shop.build_model(spark, invoices))
        .orderBy("customer_id")
        .collect()
    )
    expected = [
        "Champion",
        "New / Promising",
        "At Risk (was loyal)",
        "Lost / Inactive",
        "Regular",
    ]
    assert [row.rfm_segment for row in segments] == expected


def test_cohort_retention(model):
    assert shown(retention.cohort_retention(model)) == [
        ("2023-01", 1, 1, 0, 0, 100),
        ("2023-04", 1, 0, 0, 0, 0),
    ]


def test_cohort_retention_spans_year_boundary_and_counts_orders_without_products(spark):
    invoices = [
        ("1", 1, "2022-12-31 23:59", ["POST"]),
        ("2", 1, "2023-02-01", []),
        ("C3", 1, "2023-01-05", ["A"]),
    ]
    report_df = retention.cohort_retention(
        shop.build_model(spark, invoices), offsets=(2, 1)
    )
    assert report_df.columns[2:] == [
        "active_month_2",
        "active_month_1",
        "retained_month_2_pct",
    ]
    assert shown(report_df) == [("2022-12", 1, 1, 0, 100)]


def test_cancellation_in_period_does_not_reactivate_lapsed_customer(model):
    expected = [
        (1, "United Kingdom", "2023-02-01 08:00", 32),
        (2, "france", "2023-11-04 10:00", 9),
    ]
    assert shown(customers.lapsed_customers(model)) == expected


def test_lapse_period_is_start_inclusive_and_end_exclusive(model):
    lapsed_df = customers.lapsed_customers(
        model, "2023-02-01 08:00", "2023-04-06 12:00"
    )
    assert [row.customer_id for row in lapsed_df.collect()] == [2]


@pytest.mark.parametrize(
    ("factor", "expected"),
    [(2, []), (1.75, []), (1.5, [("100", 1, "2023-01-31 19:00", 28)])],
)
def test_large_orders_include_fees_and_must_exceed_threshold(model, factor, expected):
    assert shown(orders.orders_above_customer_average(model, factor)) == expected


def test_low_volume_countries_are_filtered_out_but_count_in_overall_rate(model):
    assert shown(returns.cancellation_rate_by_country(model)) == []
    expected = [
        ("france", 2, 1, 50, 16.7),
        ("Germany", 2, 0, 0, 16.7),
        ("United Kingdom", 2, 0, 0, 16.7),
    ]
    assert (
        shown(returns.cancellation_rate_by_country(model, min_invoices=1)) == expected
    )


def test_duplicate_order_detection_ignores_line_order_but_not_repeated_lines(spark):
    submissions = [
        (0, ["A", "B"]),
        (10, ["B", "A"]),
        (11, ["A", "B", "B", "B"]),
        (21, ["A", "B"]),
    ]
    start = datetime(2023, 1, 1, 23, 55)
    model = shop.build_model(
        spark,
        [
            (str(offset), 1, str(start + timedelta(minutes=offset)), lines)
            for offset, lines in submissions
        ],
    )
    assert shown(orders.double_submitted_orders(model)) == [("10", 1, "0", 10, 2)]


def test_model_supports_sql_queries(model):
    assert collect_rows(
        model.sql("SELECT count(*) FROM invoices JOIN customers USING (customer_id)")
    ) == [(6,)]
