"""Test each analytics query on small edge-case datasets against hand-calculated results."""

from datetime import datetime

import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tests.shop import row
from tillroll.catalog import get_named_queries

HOME_COUNTRY = "Ruritania"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the test data, runs a named query and collects its rows.

    Export rows are assigned ``src_seq`` values of 10, 20 and so on.
    """

    def run_query(
        name: str,
        invoices: list[tuple] = (),
        export: list[tuple] = (),
        **tables: list[tuple],
    ) -> list[tuple]:
        raw_export = [
            (10 * position, *fields) for position, fields in enumerate(export, 1)
        ]
        data_dir = shop.write_tables(
            tmp_path,
            {**shop.build_tables(invoices), "raw_export": raw_export, **tables},
        )
        return collect_rows(get_named_queries()[name](spark, data_dir))

    return run_query


def orders(*rows: tuple) -> list[tuple]:
    """Build invoices from (customer_id, time, lines...) tuples, numbered from 1."""
    return [
        (str(number), customer_id, time, lines)
        for number, (customer_id, time, *lines) in enumerate(rows, 1)
    ]


def make_lines_from_revenues(**revenues: float) -> list[tuple]:
    return [(code, 1, str(revenue)) for code, revenue in revenues.items()]


def test_revenue_bridge_breaks_down_each_month_and_includes_fee_only_months(answer):
    invoices = [
        ("1", 1, "2023-01-31 23:59", make_lines_from_revenues(A=10, POST=3)),
        ("2", -1, "2023-01-05", make_lines_from_revenues(A=4)),
        ("C3", -1, "2023-01-06", make_lines_from_revenues(A=-4, POST=-1)),
        ("4", 1, "2023-03-01", make_lines_from_revenues(POST=7)),
    ]
    expected = [
        ("2023-01", 14.0, 4.0, -4.0, 10.0, 2.0, 12.0),
        ("2023-03", 0.0, 0.0, 0.0, 0.0, 7.0, 7.0),
    ]
    assert_same_rows(answer("revenue_bridge", invoices), expected)


def test_revenue_rollup_counts_distinct_buyers_across_months(answer):
    invoices = orders(
        (1, "2023-01-01", *make_lines_from_revenues(A=5, B=1)),
        (1, "2023-02-01", *make_lines_from_revenues(A=3)),
        (-1, "2023-02-02", *make_lines_from_revenues(A=2)),
    )
    assert_same_rows(
        answer("revenue_rollup", [*invoices, ("4", 2, "2023-02-03", ["POST"])]),
        [
            ("country_month", HOME_COUNTRY, "2023-01", 6.0, 1, 1),
            ("country_month", HOME_COUNTRY, "2023-02", 5.0, 2, 1),
            ("country_year", HOME_COUNTRY, "2023", 11.0, 3, 1),
            ("country", HOME_COUNTRY, "ALL", 11.0, 3, 1),
            ("month", "ALL", "2023-01", 6.0, 1, 1),
            ("month", "ALL", "2023-02", 5.0, 2, 1),
            ("year", "ALL", "2023", 11.0, 3, 1),
            ("total", "ALL", "ALL", 11.0, 3, 1),
        ],
    )


def test_daily_trend_fills_missing_days_and_uses_364_day_lag(answer):
    invoices = orders(
        (1, "2022-01-31", *make_lines_from_revenues(A=14)),
        (1, "2022-02-02", *make_lines_from_revenues(A=28)),
        (1, "2023-01-30", *make_lines_from_revenues(A=7)),
    )
    days = answer("daily_revenue_trend", invoices)
    assert len(days) == 365 and set(days) >= {
        ("2022-01-31", 14, 14, 14, 14, None),
        ("2022-02-01", 0, 7, 7, 0, None),
        ("2022-02-06", 0, 6, 6, 28, None),
        ("2022-02-07", 0, 4, 5.25, 28, None),
        ("2022-02-28", 0, 0, 1, 28, None),
        ("2023-01-29", 0, 0, 0, 0, None),
        ("2023-01-30", 7, 1, 0.25, 7, 14),
    }


def test_product_growth_rounds_half_away_from_zero_and_is_null_after_missing_month(
    answer,
):
    monthly_revenue = {
        "2022-01": 16,
        "2022-02": 17,
        "2022-04": -8,
        "2022-05": 0,
        "2022-06": 5,
        "2023-01": 15,
    }
    assert_same_rows(
        answer(
            "product_monthly_growth",
            orders(
                *(
                    (1, f"{month}-01", *make_lines_from_revenues(A=revenue))
                    for month, revenue in monthly_revenue.items()
                )
            ),
        ),
        [
            ("A", "2022-01", 16.0, 16.0, None, None),
            ("A", "2022-02", 17.0, 33.0, 6.3, None),
            ("A", "2022-04", -8.0, 25.0, None, None),
            ("A", "2022-05", 0.0, 25.0, -100.0, None),
            ("A", "2022-06", 5.0, 30.0, None, None),
            ("A", "2023-01", 15.0, 45.0, None, -6.3),
        ],
    )


def test_price_volume_split_compares_only_consecutive_months(answer):
    invoices = orders(
        (1, "2023-01-01", ("A", 2, "5"), ("B", 1, "3")),
        (-1, "2023-02-01", ("A", 3, "6"), ("A", 1, "0"), ("C", 1, "4")),
        (1, "2023-04-01", "A"),
    )
    assert answer("price_volume_split", invoices) == [("2023-02", 9, 5, 3, 4, -3)]


def test_next_abc_class_starts_at_exactly_80_and_95_percent(answer):
    classes = answer(
        "product_abc_classes",
        orders(
            (
                1,
                "2023-01-01",
                *make_lines_from_revenues(B=40, A=40, C=15, D=5, E=0, POST=99),
            )
        ),
    )
    expected = [
        ("A", 40.0, 1, 0.4, "A"),
        ("B", 40.0, 2, 0.8, "A"),
        ("C", 15.0, 3, 0.95, "B"),
        ("D", 5.0, 4, 1.0, "C"),
    ]
    assert_same_rows(classes, expected)


def test_best_sellers_share_rank_on_ties_and_compare_to_previous_calendar_month(answer):
    invoices = orders(
        (1, "2023-01-01", *make_lines_from_revenues(A=5, B=4, C=4, D=1)),
        (1, "2023-02-01", *make_lines_from_revenues(D=9, E=2)),
        (1, "2023-04-01", "D"),
    )
    assert_same_rows(
        answer(
            "best_seller_moves",
            [*invoices, ("C4", 1, "2023-02-02", make_lines_from_revenues(D=-9))],
        ),
        [
            (HOME_COUNTRY, "2023-01", "A", 5.0, 1, None),
            (HOME_COUNTRY, "2023-01", "B", 4.0, 2, None),
            (HOME_COUNTRY, "2023-01", "C", 4.0, 2, None),
            (HOME_COUNTRY, "2023-02", "D", 9.0, 1, 4),
            (HOME_COUNTRY, "2023-02", "E", 2.0, 2, None),
            (HOME_COUNTRY, "2023-04", "D", 1.0, 1, None),
        ],
    )


def test_return_rates_exclude_lines_with_wrong_quantity_sign(answer):
    invoices = [
        ("1", 1, "2023-01-01", [("A", 16, "1"), ("A", -1, "1"), ("B", 0, "1")]),
        ("C2", -1, "2023-01-02", [("A", -1, "1"), ("A", 2, "1"), ("B", -3, "1")]),
    ]
    expected = [("A", 16, 1, 2, 6.3, 25.0), ("B", 0, 3, 1, None, 25.0)]
    assert_same_rows(answer("product_return_rates", invoices), expected)


def test_return_matches_latest_order_line_at_or_before_its_timestamp(answer):
    invoices = [
        ("1", 1, "2023-01-01 10:00", [("A", 9, "1")]),
        ("2", 1, "2023-01-02 10:00", [("A", 5, "1"), ("A", 2, "1")]),
        ("C3", 1, "2023-01-02 10:00", [("A", -2, "1"), ("B", -1, "1")]),
        ("C4", 1, "2023-01-04 09:59", [("A", -3, "1")]),
        ("5", 1, "2023-01-05", ["B"]),
        ("C6", -1, "2023-01-06", [("A", -1, "1")]),
    ]
    expected = [
        (4, 1, "A", 3, "2", 0, False),
        (5, 1, "B", None, None, None, None),
        (6, 1, "A", 3, "2", 1, True),
    ]
    assert_same_rows(answer("match_returns_to_orders", invoices), expected)


def test_customer_summary_includes_cancellations_in_revenue_but_not_order_dates(answer):
    invoices = orders(
        (1, "2023-01-31 23:59", *make_lines_from_revenues(A=5, POST=1)),
        (1, "2023-02-01"),
        (-1, "2023-02-01", "A"),
    )
    assert_same_rows(
        answer(
            "customer_summary",
            [
                *invoices,
                ("C4", 1, "2023-03-01", make_lines_from_revenues(B=-2)),
                ("C5", 2, "2023-03-01", []),
            ],
        ),
        [
            (
                1,
                HOME_COUNTRY,
                2,
                1,
                "2023-01-31 23:59",
                "2023-02-01 00:00",
                2,
                1,
                3.0,
                1.0,
            ),
            (2, HOME_COUNTRY, 0, 1, None, None, 0, 0, 0.0, 0.0),
        ],
    )


def test_win_back_list_inactivity_period_is_half_open(answer):
    invoices = orders(
        (1, "2023-09-30 23:59", *make_lines_from_revenues(B=2, A=2, POST=9)),
        (2, "2023-10-01", "A"),
        (3, "2024-01-01"),
    )
    assert_same_rows(
        answer(
            "win_back_list",
            [
                *invoices,
                ("C4", 1, "2023-10-05", make_lines_from_revenues(A=-2)),
                ("C5", 4, "2023-01-01", []),
            ],
        ),
        [
            (1, HOME_COUNTRY, "2023-09-30 23:59", 11.0, "A", "A"),
            (3, HOME_COUNTRY, "2024-01-01 00:00", None, None, None),
        ],
    )


def test_new_customer_moves_others_to_lower_rfm_quintiles(answer):
    prior_orders = [
        (customer_id, f"2023-0{customer_id}-01", "A")
        for customer_id in range(1, 6)
        for _ in range(customer_id)
    ]
    assert_same_rows(
        answer(
            "rfm_segment_migration",
            orders(
                *prior_orders,
                (6, "2023-10-01", *make_lines_from_revenues(A=10)),
                (1, "2024-01-01", "A"),
            ),
        ),
        [
            ("Lost / Inactive", "Lost / Inactive", 2, 0.0),
            ("Regular", "Regular", 1, 0.0),
            ("Champion", "Regular", 1, 0.0),
            ("Champion", "Champion", 1, 0.0),
            ("Unscored", "New / Promising", 1, 10.0),
        ],
    )


def test_cohort_matrix_includes_every_month_since_first_order(answer):
    invoices = orders(
        (1, "2023-01-31", *make_lines_from_revenues(A=6)),
        (2, "2023-01-01"),
        (1, "2023-03-01", *make_lines_from_revenues(A=4, POST=1)),
    )
    cancellations = [
        ("C4", 1, "2022-12-31", make_lines_from_revenues(A=-50)),
        ("C5", 2, "2023-04-01", make_lines_from_revenues(A=-2)),
    ]
    assert_same_rows(
        answer("cohort_value_matrix", invoices + cancellations),
        [
            ("2023-01", 0, 2, 2, 100.0, 6.0, 3.0),
            ("2023-01", 1, 2, 0, 0.0, 0.0, 3.0),
            ("2023-01", 2, 2, 1, 50.0, 4.0, 5.0),
            ("2023-01", 3, 2, 0, 0.0, -2.0, 4.0),
        ],
    )


def test_lifecycle_counts_customer_as_returning_after_inactive_month(answer):
    order_dates = [
        (1, "01-01"),
        (1, "01-31"),
        (2, "01-05"),
        (1, "02-01"),
        (1, "04-01"),
        (3, "04-30"),
        (-1, "05-01"),
    ]
    invoices = [
        *orders(*((customer_id, f"2023-{day}") for customer_id, day in order_dates)),
        ("C8", 2, "2023-03-01", []),
    ]
    assert sorted(answer("customer_lifecycle_by_month", invoices)) == [
        ("2023-01", 2, 2, 0, 0, 0),
        ("2023-02", 1, 0, 1, 0, 1),
        ("2023-03", 0, 0, 0, 0, 1),
        ("2023-04", 2, 1, 0, 1, 0),
    ]


def test_repurchase_is_not_overdue_at_exactly_twice_the_median_interval(answer):
    order_dates = [
        *((1, day) for day in ("01", "01", "02", "05", "10", "23")),
        (2, "18 23:59"),
        (2, "22"),
        (3, "09"),
    ]
    invoices = orders(
        *(
            (customer_id, f"2023-01-{day}")
            for customer_id, day in [*order_dates, (3, "09 12:00"), (-1, "31")]
        )
    )
    expected = [(1, 5, 5.5, 4.0, 13, 8, False), (2, 2, 4.0, 4.0, 4, 9, True)]
    assert_same_rows(answer("repurchase_intervals", invoices), expected)


def test_active_customer_windows_span_exactly_30_and_90_days(answer):
    days = answer(
        "rolling_active_customers",
        orders((1, "2023-01-01"), (1, "2023-01-01 23:59"), (2, "2023-04-01")),
    )
    boundary_rows = {
        ("2023-01-30", 1, 1, 0),
        ("2023-01-31", 0, 1, 0),
        ("2023-03-31", 0, 1, 0),
        ("2023-04-01", 1, 1, 1),
    }
    assert len(days) == 91 and set(days) >= boundary_rows


def test_prior_average_excludes_same_minute_orders_and_threshold_is_exclusive(answer):
    customer_1_orders = [
        (1, "2023-01-01", *make_lines_from_revenues(A=10)),
        (1, "2023-01-02", *make_lines_from_revenues(A=20)),
        (1, "2023-01-02", *make_lines_from_revenues(A=20.01)),
    ]
    customer_2_orders = [
        (2, "2023-01-01"),
        (2, "2023-01-02", *make_lines_from_revenues(A=0)),
        (2, "2023-01-03", "POST"),
    ]
    assert_same_rows(
        answer(
            "orders_above_prior_average", orders(*customer_1_orders, *customer_2_orders)
        ),
        [
            ("3", 1, "2023-01-02 00:00", 20.01, 1, 10.0),
            ("6", 2, "2023-01-03 00:00", 1.0, 1, 0.0),
        ],
    )


def test_price_at_exactly_three_times_or_one_third_of_median_is_not_an_outlier(answer):
    lines = [
        ("A", 1, price) for price in ("0.9999", "1", "2", "4", "9", "9.0001", "0")
    ] + make_lines_from_revenues(B=-1, POST=0)
    assert sorted(answer("price_outliers", orders((1, "2023-01-01", *lines)))) == [
        (1, "A", 0.9999, 3, "low"),
        (6, "A", 9.0001, 3, "high"),
        (7, "A", 0, 3, "not_positive"),
        (8, "B", -1, None, "not_positive"),
    ]


def test_elasticity_requires_20_lines_and_3_prices_and_ignores_outliers(answer):
    elastic_sales = [(4, "1"), (2, "2"), (1, "4")] * 7
    inelastic_sales = [(3, price) for _, price in elastic_sales]
    sales = {
        "A": [*elastic_sales[:20], (50, "40")],
        "B": elastic_sales[:19],
        "C": elastic_sales[:2] * 10,
        "D": inelastic_sales,
    }
    invoices = orders(
        (1, "2023-01-01", *((code, *sale) for code in sales for sale in sales[code]))
    )
    assert sorted(answer("price_elasticity", invoices)) == [("A", 20, -1), ("D", 21, 0)]


def test_product_families_link_transitively_at_3_shared_baskets_and_20_percent_overlap(
    answer,
):
    baskets = (
        ["AB"] * 3 + ["A"] * 12 + ["BE"] * 3 + ["CD"] * 3 + ["C"] * 13 + ["FG"] * 2
    )
    families = answer(
        "product_families", orders(*((1, "2023-01-01", *codes) for codes in baskets))
    )
    assert_same_rows(
        families,
        [(code, "A", 3) for code in "ABE"] + [(code, code, 1) for code in "CDFG"],
    )


def test_reconciliation_reports_one_unmatched_line_when_stored_twice_and_exported_once(
    answer,
):
    stored = [
        ("100", 1, "2023-01-31 19:00", [("A1", 2, "2.5")] * 2),
        ("101", 2, "2023-01-31 19:00", []),
    ]
    export = [
        row(unit_price="2.500"),
        row(stock_code="B", quantity="1"),
        row(invoice_no="101"),
        row(invoice_no="102"),
    ]
    expected = [("100", False, 1, 1, -2.5), ("101", True, 0, 1, 5.0)]
    assert_same_rows(answer("reconcile_export_with_model", stored, export), expected)


def test_staged_row_is_rejected_with_first_failed_check(answer):
    headers = [("1", 1), ("2", 1), ("2", 1), ("2", None), ("3", 9), ("4", 1)]
    lines = [(10, "4", "A"), (11, "3", "B"), (12, "1", "a"), (None, "1", "A")]
    staged = {
        "staged_invoices": [(*header, datetime(2024, 1, 1), 0) for header in headers],
        "staged_lines": [shop.line(*line, 1, "1") for line in lines],
    }
    assert_same_rows(
        answer("reject_staged_rows", orders((1, "2023-01-01", "A")), **staged),
        [
            ("staged_invoices", "2", "conflicting_key", 2),
            ("staged_invoices", "2", "null_value", 1),
            ("staged_invoices", "3", "unknown_customer", 1),
            ("staged_lines", "11", "unknown_invoice", 1),
            ("staged_lines", "12", "unknown_product", 1),
            ("staged_lines", None, "null_value", 1),
        ],
    )


def test_country_history_orders_late_arriving_invoices_by_invoice_date(answer):
    records = [
        ("1", "3/1", HOME_COUNTRY),
        ("2", "2/1", "France"),
        ("2", "2/1", "Spain"),
        ("3", "1/1", HOME_COUNTRY),
        ("4", "2/15", ""),
    ]
    export = [
        row(invoice_no=number, invoice_date=f"{day}/2023 9:00", country=country)
        for number, day, country in records
    ]
    assert sorted(
        answer("customer_country_history", orders((1, "2023-06-01")), export)
    ) == [
        (1, 1, HOME_COUNTRY, None, "2023-02-01 09:00"),
        (1, 2, "France", "2023-02-01 09:00", "2023-03-01 09:00"),
        (1, 3, HOME_COUNTRY, "2023-03-01 09:00", None),
    ]


def test_profile_distinguishes_null_blank_and_padded_values_and_counts_code_points(
    answer,
):
    countries = [None, "", "\xa0", "\tUK", "UK", "UK", "\U0001d400" * 4]
    profile = answer(
        "profile_export_fields", export=[row(country=country) for country in countries]
    )
    assert len(profile) == 8 and set(profile) >= {
        ("country", 1, 2, 1, 5, 4),
        ("quantity", 0, 0, 0, 1, 1),
    }


def test_header_conflicts_are_detected_after_cleaning(answer):
    consistent_rows = [
        row(),
        row(country=" united kingdom", invoice_date="1/31/2023 19:0"),
    ]
    conflicting_rows = [
        row(invoice_no="101"),
        row(invoice_no="101", customer_id=""),
        row(invoice_no="101", country=""),
    ]
    assert answer(
        "invoice_header_conflicts", export=consistent_rows + conflicting_rows
    ) == [("101", 3, 2, 1, 2, 1, 5)]


def test_description_ranking_breaks_ties_by_first_occurrence_and_ignores_exact_duplicates(
    answer,
):
    export = [
        row(description=text) for text in ("mug", "cup", " CUP", "Mug", "", "cup")
    ]
    export += [row(stock_code="B", description=text) for text in ("pot", "POT")]
    expected = [
        ("A1", "MUG", 2, 10, 0.4, 1),
        ("A1", "CUP", 2, 20, 0.4, 2),
        ("A1", "", 1, 50, 0.2, 3),
    ]
    assert_same_rows(answer("contested_descriptions", export=export), expected)


def test_near_duplicates_match_on_parsed_values_and_reference_first_occurrence(answer):
    export = [
        row(),
        row(),
        row(quantity="+2", description="cup"),
        row(unit_price="2.5"),
        row(unit_price="2.51"),
    ]
    expected = [(30, 10, "100", "A1", 5.0), (40, 10, "100", "A1", 5.0)]
    assert_same_rows(answer("near_duplicate_lines", export=export), expected)


def test_guests_and_relocated_customers_are_attributed_to_their_first_country(answer):
    records = [("", "France"), ("", "Spain"), ("1", "UK"), ("1", "Spain")]
    export = [
        row(invoice_no=str(i), customer_id=customer_id, country=country)
        for i, (customer_id, country) in enumerate(records)
    ]
    expected = [
        ("France", 5.0, 10.0, 0, 0),
        ("Spain", 10.0, 0.0, 2, 1),
        ("United Kingdom", 5.0, 10.0, 0, 0),
    ]
    assert_same_rows(answer("country_attribution_gap", export=export), expected)


def test_hour_day_and_week_lateness_thresholds_are_exclusive(answer):
    times = [
        ("2/8", "0:00"),
        ("2/7", "23:00"),
        ("2/7", "22:59"),
        ("2/7", "0:00"),
        ("2/6", "23:59"),
        ("2/1", "0:00"),
    ]
    export = [
        row(invoice_date=f"{day}/2023 {time}")
        for day, time in [*times, ("1/31", "23:59")]
    ]
    expected = [("2023-01", 1, 1, 1, 1, 10_081), ("2023-02", 6, 4, 2, 0, 10_080)]
    assert_same_rows(answer("late_lines_by_month", export=export), expected)
