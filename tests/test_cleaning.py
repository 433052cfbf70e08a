"""Tests for parsing raw export rows into typed lines. All data is synthetic, much of it intentionally malformed."""

import sys
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillroll.functions import fields
from tillroll.functions.numbers import percentage, rounded_ratio
from tillroll.functions.text import title_case
from tillroll.operators import cleaning, normalize
from tillroll.sources.tables import read_raw_export

PARSE_CASES = {
    "quantity": {
        "+3": 3,
        "007": 7,
        "\xa0-99999999\n": -99999999,
        **dict.fromkeys(
            [
                "",
                None,
                "1.5",
                "1 0",
                "123456789",
                "--1",
                "1e2",
                "1_0",
                "\N{ARABIC-INDIC DIGIT ONE}",
            ]
        ),
    },
    "unit_price": {
        "0.001": Decimal("0.001"),
        " -2 ": Decimal(-2),
        "+99999999.9999": Decimal("99999999.9999"),
        **dict.fromkeys(
            ["", None, "2,50", ".5", "5.", "1.00001", "NaN", "£4.20", "123456789"]
        ),
    },
    "customer_id": {
        **dict.fromkeys(["", None, " \t\xa0", "-1"], -1),
        "+007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["12.0", "guest", "9" * 19]),
    },
    "invoice_date": {
        "2/1/2023 8:5": datetime(2023, 2, 1, 8, 5),
        "\t02/29/2024 23:59\n": datetime(2024, 2, 29, 23, 59),
        "03/26/2023 01:30": datetime(2023, 3, 26, 1, 30),
        "1/1/1900 0:00": datetime(1900, 1, 1),
        "12/31/9999 23:59": datetime(9999, 12, 31, 23, 59),
        **dict.fromkeys(
            [
                "",
                None,
                "02/29/2023 10:00",
                "13/01/2023 10:00",
                "0/1/2023 10:00",
                "12/31/1899 10:00",
            ]
        ),
        **dict.fromkeys(
            [
                "1/1/2023 24:00",
                "1/1/2023 1:60",
                "1/1/2023  1:00",
                "1/1/2023 1:00:00",
                "2023-01-01 10:00",
            ]
        ),
    },
    "country": {
        **dict.fromkeys(["uk", " U.K.", "UNITED kingdom\xa0"], "United Kingdom"),
        "United  Kingdom": "United  Kingdom",
        " france ": "france",
        None: "",
    },
    "invoice_no": {" c17\t": "c17", "1  7": "1  7", None: ""},
    "stock_code": {" bank charges\xa0": "BANK CHARGES", "ß1": "SS1"},
}


def parse_field_values(spark, field: str, raw_values: list) -> list:
    export_df = shop.export(
        spark, [shop.row(**{field: raw_value}) for raw_value in raw_values]
    )
    return [
        value
        for (value,) in collect_rows(
            cleaning.parse_rows(export_df).orderBy("src_seq").select(field)
        )
    ]


@pytest.mark.parametrize("field", PARSE_CASES)
def test_parses_valid_values_and_returns_null_for_malformed(spark, field):
    assert parse_field_values(spark, field, list(PARSE_CASES[field])) == list(
        PARSE_CASES[field].values()
    )


def test_text_cleaning_matches_python_string_methods(spark):
    whitespace = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    invisible_chars = [
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\x00",
    ]
    texts = [
        f"{space}Fuß{space}{space}\N{LATIN SMALL LIGATURE FI}é{space}"
        for space in whitespace + invisible_chars
    ]
    texts += ["a" + " " * 50_000 + "é", "é", " "]
    assert parse_field_values(spark, "description", texts) == [
        " ".join(text.upper().split()) for text in texts
    ]
    assert parse_field_values(spark, "invoice_no", texts) == [
        text.strip() for text in texts
    ]


def test_title_case_capitalizes_each_run_of_letters(spark):
    texts = ['CRÈME TIN-POT 30\\40CM, 12"', "BAKER'S SCOOP", ""]
    assert list(
        spark.range(1).select(*(title_case(F.lit(text)) for text in texts)).first()
    ) == [text.title() for text in texts]


def test_reports_first_malformed_field_with_raw_value(spark):
    rows = [
        shop.row(invoice_date="soon", customer_id=" x "),
        shop.row(),
        shop.row(quantity=None),
    ]
    rejected_df = cleaning.malformed(cleaning.parse_rows(shop.export(spark, rows)))
    assert_same_rows(
        rejected_df.select(
            "src_seq", "invoice_date", "bad_field", "bad_value", "bad_field_count"
        ),
        [
            (10, "soon", "customer_id", " x ", 2),
            (30, "01/31/2023 19:00", "quantity", "", 1),
        ],
    )


def test_deduplicates_on_raw_values_treating_null_as_empty(spark):
    rows = [
        shop.row(country=" "),
        shop.row(country=None),
        shop.row(country=""),
        shop.row(country=" "),
    ]
    assert_same_rows(
        cleaning.dedup_exact(shop.export(spark, rows)).select("src_seq", "copies"),
        [(10, 2), (20, 2)],
    )


def test_line_revenue_rounds_half_away_from_zero_and_does_not_overflow(spark):
    cases = [
        ("1", "2.005"),
        ("-1", "2.005"),
        ("3", "0.001"),
        ("99999999", "99999999.9999"),
    ]
    lines_df = cleaning.clean_lines(
        shop.export(spark, [shop.row(quantity=q, unit_price=p) for q, p in cases])
    )
    revenues = [
        str(revenue)
        for (revenue,) in collect_rows(
            lines_df.orderBy("src_seq").select("line_revenue")
        )
    ]
    assert revenues == ["2.01", "-2.01", "0.00", "9999999899990000.00"]


def test_ratios_avoid_double_rounding(spark):
    just_under_half = rounded_ratio(F.lit(5 * 10**14 - 1), F.lit(10**16), 1)
    ratio_cols = [
        just_under_half,
        rounded_ratio(F.lit(1), F.lit(-20), 1),
        percentage(F.lit(1), F.lit(0), 1),
    ]
    assert list(spark.range(1).select(*ratio_cols).first()) == [
        0,
        Decimal("-0.1"),
        None,
    ]


def test_field_function_defaults_can_be_overridden(spark):
    result_df = spark.range(1).select(
        fields.canonicalize_country(F.lit(" EIRE"), {"eire": "Ireland"}),
        fields.canonicalize_country(F.lit("uk"), {}),
        fields.assign_guest(F.lit(""), guest_id=0),
        fields.flag_cancellation(F.lit("r17"), prefix="R"),
        fields.flag_product(F.lit("POST"), fee_codes=["WRAP"]),
    )
    assert list(result_df.first()) == ["Ireland", "uk", 0, 1, 1]


def test_model_is_independent_of_partitioning_and_row_order(
    spark, awkward_dir, many_partitions
):
    export_df = read_raw_export(spark, awkward_dir)
    original_model, repartitioned_model = (
        normalize.build_model(cleaning.clean_lines(df))
        for df in (export_df, export_df.repartition(7))
    )
    for name, table in original_model.tables().items():
        assert_same_rows(table, repartitioned_model.tables()[name])
