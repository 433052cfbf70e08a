"""Load steps exposed as named queries. Each takes a SparkSession and the directory containing the input tables.

The queries publish nothing and are used to preview a rule's effect on an export before loading it. Field-level
queries return every export row, with null for malformed values.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.model import Model
from tillroll.operators import cleaning, constraints, flatten, normalize
from tillroll.presentation import format_output
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_model, read_raw_export, read_table


def _select_parsed_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return format_output(
        cleaning.parse_rows(read_raw_export(spark, data_dir)).select(
            "src_seq", *columns
        )
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_raw_export(spark, data_dir))


def dedup_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical export rows, keeping the first occurrence and the occurrence count."""
    return cleaning.dedup_exact(read_raw_export(spark, data_dir))


def clean_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export as typed, normalized invoice lines."""
    return format_output(_lines(spark, data_dir))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's normalized invoice number and stock code."""
    return _select_parsed_columns(spark, data_dir, "invoice_no", "stock_code")


def normalize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's description in upper case, with normalized whitespace."""
    return _select_parsed_columns(spark, data_dir, "description")


def canonicalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's canonical country name."""
    return _select_parsed_columns(spark, data_dir, "country")


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export row's quantity and unit price as numbers."""
    return _select_parsed_columns(spark, data_dir, "quantity", "unit_price")


def assign_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's customer ID, using -1 for guests."""
    return _select_parsed_columns(spark, data_dir, "customer_id")


def flag_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export rows that belong to a cancellation."""
    return _select_parsed_columns(spark, data_dir, "invoice_no", "is_cancelled")


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export row's invoice timestamp."""
    return _select_parsed_columns(spark, data_dir, "invoice_date")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's quantity times unit price, rounded to cents."""
    return _select_parsed_columns(spark, data_dir, "line_revenue")


def flag_bad_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export rows with a zero or negative price."""
    return _select_parsed_columns(spark, data_dir, "unit_price", "bad_price")


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customers table from the export, using each customer's first-seen country."""
    return normalize.build_customers(
        cleaning.clean_lines_with_duplicates(read_raw_export(spark, data_dir))
    )


def build_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoices table from the export, taking each header from the invoice's first line."""
    return format_output(
        normalize.build_invoices(
            cleaning.clean_lines_with_duplicates(read_raw_export(spark, data_dir))
        )
    )


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the products table from the export, including fees."""
    return format_output(normalize.build_products(_lines(spark, data_dir)))


def canonical_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description for each stock code in the export."""
    return build_products(spark, data_dir).select("stock_code", "description")


def average_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the positive prices for each stock code in the export."""
    return build_products(spark, data_dir).select("stock_code", "unit_price_avg")


def flag_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stock code in the export as a product or a fee."""
    return build_products(spark, data_dir).select("stock_code", "is_product")


def build_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice lines table from the export, numbered in source order."""
    return format_output(
        normalize.build_invoice_lines(materialize(_lines(spark, data_dir)))
    )


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the export through the model: normalize it into four tables, then flatten it again."""
    model = normalize.build_model(materialize(_lines(spark, data_dir)))
    return flatten.flatten_export(Model(*map(materialize, model.tables().values())))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the violations of each constraint that the model would have after appending the staged batch."""
    stored = read_model(spark, data_dir)
    combined = replace(
        stored,
        invoices=stored.invoices.unionByName(
            read_table(spark, data_dir, "staged_invoices")
        ),
        invoice_lines=stored.invoice_lines.unionByName(
            read_table(spark, data_dir, "staged_lines")
        ),
    )
    return constraints.check_constraints(combined)


def flatten_model_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored model into a flat export."""
    return flatten.flatten_export(read_model(spark, data_dir))


def inject_export_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored model into a flat export, injecting defects at known rates."""
    return flatten.inject_defects(read_model(spark, data_dir))
