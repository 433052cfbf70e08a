"""Normalize clean invoice lines into the four model tables.

Conflicts are resolved by taking the line with the lowest ``src_seq``, so results never depend on physical row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import flag_product
from tillroll.functions.numbers import rounded_ratio, sum_if
from tillroll.model import Model
from tillroll.operators.ordering import with_row_number_by_key
from tillroll.schema import MODEL_SCHEMAS, MONEY

HEADER_COLUMNS = ("customer_id", "invoice_date", "is_cancelled")

_PRICE_SUM_TYPE = "decimal(28,4)"


def first_row_aggregates(*columns: str) -> list[Column]:
    """Return aggregate expressions for the given columns and ``src_seq`` of each group's first row."""
    return [
        *(F.min_by(name, "src_seq").alias(name) for name in columns),
        F.min("src_seq").alias("src_seq"),
    ]


def get_first_countries(lines: DataFrame) -> DataFrame:
    """Return each customer's first-seen country and the ``src_seq`` of that line."""
    # min_by on a string forces a sort aggregate, so first reduce to one row per customer and country with a hash aggregate.
    customer_countries = lines.groupBy("customer_id", "country").agg(
        *first_row_aggregates()
    )
    return customer_countries.groupBy("customer_id").agg(
        *first_row_aggregates("country")
    )


def build_customers(lines: DataFrame) -> DataFrame:
    """Build one row per customer with the first-seen country. All guests share one row, and therefore one country."""
    return get_first_countries(lines).drop("src_seq")


def get_first_headers(lines: DataFrame) -> DataFrame:
    """Return the header columns and ``src_seq`` of each invoice's first line."""
    return lines.groupBy("invoice_no").agg(*first_row_aggregates(*HEADER_COLUMNS))


def build_invoices(lines: DataFrame) -> DataFrame:
    """Build one row per invoice, taking all header columns from its first line."""
    return get_first_headers(lines).drop("src_seq")


def line_vote_aggregates(counted: Column | None = None) -> list[Column]:
    """Return aggregates over lines matching ``counted``: their count as ``votes``, and the sum and count of positive prices."""
    counted = F.lit(True) if counted is None else counted
    has_positive_price = counted & (F.col("unit_price") > 0)
    return [
        F.count_if(counted).alias("votes"),
        sum_if(has_positive_price, "unit_price")
        .cast(_PRICE_SUM_TYPE)
        .alias("price_sum"),
        F.count_if(has_positive_price).alias("price_count"),
    ]


def description_votes(lines: DataFrame, counted: Column | None = None) -> DataFrame:
    """Compute ``line_vote_aggregates`` per stock code and description. ``first_src_seq`` ignores the ``counted`` filter."""
    candidates = lines.groupBy("stock_code", "description")
    return candidates.agg(
        *line_vote_aggregates(counted), F.min("src_seq").alias("first_src_seq")
    )


def vote_total_aggregates() -> list[Column]:
    """Return aggregate expressions that merge ``description_votes`` rows. A null ``first_src_seq`` sorts first."""
    return [
        F.sum("votes").alias("votes"),
        F.sum("price_sum").cast(_PRICE_SUM_TYPE).alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.when(F.bool_and(F.isnotnull("first_src_seq")), F.min("first_src_seq")).alias(
            "first_src_seq"
        ),
    ]


def build_products_from_votes(votes: DataFrame) -> DataFrame:
    """Build products from ``description_votes``, using the most frequent description and breaking ties by first seen."""
    top_description = F.min_by(
        "description", F.struct(-F.col("votes"), "first_src_seq")
    )
    mean_price = rounded_ratio(F.sum("price_sum"), F.sum("price_count"), 2)
    return votes.groupBy("stock_code").agg(
        top_description.alias("description"),
        flag_product(F.col("stock_code")).alias("is_product"),
        mean_price.cast(MONEY).alias("unit_price_avg"),
    )


def build_products(lines: DataFrame) -> DataFrame:
    """Build one row per stock code, with its most frequent description and the mean of its positive prices."""
    return build_products_from_votes(description_votes(lines))


def build_invoice_lines(lines: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive line IDs in source order. ``lines`` should be materialized."""
    line_id_col, *detail_cols = MODEL_SCHEMAS["invoice_lines"].names
    return with_row_number_by_key(
        lines.select("src_seq", *detail_cols), "src_seq", line_id_col, first_id
    ).drop("src_seq")


TABLE_BUILDERS = {
    "customers": build_customers,
    "products": build_products,
    "invoices": build_invoices,
    "invoice_lines": build_invoice_lines,
}


def build_model(lines: DataFrame) -> Model:
    """Build all four model tables. Each one scans ``lines``, so it should be materialized."""
    return Model(**{table: build(lines) for table, build in TABLE_BUILDERS.items()})
