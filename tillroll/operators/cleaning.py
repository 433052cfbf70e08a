"""Deduplicate, parse and validate raw export rows to produce typed invoice lines.

An *export* has the eight string fields plus ``src_seq``, a unique sequence number that defines the row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import fields
from tillroll.functions.generators import with_pushdown_barrier
from tillroll.operators.combine import aggregate_high_cardinality
from tillroll.schema import EXPORT_FIELDS

_FIELD_PARSERS = {
    "invoice_no": fields.normalize_invoice_no,
    "stock_code": fields.normalize_stock_code,
    "description": fields.normalize_description,
    "quantity": fields.parse_quantity,
    "invoice_date": fields.parse_invoice_date,
    "unit_price": fields.parse_unit_price,
    "customer_id": fields.assign_guest,
    "country": fields.canonicalize_country,
}

# Fields that can fail validation, in priority order: the first invalid one is reported as ``bad_field``.
VALIDATED_FIELDS = ("quantity", "unit_price", "customer_id", "invoice_date")

LINE_COLUMNS = ["src_seq", *EXPORT_FIELDS, "is_cancelled", "line_revenue", "bad_price"]


def dedup_exact(export: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on all eight raw fields and any ``extra_keys``, keeping the first row and counting ``copies``.

    This runs before cleaning, so rows that differ only in whitespace or case are all kept. Nulls are treated as
    empty strings. Memory per task is bounded regardless of export size, even if a row repeats millions of times.
    """
    aggregates = F.min("src_seq").alias("src_seq"), F.count("*").alias("copies")
    deduplicated = aggregate_high_cardinality(
        export.fillna("", EXPORT_FIELDS), [*EXPORT_FIELDS, *extra_keys], *aggregates
    )
    return deduplicated.select(*extra_keys, "src_seq", *EXPORT_FIELDS, "copies")


def parse_rows(export: DataFrame) -> DataFrame:
    """Parse each row's fields into typed columns and record the first malformed field in ``bad_field``.

    The original strings are kept in the ``raw`` struct, and additional columns are passed through. Use
    ``select_valid_lines`` and ``malformed`` to split the result.
    """
    raw_cols = {name: F.coalesce(name, F.lit("")) for name in EXPORT_FIELDS}
    parsed_cols = {
        name: parser(raw_cols[name]) for name, parser in _FIELD_PARSERS.items()
    }
    parsed = export.select(
        *(name for name in export.columns if name not in EXPORT_FIELDS),
        F.struct(*(raw_cols[name].alias(name) for name in EXPORT_FIELDS)).alias("raw"),
        *(
            parsed_cols[name].alias(name)
            for name in EXPORT_FIELDS
            if name not in VALIDATED_FIELDS
        ),
        with_pushdown_barrier(**{name: parsed_cols[name] for name in VALIDATED_FIELDS}),
    )
    return parsed.withColumns(
        {
            "is_cancelled": fields.flag_cancellation(F.col("invoice_no")),
            "line_revenue": fields.line_revenue(F.col("quantity"), F.col("unit_price")),
            "bad_price": fields.flag_bad_price(F.col("unit_price")),
            "bad_field": _first_bad_field_value(
                {name: F.lit(name) for name in VALIDATED_FIELDS}
            ),
        }
    )


def _first_bad_field_value(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.isnull(name), value) for name, value in values.items())
    )


def select_valid_lines(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the parsed rows that passed validation as invoice lines, with any ``extra_cols``."""
    return parsed.filter(F.isnull("bad_field")).select(*LINE_COLUMNS, *extra_cols)


def malformed(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the parsed rows to quarantine, with their raw values, the failure reason and any ``extra_cols``."""
    return parsed.filter(F.isnotnull("bad_field")).select(
        "src_seq",
        "raw.*",
        "bad_field",
        _first_bad_field_value(
            {name: F.col(f"raw.{name}") for name in VALIDATED_FIELDS}
        ).alias("bad_value"),
        sum(F.isnull(name).cast("long") for name in VALIDATED_FIELDS).alias(
            "bad_field_count"
        ),
        *extra_cols,
    )


def clean_lines(export: DataFrame) -> DataFrame:
    """Return typed, normalized invoice lines with exact duplicates and malformed rows removed."""
    return select_valid_lines(parse_rows(dedup_exact(export)))


def clean_lines_with_duplicates(export: DataFrame) -> DataFrame:
    """Apply ``clean_lines`` without deduplication, avoiding its only full shuffle of the export.

    A duplicate is never the first row of a group, so this is safe for consumers that only use first occurrences.
    """
    return select_valid_lines(parse_rows(export))
