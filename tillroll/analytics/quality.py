"""Data quality metrics, and reports on the conflicts that the load resolves silently.

An ``export`` argument holds raw export rows; a ``lines`` argument holds the output of ``clean_lines``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import DAY, HOUR, MINUTE, format_month, seconds_between
from tillroll.functions.numbers import zero_if_null, percentage, safe_divide, sum_if
from tillroll.functions.text import UNICODE_SPACE, strip
from tillroll.model import Model
from tillroll.operators import normalize
from tillroll.operators.combine import join_summary, find_duplicate_keys, union_by_name
from tillroll.operators.ordering import with_preceding_aggregates
from tillroll.schema import EXPORT_FIELDS, GUEST_ID
from tillroll.sources.scratch import materialize

# Metric labels for the data quality report, in output order.
GUEST_SHARE = "Guest checkout invoices (%)"
CANCELLED_SHARE = "Cancelled invoices (%)"
BAD_PRICE_COUNT = "Line items with unit_price <= 0"
FEE_SHARE = "Non-product lines (postage/fees) as % of all lines"


def data_quality_report(model: Model) -> DataFrame:
    """Report the percentages of guest invoices, cancelled invoices and fee lines, and the non-positive price count."""

    def compute_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
        aggregated = df.agg(
            *(metric.cast("double").alias(label) for label, metric in metrics.items())
        )
        return aggregated.unpivot([], None, "metric", "value")

    invoice_metrics = {
        GUEST_SHARE: percentage(
            F.count_if(F.col("customer_id") == GUEST_ID), F.count("*"), 2
        ),
        CANCELLED_SHARE: percentage(
            F.count_if(F.col("is_cancelled") == 1), F.count("*"), 2
        ),
    }
    stock_code_counts = (
        model.invoice_lines.groupBy("stock_code")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("unit_price") <= 0).alias("bad_prices"),
        )
        .join(model.products, "stock_code", "left")
    )
    fee_lines = sum_if(F.col("is_product") == 0, "lines")
    matched_lines = sum_if(F.isnotnull("is_product"), "lines")
    line_metrics = {
        BAD_PRICE_COUNT: zero_if_null(F.sum("bad_prices")),
        FEE_SHARE: percentage(fee_lines, matched_lines, 2),
    }
    return union_by_name(
        [
            compute_metrics(model.invoices, invoice_metrics),
            compute_metrics(stock_code_counts, line_metrics),
        ]
    )


def profile_export_fields(export: DataFrame) -> DataFrame:
    """Return the null, blank, padded and distinct value counts and the maximum length of each export field."""
    value_counts = (
        export.unpivot([], EXPORT_FIELDS, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    value = F.col("value")
    stripped = strip(F.col("value"), UNICODE_SPACE)
    profiles = value_counts.groupBy("field_name").agg(
        sum_if(value.isNull(), "count").alias("null_count"),
        sum_if(stripped == "", "count").alias("blank_count"),
        sum_if((stripped != "") & (stripped != value), "count").alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).cast("long").alias("max_length"),
    )
    all_fields = export.sparkSession.tvf.explode(F.lit(EXPORT_FIELDS)).toDF(
        "field_name"
    )
    return all_fields.join(profiles, "field_name", "left").fillna(0)


def _aggregate_header_versions(lines: DataFrame) -> DataFrame:
    """Return one row per distinct version of each invoice header, with its first occurrence, line count and revenue."""
    header_versions = lines.groupBy(
        "invoice_no", *normalize.HEADER_COLUMNS, "country"
    ).agg(
        *normalize.first_row_aggregates(),
        F.count("*").alias("lines"),
        F.sum("line_revenue").alias("revenue"),
    )
    return materialize(header_versions)


def invoice_header_conflicts(lines: DataFrame) -> DataFrame:
    """Return invoices whose lines conflict on customer, date or country.

    The ``overruled_*`` columns cover lines whose customer or date is overridden by the invoice's first line.
    """
    header_versions = _aggregate_header_versions(lines)
    header = F.struct("customer_id", "invoice_date")
    conflicts = (
        header_versions.groupBy("invoice_no")
        .agg(
            *normalize.first_row_aggregates("customer_id", "invoice_date"),
            F.count("*").alias("claims"),
        )
        .filter(F.col("claims") > 1)
        .select("invoice_no", header.alias("settled"))
    )
    is_overridden = header != F.col("settled")
    return (
        join_summary(header_versions, conflicts, "invoice_no")
        .groupBy("invoice_no")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("invoice_date").alias("date_count"),
            F.count_distinct("country").alias("country_count"),
            sum_if(is_overridden, "lines").alias("overruled_lines"),
            sum_if(is_overridden, "revenue").alias("overruled_revenue"),
        )
    )


def country_attribution_gap(lines: DataFrame) -> DataFrame:
    """Compare revenue by the country on each source line with revenue by the country assigned in the model.

    The two differ for customers who changed country, and for guests, who all share the first guest's country.
    """
    header_versions = _aggregate_header_versions(lines)
    model_countries = (
        normalize.build_invoices(header_versions)
        .transform(
            join_summary, normalize.build_customers(header_versions), "customer_id"
        )
        .select(
            "invoice_no",
            F.col("country").alias("credited"),
            (F.col("customer_id") == GUEST_ID).alias("guest"),
        )
    )
    attributions = (
        header_versions.join(model_countries, "invoice_no")
        .groupBy(F.col("country").alias("stated"), "credited", "guest")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumn("moved", F.col("stated") != F.col("credited"))
        .unpivot(
            ["moved", "guest", "lines", "revenue"],
            ["stated", "credited"],
            "role",
            "country",
        )
    )
    is_stated = F.col("role") == "stated"
    return attributions.groupBy("country").agg(
        sum_if(is_stated, "revenue").alias("stated_revenue"),
        sum_if(~is_stated, "revenue").alias("model_revenue"),
        sum_if(is_stated & F.col("moved"), "lines").alias("lines_moved_out"),
        sum_if(is_stated & F.col("moved") & F.col("guest"), "lines").alias(
            "guest_lines_moved_out"
        ),
    )


def contested_descriptions(lines: DataFrame) -> DataFrame:
    """Rank descriptions by frequency for each stock code that has more than one. Rank 1 is the stored description."""
    description_counts = materialize(
        normalize.description_votes(lines).drop("price_sum", "price_count")
    )
    conflicts = (
        description_counts.groupBy("stock_code")
        .agg(F.sum("votes").alias("turnout"), F.count("*").alias("candidates"))
        .filter(F.col("candidates") > 1)
    )
    ranked = with_preceding_aggregates(
        join_summary(description_counts, conflicts, "stock_code"),
        ["stock_code"],
        [F.desc("votes"), "first_src_seq"],
        sums={"ahead": F.lit(1)},
    )
    return ranked.select(
        *description_counts.columns,
        safe_divide(F.col("votes"), F.col("turnout")).alias("vote_share"),
        (F.col("ahead") + 1).alias("vote_rank"),
    )


def near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line after cleaning.

    Exact deduplication misses these because their raw values differ in padding, case or number format.
    """
    match_keys = [
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "customer_id",
        "invoice_date",
    ]
    return (
        find_duplicate_keys(
            lines.select("src_seq", *match_keys, "line_revenue"),
            match_keys,
            F.min("src_seq").alias("first_src_seq"),
        )
        .filter(F.col("src_seq") > F.col("first_src_seq"))
        .select("src_seq", "first_src_seq", "invoice_no", "stock_code", "line_revenue")
    )


def late_lines_by_month(lines: DataFrame) -> DataFrame:
    """Summarize late-arriving lines by month, measuring each against the latest invoice date exported before it."""
    line_dates = materialize(lines.select("src_seq", "invoice_date"))
    with_running_max = with_preceding_aggregates(
        line_dates,
        [],
        ["src_seq"],
        maxima={"latest": F.col("invoice_date")},
        row_count=line_dates.count(),
    )
    lateness = F.greatest(seconds_between("invoice_date", "latest"), F.lit(0))
    return with_running_max.groupBy(format_month("invoice_date").alias("month")).agg(
        F.count("*").alias("line_count"),
        F.count_if(lateness > HOUR).alias("late_over_hour"),
        F.count_if(lateness > DAY).alias("late_over_day"),
        F.count_if(lateness > 7 * DAY).alias("late_over_week"),
        F.floor(F.max(lateness) / MINUTE).alias("max_late_minutes"),
    )
