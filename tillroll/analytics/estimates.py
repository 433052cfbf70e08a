"""Approximate aggregations using sketches: fixed-size summaries that are built per task and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.revenue import ALL, grain_label
from tillroll.analytics.rfm import SCORE_LEVELS
from tillroll.functions.clock import format_month
from tillroll.functions.text import UNICODE_SPACE, strip
from tillroll.model import Model

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a frequent value's count is under 0.04% of the total row count.
_MAX_ITEMS_TRACKED = 10_000

_RFM_SCORES = {
    "last_order_date": "recency_score",
    "frequency": "frequency_score",
    "monetary": "monetary_score",
}


def buyer_sketches(model: Model) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per country and month."""
    return (
        model.orders()
        .join(model.customers, "customer_id")
        .groupBy("country", format_month("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
        )
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` into order counts and estimated distinct buyers, cubed by country and month."""
    cubed = sketches.cube("country", "month").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return cubed.select(grain_label("country", "month").alias("grain"), "*").fillna(ALL)


def approx_order_value_quantiles(model: Model) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale value, by month and overall."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        model.sales()
        .join(model.line_totals(), "invoice_no")
        .withColumn("month", format_month("invoice_date"))
        .rollup("month")
        .agg(
            F.count("*").alias("order_count"),
            *(
                quantiles[i].alias(f"p{percentile}_value")
                for i, percentile in enumerate(percentiles)
            ),
        )
        .fillna(ALL)
    )


def approx_dominant_keys(export: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find heavy hitters: stock codes, customers and countries with an estimated row share of at least ``min_share``.

    The default includes every value with a share of 0.5% or more and excludes every value under 0.4%.
    """
    fields = ("stock_code", "customer_id", "country")
    values = export.select(
        *(
            strip(F.coalesce(name, F.lit("")), UNICODE_SPACE).alias(name)
            for name in fields
        )
    )
    k = F.lit(min(int(2 / min_share), _MAX_ITEMS_TRACKED))
    top_values = values.agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k", F.col(name), k, F.lit(_MAX_ITEMS_TRACKED)
            ).alias(name)
            for name in fields
        ),
    )
    return (
        top_values.unpivot("rows", list(fields), "field_name", "frequent")
        .select(
            "rows",
            "field_name",
            F.inline("frequent").alias("field_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= min_share * F.col("rows"))
        .drop("rows")
    )


def compute_rfm_cut_points(measures: DataFrame) -> DataFrame:
    """Return one row with the four approximate quintile boundaries of each measure from ``compute_rfm_measures``."""
    probabilities = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    return measures.agg(
        *(
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(name)
            for name in _RFM_SCORES
        )
    )


def score_against_cut_points(measures: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score each measure as 1 plus the number of cut points below it.

    Equal values get equal scores, and no sort is required.
    """
    scores = {
        score_name: 1
        + sum(
            (F.col(f"cuts.{name}")[i] < F.col(name)).cast("long")
            for i in range(SCORE_LEVELS - 1)
        )
        for name, score_name in _RFM_SCORES.items()
    }
    cut_points_struct = cut_points.select(F.struct(*_RFM_SCORES)).scalar()
    return (
        measures.withColumn("cuts", cut_points_struct).withColumns(scores).drop("cuts")
    )
