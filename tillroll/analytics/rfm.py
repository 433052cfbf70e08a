"""Recency, frequency and monetary value (RFM) scoring and customer segmentation."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import elapsed_days, seconds_between
from tillroll.functions.numbers import zero_if_null
from tillroll.model import Model
from tillroll.operators.ordering import with_ntiles
from tillroll.schema import QUARTER_END, QUARTER_START
from tillroll.session import run_concurrently

SCORE_LEVELS = 5


def compute_rfm_measures(model: Model) -> DataFrame:
    """Compute each customer's last order date, order count and revenue from orders with a product line."""
    return (
        model.orders()
        .join(model.product_totals(), "invoice_no")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_order_date"),
            F.count("*").alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
    )


def build_rfm_profiles(model: Model) -> DataFrame:
    """Join ``compute_rfm_measures`` to customers and add days since last order, as of the latest invoice."""
    return (
        compute_rfm_measures(model)
        .join(model.customers, "customer_id")
        .withColumn("as_of", model.latest_invoice_date())
        .withColumn("days_since_last_order", elapsed_days("last_order_date", "as_of"))
    )


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map recency, frequency and monetary scores (1 to 5) to a segment label."""
    high_recency = recency >= 4
    low_recency = recency <= 2
    high_frequency = frequency >= 4
    low_frequency = frequency <= 2
    return (
        F.when(high_recency & high_frequency & (monetary >= 4), "Champion")
        .when(high_recency & low_frequency, "New / Promising")
        .when(low_recency & high_frequency, "At Risk (was loyal)")
        .when(low_recency & low_frequency, "Lost / Inactive")
        .otherwise("Regular")
    )


def rfm_scores(model: Model, recent_is_high: bool = True) -> DataFrame:
    """Compute the three RFM quintile scores and the segment for every customer.

    Quintiles are exact: bucket sizes differ by at most one, and ties are broken by customer ID.
    The most recent customers score 5, or 1 if ``recent_is_high`` is false.
    """
    seconds_since_last_order = seconds_between("last_order_date", "as_of")
    measures = {
        "recency_score": (
            -seconds_since_last_order if recent_is_high else seconds_since_last_order
        ),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    scored = with_ntiles(
        build_rfm_profiles(model), measures, "customer_id", SCORE_LEVELS
    )
    return scored.select(
        "customer_id",
        "country",
        "days_since_last_order",
        "frequency",
        "monetary",
        *measures,
        rfm_segment(*map(F.col, measures)).alias("rfm_segment"),
    )


def rfm_segments(
    model: Model, limit: int = 25, recent_is_high: bool = False
) -> DataFrame:
    """Return the top customers by spend, scored against all customers.

    By default this standard report gives the *most recent* customers recency 1, so a top customer who ordered
    last week is labelled at risk. For campaigns, pass ``recent_is_high=True`` or use ``rfm_scores``.
    """
    return (
        rfm_scores(model, recent_is_high)
        .orderBy(F.desc("monetary"), "customer_id")
        .limit(limit)
    )


def rfm_segment_migration(
    model: Model, start: str = QUARTER_START, end: str = QUARTER_END
) -> DataFrame:
    """Compute the customer count and incremental spend for each segment transition between two dates."""
    aggregated_model = model.summed()
    scores = run_concurrently(
        model.spark,
        {
            date: partial(rfm_scores, aggregated_model.before(date))
            for date in (start, end)
        },
    )
    start_segments = scores[start].select(
        "customer_id",
        F.col("rfm_segment").alias("from_segment"),
        F.col("monetary").alias("monetary_before"),
    )
    return (
        scores[end]
        .join(start_segments, "customer_id", "left")
        .fillna("Unscored", "from_segment")
        .groupBy("from_segment", F.col("rfm_segment").alias("to_segment"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(F.col("monetary") - zero_if_null("monetary_before")).alias(
                "monetary_added"
            ),
        )
    )
