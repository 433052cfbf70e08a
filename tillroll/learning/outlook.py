"""Predict each customer's lapse (churn) probability and spend for the quarter after a cutoff.

Customer snapshots are taken at the cutoff and at the start of every earlier quarter. The earlier snapshots have
known outcomes and form the training set; those a whole number of years before the cutoff also capture seasonality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import clock_time, elapsed_days
from tillroll.functions.numbers import sum_if
from tillroll.learning.regression import fit_amount, fit_probability, log_scale
from tillroll.model import Model
from tillroll.schema import QUARTER_START
from tillroll.sources.scratch import materialize

# Time constant of the recency-weighted order count: an order's weight decays to 1/e over this many days.
_DECAY_DAYS = 60

# Customers whose recency-weighted order count exceeds this threshold are treated as trade accounts.
_TRADE_ACCOUNT_MIN_ORDERS = 20


def _quarter_interval(num_quarters: Column) -> Column:
    return F.make_ym_interval(months=3 * num_quarters)


def _build_customer_snapshots(model: Model, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Return per-customer order history and next-quarter outcomes as (training snapshots, cutoff snapshot)."""
    order_date = F.col("invoice_date")
    snapshot_date = F.col("seen_from")
    is_past = order_date < snapshot_date
    in_previous_quarter = is_past & (
        order_date >= snapshot_date - _quarter_interval(F.lit(1))
    )
    in_next_quarter = ~is_past & (
        order_date < snapshot_date + _quarter_interval(F.lit(1))
    )
    age_days = F.when(is_past, elapsed_days(order_date, snapshot_date))
    # An order does not affect snapshots taken before its own quarter.
    max_quarters_back = F.greatest(
        F.floor(F.timestamp_diff("MONTH", order_date, clock_time(cutoff)) / 3) + 1,
        F.lit(0),
    ).cast("int")
    snapshots = materialize(
        model.orders()
        .join(model.line_totals(), "invoice_no", "left")
        .withColumn("quarters_back", F.explode(F.sequence(F.lit(0), max_quarters_back)))
        .withColumn(
            "seen_from", clock_time(cutoff) - _quarter_interval(F.col("quarters_back"))
        )
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.min(age_days).alias("silent_days"),
            F.max(age_days).alias("known_days"),
            F.count(age_days).alias("orders"),
            F.sum(F.exp(-age_days / _DECAY_DAYS)).alias("recent_orders"),
            sum_if(is_past, "revenue").alias("spent"),
            sum_if(in_previous_quarter, "revenue").alias("previous_spend"),
            sum_if(in_next_quarter, "revenue").alias("actual_spend"),
            (~F.bool_or(in_next_quarter)).cast("int").alias("lapsed"),
        )
        .filter(F.col("orders") > 0)
    )
    return snapshots.filter(F.col("quarters_back") > 0), snapshots.filter(
        F.col("quarters_back") == 0
    )


def _feature_columns() -> list[Column]:
    activity_features = [
        log_scale(name)
        for name in ("silent_days", "known_days", "orders", "recent_orders")
    ]
    avg_order_value = log_scale(F.col("spent") / F.col("orders"))
    is_same_season = F.col("quarters_back") % 4 == 0
    # A hinge feature gives trade accounts their own slope; the one fitted to occasional buyers is far too flat.
    trade_account_hinge = log_scale(F.col("recent_orders") - _TRADE_ACCOUNT_MIN_ORDERS)
    return [
        *activity_features,
        F.col("silent_days") / 365,
        avg_order_value,
        is_same_season,
        trade_account_hinge,
    ]


def predict_lapse(model: Model, cutoff: str = QUARTER_START) -> DataFrame:
    """Predict the probability that each customer with a prior order places none in the quarter from ``cutoff``."""
    train_df, scoring_df = _build_customer_snapshots(model, cutoff)
    probability = fit_probability(train_df, _feature_columns(), F.col("lapsed"))
    return scoring_df.select(
        "customer_id", "lapsed", "silent_days", probability.alias("lapse_probability")
    )


def predict_customer_spend(model: Model, cutoff: str = QUARTER_START) -> DataFrame:
    """Predict the spend of each customer with a prior order in the quarter from ``cutoff``.

    Uses a two-part model: the probability of ordering times the expected spend given that the customer orders.
    """
    train_df, scoring_df = _build_customer_snapshots(model, cutoff)
    has_ordered = F.col("lapsed") == 0
    order_probability = fit_probability(train_df, _feature_columns(), has_ordered)
    expected_spend = order_probability * fit_amount(
        train_df.filter(has_ordered), _feature_columns(), F.col("actual_spend")
    )
    return scoring_df.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        expected_spend.alias("predicted_spend"),
    )
