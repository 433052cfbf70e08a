"""Predict the probability that an order is fully or partially returned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.returns import match_returns_to_orders
from tillroll.functions.clock import (
    DAY,
    clock_time,
    month_number,
    add_seconds,
    in_time_range,
)
from tillroll.learning.regression import fit_probability, log_scale
from tillroll.model import Model, exclude_guests
from tillroll.operators.calendar import running_total
from tillroll.schema import QUARTER_END, QUARTER_START
from tillroll.sources.scratch import materialize

# Prior cancellation rate and its pseudo-count, used to smooth the rates of keys with little history.
_PRIOR_RETURN_RATE = 0.04
_PRIOR_ROWS = 10


def _compute_historical_rates(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute the smoothed cancellation rate for each key and month, using only earlier months."""

    def sum_previous_months(count_col: str) -> Column:
        return running_total(count_col, "month", [key]) - F.col(count_col)

    monthly_counts = df.groupBy(key, "month").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled"),
    )
    rate = (sum_previous_months("cancelled") + _PRIOR_RETURN_RATE * _PRIOR_ROWS) / (
        sum_previous_months("rows") + _PRIOR_ROWS
    )
    return monthly_counts.select(key, "month", rate.alias(output_col))


def predict_order_returns(
    model: Model,
    cutoff: str = QUARTER_START,
    end: str = QUARTER_END,
    label_delay_days: int = 21,
) -> DataFrame:
    """Predict the probability of a matched return for each order from ``cutoff`` up to ``end`` (exclusive).

    Features are the order's size and the cancellation rates of its customer, country and products in earlier
    months. Training excludes the last ``label_delay_days`` before the cutoff, as most returns for those orders
    have not arrived yet.
    """
    invoices = materialize(
        exclude_guests(model.before(end).invoices)
        .join(model.customers, "customer_id", "left")
        .fillna("", "country")
        .withColumn("month", month_number("invoice_date"))
    )
    lines = model.product_lines().join(
        invoices.select("invoice_no", "month", "is_cancelled"), "invoice_no"
    )
    line_features = (
        lines.join(
            _compute_historical_rates(lines, "stock_code", "product_rate"),
            ["stock_code", "month"],
        )
        .groupBy("invoice_no")
        .agg(
            F.count_if(F.col("quantity") > 0).alias("lines"),
            F.avg("product_rate").alias("product_rate"),
        )
    )
    returns_by_order = match_returns_to_orders(model).groupBy(
        F.col("order_invoice_no").alias("invoice_no")
    )
    orders = materialize(
        invoices.filter(F.col("is_cancelled") == 0)
        .join(
            _compute_historical_rates(invoices, "customer_id", "customer_rate"),
            ["customer_id", "month"],
        )
        .join(
            _compute_historical_rates(invoices, "country", "country_rate"),
            ["country", "month"],
        )
        .join(line_features, "invoice_no", "left")
        .join(
            returns_by_order.agg(F.min("return_date").alias("first_return")),
            "invoice_no",
            "left",
        )
        .fillna({"lines": 0, "product_rate": _PRIOR_RETURN_RATE})
    )

    features = [
        F.log("customer_rate"),
        F.log("country_rate"),
        F.log("product_rate"),
        log_scale("lines"),
    ]
    train_df = orders.filter(
        F.col("invoice_date") < add_seconds(clock_time(cutoff), -label_delay_days * DAY)
    )
    returned_before_cutoff = F.coalesce(
        F.col("first_return") < clock_time(cutoff), F.lit(False)
    )
    return orders.filter(in_time_range("invoice_date", cutoff, end)).select(
        "invoice_no",
        F.isnotnull("first_return").cast("int").alias("returned"),
        fit_probability(train_df, features, returned_before_cutoff).alias(
            "return_probability"
        ),
    )
