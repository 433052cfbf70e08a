"""Ranking invoices for manual review."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import HOUR, time_bucket
from tillroll.functions.numbers import zero_if_null
from tillroll.model import Model
from tillroll.operators.combine import join_summary
from tillroll.operators.ordering import with_row_number
from tillroll.sources.scratch import materialize

# Anomaly signals computed for each invoice. Each name is also a possible ``main_reason``.
SIGNALS = (
    "price",
    "quantity",
    "sign",
    "timing",
    "product_mix",
    "size",
    "value_for_customer",
)

# Added to the covariance diagonal so that a near-constant signal can't inflate the distance.
_MIN_VARIANCE = 0.01


def unusual_invoice_scores(model: Model) -> DataFrame:
    """Return every invoice with its ``unusual_score``, 1-based ``review_rank`` and top contributing signal.

    The score is the Mahalanobis distance of the invoice's ``SIGNALS`` from the mean over all invoices. It grows
    when several signals deviate at once, and discounts correlated signals.
    """
    signals_df = materialize(_compute_anomaly_signals(model))
    means, covariances = signals_df.agg(
        F.array(*(zero_if_null(F.avg(name)) for name in SIGNALS)),
        F.array(
            *(
                zero_if_null(F.covar_pop(left, right))
                for left in SIGNALS
                for right in SIGNALS
            )
        ),
    ).first()
    precision = np.linalg.inv(
        np.reshape(covariances, (len(SIGNALS), -1))
        + _MIN_VARIANCE * np.eye(len(SIGNALS))
    )

    deviations = [F.col(name) - mean for name, mean in zip(SIGNALS, means)]
    contributions = [
        deviation
        * sum(weight * other for weight, other in zip(weights.tolist(), deviations))
        for deviation, weights in zip(deviations, precision)
    ]
    top_contribution = F.greatest(
        *(
            F.struct(F.col(name).alias("part"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    scored_df = signals_df.withColumns(dict(zip(SIGNALS, contributions))).select(
        *model.invoices.columns,
        "country",
        "line_count",
        "invoice_value",
        F.sqrt(F.abs(sum(map(F.col, SIGNALS)))).alias("unusual_score"),
        top_contribution["signal"].alias("main_reason"),
    )
    return with_row_number(
        scored_df, [F.desc("unusual_score"), "invoice_no"], "review_rank"
    )


def _compute_line_deviations(model: Model) -> DataFrame:
    """Aggregate, per invoice, how far its lines deviate from their product baselines."""
    log_price = F.log("unit_price")
    log_units = F.log1p(F.abs("quantity"))
    baselines_df = model.invoice_lines.groupBy("stock_code").agg(
        F.avg(log_price).alias("usual_price"),
        F.avg(log_units).alias("usual_units"),
        F.count("*").alias("uses"),
    )
    baselines_df = materialize(
        baselines_df.join(
            model.products.select("stock_code", "is_product"), "stock_code", "left"
        )
    )
    # Fees have no baseline price, and a non-positive price is treated as a 20x deviation.
    price_deviation = F.when(F.col("is_product") == 0, 0).otherwise(
        F.coalesce(F.abs(log_price - F.col("usual_price")), F.log(F.lit(20)))
    )
    return (
        model.invoice_lines.join(baselines_df, "stock_code")
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("line_revenue").alias("invoice_value"),
            F.max(price_deviation).alias("price"),
            F.max(F.abs(log_units - F.col("usual_units"))).alias("quantity"),
            F.avg(F.signum("quantity")).alias("direction"),
            F.avg(F.log("uses")).alias("product_mix"),
        )
    )


def _compute_anomaly_signals(model: Model) -> DataFrame:
    """Return every invoice with all ``SIGNALS``. ``timing`` measures the rarity of the invoice's hour of day."""
    hour = F.pmod(time_bucket("invoice_date", HOUR), 24).alias("hour")
    rarity = F.log(F.max("count").over(Window.partitionBy()) / F.col("count"))
    hour_rarity_df = (
        model.invoices.groupBy(hour).count().select("hour", rarity.alias("timing"))
    )

    invoices_df = materialize(
        model.invoices.join(_compute_line_deviations(model), "invoice_no", "left")
        .fillna(0)
        .select("*", hour)
    )
    log_value = F.log1p(F.abs("invoice_value"))
    customer_baselines_df = invoices_df.groupBy("customer_id").agg(
        F.avg(log_value).alias("usual_value")
    )
    expected_direction = F.when(F.col("is_cancelled") == 1, -1).otherwise(1)
    return (
        join_summary(
            invoices_df,
            customer_baselines_df.join(model.customers, "customer_id", "left"),
            "customer_id",
        )
        .join(F.broadcast(hour_rarity_df), "hour")
        .withColumns(
            {
                "sign": F.abs(F.col("direction") - expected_direction),
                "size": F.log1p("line_count"),
                "value_for_customer": log_value - F.col("usual_value"),
            }
        )
    )
