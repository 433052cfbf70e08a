"""Cancellation and return metrics. A cancellation is a separate invoice with no reference to the original order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import elapsed_days
from tillroll.functions.numbers import percentage, sum_if
from tillroll.model import Model, exclude_guests
from tillroll.operators.combine import join_summary
from tillroll.operators.ordering import as_of
from tillroll.sources.scratch import materialize


def _is_purchase() -> Column:
    return (F.col("is_cancelled") == 0) & (F.col("quantity") > 0)


def _is_return() -> Column:
    return (F.col("is_cancelled") == 1) & (F.col("quantity") < 0)


def cancellation_rate_by_country(model: Model, min_invoices: int = 10) -> DataFrame:
    """Compute the percentage of cancelled invoices per country and overall.

    Invoices are attributed to the customer's country, so all guest invoices use the guest row's country.
    """
    customer_invoice_counts = model.invoices.groupBy("customer_id").agg(
        F.count("*").alias("invoices"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled"),
    )
    country_rate = percentage(F.sum("cancelled"), F.sum("invoices"), 1)
    overall_rate = model.invoices.agg(
        percentage(F.count_if(F.col("is_cancelled") == 1), F.count("*"), 1)
    )
    return (
        customer_invoice_counts.join(model.customers, "customer_id")
        .groupBy("country")
        .agg(
            F.sum("invoices").alias("total_invoices"),
            F.sum("cancelled").alias("cancelled_invoices"),
            country_rate.alias("cancellation_rate_pct"),
        )
        .filter(F.col("total_invoices") >= min_invoices)
        .withColumn("overall_cancellation_rate_pct", overall_rate.scalar())
        .orderBy(F.desc("cancellation_rate_pct"), "country")
    )


def product_return_rates(model: Model) -> DataFrame:
    """Compute returned units as a percentage of sold units, per product and overall.

    Lines with zero quantity or the wrong sign for their invoice type are counted only in ``odd_lines``.
    """
    product_units = materialize(
        model.product_lines()
        .join(model.invoices, "invoice_no")
        .groupBy("stock_code")
        .agg(
            sum_if(_is_purchase(), "quantity").alias("units_sold"),
            sum_if(_is_return(), -F.col("quantity")).alias("units_returned"),
            F.count_if(~_is_purchase() & ~_is_return()).alias("odd_lines"),
        )
    )
    overall_rate = product_units.agg(
        percentage(F.sum("units_returned"), F.sum("units_sold"), 1)
    )
    return product_units.select(
        "*",
        percentage(F.col("units_returned"), F.col("units_sold"), 1).alias(
            "return_rate_pct"
        ),
        overall_rate.scalar().alias("overall_return_rate_pct"),
    )


def match_returns_to_orders(model: Model) -> DataFrame:
    """As-of join each return line to the customer's latest purchase of that product at or before the return.

    Ties are broken by the highest line ID. Unmatched returns are kept, with null purchase columns.
    """
    join_keys = ["customer_id", "stock_code"]
    lines = model.product_lines()
    return_lines = lines.join(exclude_guests(model.invoices), "invoice_no").filter(
        _is_return()
    )
    returns = materialize(
        return_lines.select(*join_keys, "invoice_date", "invoice_line_id", "quantity")
    )

    # Most customers and purchases have no returns, so semi-joining first leaves few purchases to sort.
    orders = join_summary(
        model.orders(),
        returns.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    purchase_struct = F.struct(
        "invoice_date", "invoice_line_id", "invoice_no", "quantity"
    ).alias("purchase")
    purchases = (
        lines.join(orders, "invoice_no")
        .filter(_is_purchase())
        .select(*join_keys, "invoice_date", purchase_struct)
    )
    candidates = materialize(
        purchases.join(
            materialize(returns.select(*join_keys).distinct()), join_keys, "left_semi"
        )
    )
    matched = as_of(
        returns,
        candidates,
        join_keys,
        "invoice_date",
        "invoice_line_id",
        maxima=["purchase"],
        inclusive=True,
    )
    return matched.select(
        F.col("invoice_line_id").alias("return_line_id"),
        F.col("invoice_date").alias("return_date"),
        *join_keys,
        F.col("purchase.invoice_line_id").alias("order_line_id"),
        F.col("purchase.invoice_no").alias("order_invoice_no"),
        elapsed_days("purchase.invoice_date", "invoice_date").alias("days_between"),
        (-F.col("quantity") > F.col("purchase.quantity")).alias("exceeds_order"),
    )
