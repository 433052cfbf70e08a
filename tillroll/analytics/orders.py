"""Detection of unusually large orders and duplicate submissions.

Only orders with at least one line are considered. An order's value is the sum of all its lines, including fees.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import MINUTE, elapsed_minutes, seconds_between
from tillroll.functions.hashing import group_fingerprint
from tillroll.functions.numbers import safe_divide
from tillroll.model import Model
from tillroll.operators.combine import join_summary, find_duplicate_keys
from tillroll.operators.ordering import as_of, with_preceding_aggregates
from tillroll.sources.scratch import materialize

_ORDER_COLUMNS = ("invoice_no", "customer_id", "invoice_date", "order_value")


def compute_order_values(model: Model) -> DataFrame:
    """Return each order with its customer, timestamp and ``order_value``."""
    orders = model.orders().join(model.line_totals(), "invoice_no")
    return orders.withColumnRenamed("revenue", "order_value").select(*_ORDER_COLUMNS)


def compute_customer_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate ``compute_order_values`` rows into total spend (``spent``) and count (``orders``) per customer."""
    return orders.groupBy("customer_id").agg(
        F.sum("order_value").alias("spent"), F.count("*").alias("orders")
    )


def get_orders_with_totals(model: Model) -> DataFrame:
    """Return each order with its customer's totals from ``compute_customer_order_totals``.

    Order values are materialized so that lines and invoices are joined only once.
    """
    orders = materialize(compute_order_values(model))
    return join_summary(orders, compute_customer_order_totals(orders), "customer_id")


def exceeds_mean(factor: float) -> Column:
    """Return the condition ``order_value > factor * spent / orders``, cross-multiplied to avoid rounding error."""
    return F.col("order_value") * F.col("orders") > F.col("spent") * F.lit(
        Decimal(str(factor))
    )


def orders_above_customer_average(
    model: Model, factor: float = 2, limit: int = 25
) -> DataFrame:
    """Return the largest orders that exceed ``factor`` times their customer's mean order value.

    The mean includes the order itself and any later orders.
    """
    return (
        get_orders_with_totals(model)
        .filter(exceeds_mean(factor))
        .select(*_ORDER_COLUMNS)
        .orderBy(F.desc("order_value"), "invoice_no")
        .limit(limit)
    )


def orders_above_prior_average(model: Model, factor: float = 2) -> DataFrame:
    """Return all orders that exceed ``factor`` times the mean of their customer's strictly earlier orders."""
    orders = materialize(compute_order_values(model))
    history = orders.withColumns({"spent": F.col("order_value"), "orders": F.lit(1)})
    with_prior_totals = as_of(
        orders,
        history,
        ["customer_id"],
        "invoice_date",
        "invoice_no",
        sums=["spent", "orders"],
    )
    return with_prior_totals.filter(
        (F.col("orders") > 0) & exceeds_mean(factor)
    ).select(
        *_ORDER_COLUMNS,
        F.col("orders").alias("prior_orders"),
        safe_divide(F.col("spent"), F.col("orders")).alias("prior_mean"),
    )


def double_submitted_orders(model: Model, minutes: int = 10) -> DataFrame:
    """Return orders with the same lines as an order the same customer placed at most ``minutes`` earlier."""
    fingerprints = model.invoice_lines.groupBy("invoice_no").agg(
        group_fingerprint("stock_code", "quantity", "unit_price").alias("content"),
        F.sum("line_revenue").alias("order_value"),
    )
    match_keys = ["customer_id", "content"]
    order_by = ["invoice_date", "invoice_no"]
    duplicates = find_duplicate_keys(
        model.orders().join(fingerprints, "invoice_no").drop("is_cancelled"), match_keys
    )
    with_previous = with_preceding_aggregates(
        duplicates, match_keys, order_by, maxima={"previous": F.struct(*order_by)}
    )
    return with_previous.filter(
        seconds_between("previous.invoice_date", "invoice_date") <= minutes * MINUTE
    ).select(
        "invoice_no",
        "customer_id",
        F.col("previous.invoice_no").alias("previous_invoice_no"),
        elapsed_minutes("previous.invoice_date", "invoice_date").alias("minutes_apart"),
        "order_value",
    )
