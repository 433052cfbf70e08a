"""Streaming metrics and alerts evaluated against the stored model. Later rows can retract an alert."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.orders import (
    compute_customer_order_totals,
    exceeds_mean,
    compute_order_values,
)
from tillroll.functions.clock import calendar_date, format_month
from tillroll.functions.numbers import percentage, safe_divide, sum_if
from tillroll.model import Model
from tillroll.operators import cleaning
from tillroll.operators.normalize import first_row_aggregates
from tillroll.schema import GUEST_ID
from tillroll.sources.snapshots import Snapshot
from tillroll.streaming.intake import ingest_batch
from tillroll.streaming.keyed import KeyedTable, get_cached_static_rows

MONTHLY_QUALITY = KeyedTable("monthly_quality", ("month",))
CANCELLATION_WINDOWS = KeyedTable("cancellation_windows", ("country", "window_start"))
ARRIVING_INVOICES = KeyedTable("arriving_invoices", ("invoice_no",))
LARGE_ORDERS = KeyedTable("large_orders", ("invoice_no",))


def monitor_quality(batch: DataFrame, snapshot: Snapshot, stored: Model) -> None:
    """Batch step: add monthly counts of total, guest, cancelled, bad-price and fee lines to ``MONTHLY_QUALITY``.

    The stored invoices and products are cached on the first batch and never refreshed.
    """
    invoices = get_cached_static_rows(
        snapshot, "stored_invoices", lambda: stored.invoices, batch
    )
    products = get_cached_static_rows(
        snapshot,
        "stored_flags",
        lambda: stored.products.select("stock_code", "is_product"),
        batch,
    )
    invoice_counts = (
        replace(stored, products=products, invoice_lines=batch)
        .flagged_lines.filter(F.isnotnull("is_product"))
        .groupBy("invoice_no")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("unit_price") <= 0).alias("bad_prices"),
            F.count_if(F.col("is_product") == 0).alias("fees"),
        )
    )
    monthly_counts = (
        invoice_counts.join(invoices, "invoice_no")
        .groupBy(format_month("invoice_date").alias("month"))
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(F.col("customer_id") == GUEST_ID, "lines").alias("guest_lines"),
            sum_if(F.col("is_cancelled") == 1, "lines").alias("cancelled_lines"),
            F.sum("bad_prices").alias("bad_price_lines"),
            F.sum("fees").alias("fee_lines"),
        )
    )
    MONTHLY_QUALITY.accumulate(snapshot, monthly_counts)


def monthly_quality(snapshot: Snapshot) -> DataFrame:
    """Return the counts from ``monitor_quality``, with bad-price and fee lines as percentages of all lines."""
    return MONTHLY_QUALITY.read(snapshot).withColumns(
        {
            f"{metric}_pct": percentage(
                F.col(f"{metric}_lines"), F.col("line_count"), 2
            )
            for metric in ("bad_price", "fee")
        }
    )


def watch_cancellation_rates(
    batch: DataFrame,
    snapshot: Snapshot,
    customers: DataFrame,
    weeks: int = 4,
    min_invoices: int = 10,
    max_pct: int = 8,
) -> None:
    """Batch step: write the windows whose cancellation rate exceeds ``max_pct`` to ``cancellation_alerts``.

    Rates are computed per country over sliding windows of ``weeks`` full weeks, starting every Monday. The customers
    are cached on the first batch and never refreshed.
    """
    customer_countries = get_cached_static_rows(
        snapshot, "stored_customers", lambda: customers, batch
    )
    count_aggs = [
        F.sum(name).alias(name) for name in ("total_invoices", "cancelled_invoices")
    ]
    weekly_counts = batch.groupBy(
        "customer_id", F.trunc(calendar_date("invoice_date"), "week").alias("monday")
    ).agg(
        F.count("*").alias("total_invoices"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled_invoices"),
    )
    window_counts = (
        weekly_counts.join(customer_countries, "customer_id")
        .withColumn(
            "window_start",
            F.explode(F.array(*(F.col("monday") - 7 * week for week in range(weeks)))),
        )
        .groupBy(*CANCELLATION_WINDOWS.keys)
        .agg(*count_aggs)
    )
    CANCELLATION_WINDOWS.accumulate(snapshot, window_counts)
    total = F.col("total_invoices")
    cancelled = F.col("cancelled_invoices")
    alerts = CANCELLATION_WINDOWS.read(snapshot).filter(
        (total >= min_invoices) & (100 * cancelled > max_pct * total)
    )
    snapshot.replace(
        "cancellation_alerts",
        alerts.withColumn("cancellation_rate_pct", percentage(cancelled, total, 1)),
    )


def watch_large_orders(
    batch: DataFrame, snapshot: Snapshot, stored: Model, factor: float = 2
) -> None:
    """Batch step: upsert new orders above ``factor`` times the customer's stored mean into ``LARGE_ORDERS``.

    The stored invoices and means are cached on the first batch and never refreshed. An invoice is re-evaluated
    whenever more of its lines arrive.
    """
    lines = cleaning.select_valid_lines(ingest_batch(batch, snapshot), "is_new")
    stored_invoice_nos = get_cached_static_rows(
        snapshot, "stored_numbers", lambda: stored.invoices.select("invoice_no"), lines
    )
    header_aggs = first_row_aggregates("customer_id", "is_cancelled")
    new_invoices = (
        lines.groupBy("invoice_no")
        .agg(*header_aggs, sum_if(F.col("is_new"), "line_revenue").alias("order_value"))
        .join(stored_invoice_nos, "invoice_no", "left_anti")
    )
    invoices = ARRIVING_INVOICES.accumulate(
        snapshot, new_invoices, *header_aggs, F.sum("order_value").alias("order_value")
    )
    totals = get_cached_static_rows(
        snapshot,
        "stored_totals",
        lambda: compute_customer_order_totals(compute_order_values(stored)),
        invoices,
    )
    alerts = (
        invoices.filter(F.col("is_cancelled") == 0)
        .join(totals, "customer_id")
        .filter(exceeds_mean(factor))
        .select(
            "invoice_no",
            "customer_id",
            "order_value",
            safe_divide(F.col("spent"), F.col("orders")).alias("stored_mean"),
        )
    )
    existing_alerts = (
        LARGE_ORDERS.read(snapshot, invoices.select("invoice_no"))
        if LARGE_ORDERS.log in snapshot
        else None
    )
    LARGE_ORDERS.upsert(snapshot, alerts, instead_of=existing_alerts)
