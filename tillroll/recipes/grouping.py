"""Grouping and aggregation recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.orders import (
    compute_customer_order_totals,
    compute_order_values,
)
from tillroll.functions.clock import calendar_date, format_month
from tillroll.functions.numbers import safe_divide
from tillroll.model import exclude_guests
from tillroll.presentation import format_output
from tillroll.schema import GUEST_ID
from tillroll.sources.tables import read_model


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net units and revenue per stock code."""
    by_stock_code = read_model(spark, data_dir).invoice_lines.groupBy("stock_code")
    return format_output(
        by_stock_code.agg(
            F.sum("quantity").alias("net_units"),
            F.sum("line_revenue").alias("net_revenue"),
        )
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per invoice, omitting invoices with no lines."""
    return (
        read_model(spark, data_dir)
        .invoice_lines.groupBy("invoice_no")
        .agg(F.count("*").alias("line_count"))
    )


def count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, guest and cancelled invoices per month."""
    by_month = read_model(spark, data_dir).invoices.groupBy(
        format_month("invoice_date").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("invoice_count"),
        F.count_if(F.col("customer_id") == GUEST_ID).alias("guest_invoices"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled_invoices"),
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices per stock code."""
    by_stock_code = read_model(spark, data_dir).invoice_lines.groupBy("stock_code")
    return by_stock_code.agg(F.count_distinct("invoice_no").alias("invoice_count"))


def count_distinct_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-guest customers with a cancellation in each month."""
    by_month = exclude_guests(read_model(spark, data_dir).invoices).groupBy(
        format_month("invoice_date").alias("month")
    )
    cancelling_customer_id = F.when(F.col("is_cancelled") == 1, F.col("customer_id"))
    return by_month.agg(
        F.count_distinct(cancelling_customer_id).alias("cancelling_customers")
    )


def conditional_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers by year and quarter, pivoted to one column per quarter."""
    order_date = calendar_date("invoice_date")
    orders = read_model(spark, data_dir).orders()
    buyers = orders.select(
        "customer_id",
        F.year(order_date).cast("long").alias("year"),
        F.quarter(order_date).alias("quarter"),
    )
    quarter_counts = [
        F.count_if(F.col("quarter") == quarter).alias(f"buyers_q{quarter}")
        for quarter in (1, 2, 3, 4)
    ]
    return buyers.distinct().groupBy("year").agg(*quarter_counts)


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum unit price per stock code."""
    by_stock_code = read_model(spark, data_dir).invoice_lines.groupBy("stock_code")
    return format_output(
        by_stock_code.agg(
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
        )
    )


def average_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per customer."""
    totals = compute_customer_order_totals(
        compute_order_values(read_model(spark, data_dir))
    )
    return totals.select(
        "customer_id",
        safe_divide(F.col("spent"), F.col("orders")).alias("mean_order_value"),
    )


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes that appear on more than one line of the same invoice."""
    lines = read_model(spark, data_dir).invoice_lines
    line_counts = lines.groupBy("invoice_no", "stock_code").agg(
        F.count("*").alias("line_count")
    )
    return line_counts.filter(F.col("line_count") > 1)


def select_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct invoiced unit prices for each stock code."""
    return format_output(
        read_model(spark, data_dir)
        .invoice_lines.select("stock_code", "unit_price")
        .distinct()
    )
