"""Sorting, ranking and window function recipes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.analytics.orders import compute_order_values
from tillroll.analytics.products import get_top_countries
from tillroll.functions.clock import calendar_date, format_month
from tillroll.operators.calendar import running_total
from tillroll.operators.combine import join_summary
from tillroll.operators.ordering import with_ntiles, with_preceding_aggregates
from tillroll.presentation import format_output
from tillroll.sources.tables import read_model


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and its running total for each trading day."""
    invoices = read_model(spark, data_dir).invoices
    daily_counts = invoices.groupBy(
        calendar_date("invoice_date").alias("invoice_day")
    ).agg(F.count("*").alias("invoice_count"))
    return format_output(
        daily_counts.withColumn(
            "invoices_so_far", running_total("invoice_count", "invoice_day")
        )
    )


def lag_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the timestamp of its customer's previous order."""
    orders = read_model(spark, data_dir).orders().drop("is_cancelled")
    lag_columns = {"previous_order_date": F.col("invoice_date")}
    return format_output(
        with_preceding_aggregates(
            orders, ["customer_id"], ["invoice_date", "invoice_no"], maxima=lag_columns
        )
    )


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by order count within each country. Ties share a rank.

    The window runs over the few distinct order counts rather than over every customer in a large country.
    """
    model = read_model(spark, data_dir)
    order_counts = (
        model.orders().groupBy("customer_id").agg(F.count("*").alias("order_count"))
    )
    buyers = order_counts.join(model.customers, "customer_id")
    rank_keys = ["country", "order_count"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("country").orderBy(F.desc("order_count"))
    )
    ranks = (
        buyers.groupBy(*rank_keys)
        .count()
        .select(
            *rank_keys, (cumulative_count - F.col("count") + 1).alias("rank_in_country")
        )
    )
    return join_summary(buyers, ranks, rank_keys).select(
        "customer_id", *rank_keys, "rank_in_country"
    )


def ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to its exact quintile by order value."""
    orders = compute_order_values(read_model(spark, data_dir)).select(
        "invoice_no", "order_value"
    )
    return format_output(
        with_ntiles(orders, {"quintile": F.col("order_value")}, "invoice_no", 5)
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all goods sorted by descending price, with nulls last."""
    goods = read_model(spark, data_dir).goods().drop("is_product")
    return format_output(
        goods.orderBy(F.desc_nulls_last("unit_price_avg"), "stock_code")
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 invoice lines by revenue."""
    lines = read_model(spark, data_dir).invoice_lines
    return format_output(
        lines.orderBy(F.desc("line_revenue"), "invoice_line_id").limit(25)
    )


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three orders by value for each month, including ties."""
    orders = compute_order_values(read_model(spark, data_dir))
    orders_with_month = orders.select(
        format_month("invoice_date").alias("month"), "invoice_no", "order_value"
    )
    ranked = orders_with_month.withColumn(
        "place",
        F.rank().over(Window.partitionBy("month").orderBy(F.desc("order_value"))),
    )
    return format_output(
        ranked.filter(F.col("place") <= 3).withColumn(
            "place", F.col("place").cast("long")
        )
    )


def top_groups_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by customer count."""
    return get_top_countries(read_model(spark, data_dir), 5)
