"""Customer summaries and lapsed-customer reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import month_number, in_time_range
from tillroll.functions.numbers import sum_if
from tillroll.model import Model, exclude_guests
from tillroll.operators.combine import join_summary
from tillroll.schema import QUARTER_END, QUARTER_START


def customer_summary(model: Model) -> DataFrame:
    """Summarize orders, cancellations, order dates, distinct products and revenue per customer.

    Guests are excluded. Customers without invoices are included.
    """
    invoices = exclude_guests(model.invoices)
    is_sale = F.col("is_cancelled") == 0
    is_product = F.col("is_product") == 1
    order_date = F.when(is_sale, F.col("invoice_date"))
    activity = invoices.groupBy("customer_id").agg(
        F.count_if(is_sale).alias("order_count"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancellation_count"),
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
        F.count_distinct(month_number(order_date)).alias("active_months"),
    )
    spending = (
        model.flagged_lines.join(invoices, "invoice_no")
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.when(is_sale & is_product, F.col("stock_code"))).alias(
                "product_count"
            ),
            sum_if(is_product, "line_revenue").alias("net_product_revenue"),
            sum_if(F.col("is_product") == 0, "line_revenue").alias("fee_revenue"),
        )
    )
    customers = exclude_guests(model.customers)
    return (
        customers.join(activity, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .fillna(0)
    )


def _find_lapsed_customers(model: Model, start: str, end: str) -> DataFrame:
    """Return customers with no orders in ``[start, end)`` but at least one before or after that period."""
    is_sale = F.col("is_cancelled") == 0
    return (
        exclude_guests(model.invoices)
        .join(model.line_totals(), "invoice_no", "left")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_order_date"),
            F.max(F.when(is_sale, F.col("invoice_date"))).alias("last_purchase_date"),
            F.bool_or(is_sale & in_time_range("invoice_date", start, end)).alias(
                "active"
            ),
            F.sum("revenue").alias("lifetime_revenue"),
        )
        .filter(F.isnotnull("last_purchase_date") & ~F.col("active"))
        .join(model.customers, "customer_id")
    )


def lapsed_customers(
    model: Model, start: str = QUARTER_START, end: str = QUARTER_END, limit: int = 25
) -> DataFrame:
    """Return the top customers by lifetime revenue who have ordered, but not in ``[start, end)``.

    Revenue and ``last_order_date`` cover all invoices, including fees and cancellations, so a cancellation
    can put that date inside the period.
    """
    return (
        _find_lapsed_customers(model, start, end)
        .select("customer_id", "country", "last_order_date", "lifetime_revenue")
        .orderBy(F.desc_nulls_last("lifetime_revenue"), "customer_id")
        .limit(limit)
    )


def win_back_list(
    model: Model, start: str = QUARTER_START, end: str = QUARTER_END
) -> DataFrame:
    """Return all lapsed customers, each with the product they spent the most on."""
    active_customers = (
        model.orders()
        .filter(in_time_range("invoice_date", start, end))
        .select("customer_id")
        .distinct()
    )
    top_products = (
        model.product_lines()
        .join(
            join_summary(model.orders(), active_customers, "customer_id", "left_anti"),
            "invoice_no",
        )
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("line_revenue").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.min_by("stock_code", F.struct(-F.col("spent"), "stock_code")).alias(
                "stock_code"
            )
        )
    )
    return (
        _find_lapsed_customers(model, start, end)
        .join(top_products, "customer_id", "left")
        .join(model.products, "stock_code", "left")
        .select(
            "customer_id",
            "country",
            "last_purchase_date",
            "lifetime_revenue",
            F.col("stock_code").alias("favourite_code"),
            F.col("description").alias("favourite_description"),
        )
    )
