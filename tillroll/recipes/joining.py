"""Join recipes, including subqueries and their join equivalents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analytics.orders import exceeds_mean, get_orders_with_totals
from tillroll.analytics.products import get_top_countries
from tillroll.operators.combine import join_summary
from tillroll.presentation import format_output
from tillroll.sources.tables import read_model


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its customer's country."""
    model = read_model(spark, data_dir)
    return model.invoices.join(model.customers, "customer_id").select(
        "invoice_no", "customer_id", "country"
    )


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line with its invoice date, customer country and product description."""
    model = read_model(spark, data_dir)
    invoice_headers = model.invoices.join(model.customers, "customer_id")
    lines = model.invoice_lines.join(invoice_headers, "invoice_no").join(
        model.products, "stock_code"
    )
    return format_output(
        lines.select(
            "invoice_line_id", "invoice_date", "country", "description", "line_revenue"
        )
    )


def join_with_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines for postage and fees, with their descriptions."""
    model = read_model(spark, data_dir)
    fee_lines = model.invoice_lines.join(
        model.products.filter(F.col("is_product") == 0), "stock_code"
    )
    return format_output(
        fee_lines.select("invoice_line_id", "invoice_no", "description", "line_revenue")
    )


def join_to_own_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the timestamp of its customer's first order."""
    orders = read_model(spark, data_dir).orders()
    first_order_dates = orders.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_order_date")
    )
    return format_output(
        join_summary(orders, first_order_dates, "customer_id").drop("is_cancelled")
    )


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have placed at least one order."""
    model = read_model(spark, data_dir)
    return model.customers.join(
        model.orders().select("customer_id").distinct(), "customer_id", "left_semi"
    )


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that do not appear on any invoice."""
    model = read_model(spark, data_dir)
    invoiced_codes = model.invoice_lines.select("stock_code").distinct()
    return model.products.join(invoiced_codes, "stock_code", "left_anti").select(
        "stock_code", "description"
    )


def in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the top five countries by customer count."""
    model = read_model(spark, data_dir)
    in_top_countries = F.col("country").isin(
        get_top_countries(model, 5).select("country")
    )
    return model.customers.filter(in_top_countries)


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reference price alongside the highest price in the catalogue."""
    goods = read_model(spark, data_dir).goods()
    max_price = goods.agg(F.max("unit_price_avg")).scalar()
    return format_output(
        goods.select("stock_code", "unit_price_avg", max_price.alias("highest_price"))
    )


def correlated_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue, or null if they have no invoice lines."""
    model = read_model(spark, data_dir)
    invoices = model.invoices.join(model.line_totals(), "invoice_no")
    customer_totals = invoices.groupBy("customer_id").agg(
        F.sum("revenue").alias("lifetime_revenue")
    )
    return format_output(model.customers.join(customer_totals, "customer_id", "left"))


def correlated_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose value exceeds their customer's mean order value."""
    orders = get_orders_with_totals(read_model(spark, data_dir))
    return format_output(
        orders.filter(exceeds_mean(1)).select(
            "invoice_no", "customer_id", "order_value"
        )
    )
