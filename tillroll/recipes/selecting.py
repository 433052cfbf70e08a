"""Projection, filtering and scalar function recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import clock, numbers, text
from tillroll.presentation import format_output
from tillroll.schema import QUARTER_END, QUARTER_START
from tillroll.sources.tables import read_model, read_raw_export, read_table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line's stored revenue and the difference caused by rounding it to cents."""
    rounding_diff = F.col("line_revenue") - F.col("quantity") * F.col("unit_price")
    lines = read_model(spark, data_dir).invoice_lines
    return format_output(
        lines.select(
            "invoice_line_id",
            "line_revenue",
            rounding_diff.alias("rounding_difference"),
        )
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines with a positive quantity and a zero or negative price."""
    lines = read_model(spark, data_dir).invoice_lines
    return format_output(
        lines.filter((F.col("quantity") >= 1) & (F.col("unit_price") <= 0))
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices from Q4 2023."""
    invoices = read_model(spark, data_dir).invoices
    return format_output(
        invoices.filter(clock.in_time_range("invoice_date", QUARTER_START, QUARTER_END))
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice line by the signs of its quantity and price."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    kind = (
        F.when(quantity == 0, "void")
        .when(quantity < 0, "return")
        .when(price < 0, "credit")
        .when(price == 0, "gift")
    )
    return read_model(spark, data_dir).invoice_lines.select(
        "invoice_line_id", kind.otherwise("sale").alias("kind")
    )


def null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per net unit for each stock code, or null if the net quantity is zero."""
    revenue_per_unit = numbers.safe_divide(F.sum("line_revenue"), F.sum("quantity"))
    return (
        read_model(spark, data_dir)
        .invoice_lines.groupBy("stock_code")
        .agg(revenue_per_unit.alias("revenue_per_unit"))
    )


def chained_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the number of distinct months in which they ordered."""
    order_months = (
        read_model(spark, data_dir)
        .orders()
        .select("customer_id", clock.month_number("invoice_date"))
    )
    customers = (
        order_months.distinct()
        .groupBy("customer_id")
        .agg(F.count("*").alias("active_months"))
    )
    return customers.groupBy("active_months").agg(F.count("*").alias("customer_count"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged invoices, keeping duplicates."""
    stored, staged = (
        read_table(spark, data_dir, name).withColumn("source", F.lit(name))
        for name in ("invoices", "staged_invoices")
    )
    return format_output(stored.unionByName(staged))


def string_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct spellings and rows per country in the export, normalizing case and whitespace to group them."""
    raw_export = read_raw_export(spark, data_dir).fillna("", "country")
    by_country = raw_export.groupBy(
        F.lower(text.normalize_whitespace(F.col("country"))).alias("name")
    )
    return by_country.agg(
        F.count_distinct("country").alias("spellings"), F.count("*").alias("row_count")
    )


def substring_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each invoice's serial number without the cancellation prefix, returning null if it isn't numeric."""
    serial_text = F.substr(
        "invoice_no", F.when(F.col("is_cancelled") == 1, 2).otherwise(1)
    )
    serial_no = F.when(serial_text.rlike(r"\A\d+\z"), serial_text.try_cast("long"))
    return read_model(spark, data_dir).invoices.select(
        "invoice_no", serial_no.alias("serial_no")
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each invoice's timestamp as strings with month and minute precision."""
    return read_model(spark, data_dir).invoices.select(
        "invoice_no",
        clock.format_month("invoice_date").alias("month"),
        clock.format_minute("invoice_date").alias("minute"),
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's age in whole days as of the latest invoice."""
    model = read_model(spark, data_dir)
    age_days = clock.elapsed_days("invoice_date", model.latest_invoice_date())
    return model.invoices.select("invoice_no", age_days.alias("age_days"))


def month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of calendar months between each invoice and the latest invoice."""
    model = read_model(spark, data_dir)
    offset = clock.month_number(model.latest_invoice_date()) - clock.month_number(
        "invoice_date"
    )
    return model.invoices.select("invoice_no", offset.cast("long").alias("months_back"))


def round_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by value, rounded to the nearest ten."""
    model = read_model(spark, data_dir)
    invoices = model.invoices.join(model.line_totals(), "invoice_no")
    by_value_band = invoices.groupBy(F.round("revenue", -1).alias("value_band"))
    return format_output(by_value_band.agg(F.count("*").alias("invoice_count")))


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each customer's invoices that are cancellations."""
    cancelled_pct = numbers.percentage(
        F.count_if(F.col("is_cancelled") == 1), F.count("*"), 1
    )
    return format_output(
        read_model(spark, data_dir)
        .invoices.groupBy("customer_id")
        .agg(cancelled_pct.alias("cancelled_pct"))
    )
