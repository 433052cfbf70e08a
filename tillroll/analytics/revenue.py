"""Revenue time series and rollups.

*Net product revenue* is the sum of product lines across all invoices. It includes guests and cancellations
(with their stored sign) and excludes fees. Lines with no matching invoice or product are dropped. Window
functions run on daily or monthly aggregates rather than on individual lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import calendar_date, format_month_number, month_number
from tillroll.functions.numbers import growth_pct, safe_divide, sum_if
from tillroll.model import Model
from tillroll.operators.calendar import fill_gaps, lag_by_periods, running_total
from tillroll.schema import GUEST_ID

# Placeholder for the rolled-up country or period in a subtotal row.
ALL = "ALL"


def monthly_revenue(model: Model) -> DataFrame:
    """Compute net product revenue for each month with at least one product line."""
    invoices = model.invoices.join(model.product_totals(), "invoice_no")
    grouped_by_month = invoices.groupBy(month_number("invoice_date").alias("month"))
    return grouped_by_month.agg(F.sum("revenue").alias("monthly_revenue")).withColumn(
        "month", format_month_number("month")
    )


def with_running_total(monthly_totals: DataFrame) -> DataFrame:
    """Add the cumulative sum of ``monthly_revenue``, ordered by month."""
    return monthly_totals.withColumn(
        "running_total_revenue", running_total("monthly_revenue", "month")
    )


def monthly_revenue_running_total(model: Model) -> DataFrame:
    """Compute monthly net product revenue with an all-time running total."""
    return with_running_total(monthly_revenue(model)).orderBy("month")


def month_over_month_growth(model: Model) -> DataFrame:
    """Compute each month's percent change from the most recent prior month with revenue, skipping gaps."""
    return (
        monthly_revenue(model)
        .withColumn(
            "prior_month_revenue",
            F.lag("monthly_revenue").over(Window.orderBy("month")),
        )
        .withColumn(
            "mom_growth_pct",
            growth_pct(F.col("monthly_revenue"), F.col("prior_month_revenue")),
        )
        .orderBy("month")
    )


def revenue_bridge(model: Model) -> DataFrame:
    """Reconcile revenue metrics by month: gross + cancelled = net, and net + fees = total."""
    invoice_totals = (
        model.flagged_lines.filter(F.isnotnull("is_product"))
        .groupBy("invoice_no")
        .agg(
            sum_if(F.col("is_product") == 1, "line_revenue").alias("goods"),
            sum_if(F.col("is_product") == 0, "line_revenue").alias("fees"),
            F.sum("line_revenue").alias("total"),
        )
    )
    is_sale = F.col("is_cancelled") == 0
    return (
        model.invoices.join(invoice_totals, "invoice_no")
        .groupBy(month_number("invoice_date").alias("month"))
        .agg(
            sum_if(is_sale, "goods").alias("gross_revenue"),
            sum_if(is_sale & (F.col("customer_id") == GUEST_ID), "goods").alias(
                "guest_gross_revenue"
            ),
            sum_if(F.col("is_cancelled") == 1, "goods").alias("cancelled_revenue"),
            F.sum("goods").alias("net_revenue"),
            F.sum("fees").alias("fee_revenue"),
            F.sum("total").alias("total_revenue"),
        )
        .withColumn("month", format_month_number("month"))
    )


def revenue_rollup(model: Model) -> DataFrame:
    """Aggregate net product revenue, invoices and identified buyers by country, year and month, with all subtotals.

    Buyer counts are exact without a distinct count: periods are first rolled up per customer, and because
    each customer has exactly one country, a row count gives the number of buyers.
    """
    customer_months = (
        model.invoices.join(model.product_totals(), "invoice_no")
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(F.sum("revenue").alias("net_revenue"), F.count("*").alias("invoice_count"))
        .join(model.customers, "customer_id")
        .withColumn("year", F.floor(F.col("month") / 12))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("net_revenue", "invoice_count")]
    customer_keys = ["customer_id", "country"]
    customer_periods = customer_months.groupingSets(
        [[*customer_keys, "month"], [*customer_keys, "year"], customer_keys],
        *customer_keys,
        "year",
        "month",
    ).agg(*sum_exprs)
    country_periods = customer_periods.groupBy("country", "year", "month").agg(
        *sum_exprs, F.count_if(F.col("customer_id") != GUEST_ID).alias("customer_count")
    )
    rollup = country_periods.groupingSets(
        [["country", "year", "month"], ["year", "month"]], "country", "year", "month"
    ).agg(*sum_exprs, F.sum("customer_count").alias("customer_count"))
    return rollup.select(
        grain_label("country", "year", "month").alias("grain"),
        F.coalesce("country", F.lit(ALL)).alias("country"),
        F.coalesce(
            format_month_number("month"), F.col("year").cast("string"), F.lit(ALL)
        ).alias("period"),
        "net_revenue",
        "invoice_count",
        "customer_count",
    )


def grain_label(*dimensions: str) -> Column:
    """Label a rollup row by its non-null dimensions, e.g. ``country_month``, or ``total`` if all are null."""
    label = F.concat_ws("_", *(F.when(F.isnotnull(name), name) for name in dimensions))
    return F.when(label == "", "total").otherwise(label)


def daily_revenue_trend(model: Model) -> DataFrame:
    """Compute gap-filled daily net product revenue with moving averages and a 52-week (same weekday) lag."""
    daily_revenue = (
        model.invoices.join(model.product_totals(), "invoice_no")
        .groupBy(calendar_date("invoice_date").alias("invoice_day"))
        .agg(F.sum("revenue").alias("net_revenue"))
    )
    day_window = Window.orderBy("invoice_day")

    def moving_average(days: int) -> Column:
        trailing_window = day_window.rowsBetween(1 - days, 0)
        return safe_divide(
            F.sum("net_revenue").over(trailing_window),
            F.count("*").over(trailing_window),
        )

    return fill_gaps(daily_revenue, "invoice_day").withColumns(
        {
            "avg_7_days": moving_average(7),
            "avg_28_days": moving_average(28),
            "month_to_date": running_total(
                "net_revenue", "invoice_day", [F.trunc("invoice_day", "month")]
            ),
            "year_ago_revenue": F.lag("net_revenue", 52 * 7).over(day_window),
        }
    )


def product_monthly_growth(model: Model) -> DataFrame:
    """Compute monthly net revenue, running total, and month-over-month and year-over-year growth per product.

    Unlike ``month_over_month_growth``, gaps are not skipped: growth is null if the base month has no revenue.
    """
    product_months = (
        model.product_lines()
        .join(model.invoices, "invoice_no")
        .groupBy("stock_code", month_number("invoice_date").alias("month_no"))
        .agg(F.sum("line_revenue").alias("net_revenue"))
    )
    revenue = F.col("net_revenue")
    return product_months.select(
        "stock_code",
        format_month_number("month_no").alias("month"),
        revenue,
        running_total(revenue, "month_no", ["stock_code"]).alias("running_total"),
        growth_pct(
            revenue, lag_by_periods(revenue, "month_no", 1, ["stock_code"])
        ).alias("mom_growth_pct"),
        growth_pct(
            revenue, lag_by_periods(revenue, "month_no", 12, ["stock_code"])
        ).alias("yoy_growth_pct"),
    )


def price_volume_split(model: Model) -> DataFrame:
    """Decompose each month's change in sales into volume, price and product entry/exit effects.

    Only product lines with positive quantity and price are included. For a product sold in both months, the
    volume effect is the change in units times the prior month's revenue per unit; the price effect is the residual.
    """
    product_months = (
        model.product_lines()
        .filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .join(model.sales(), "invoice_no")
        .groupBy("stock_code", month_number("invoice_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue"))
        .withColumns(
            {
                f"prior_{name}": lag_by_periods(name, "month", 1, ["stock_code"])
                for name in ("units", "revenue")
            }
        )
    )
    has_prior_sales = F.isnotnull("prior_units")
    volume_effect = (F.col("units") - F.col("prior_units")) * safe_divide(
        F.col("prior_revenue"), F.col("prior_units")
    )
    monthly_totals = product_months.groupBy("month").agg(
        F.sum("revenue").alias("revenue"),
        sum_if(has_prior_sales, volume_effect).alias("volume_effect"),
        sum_if(has_prior_sales, "revenue").alias("stayed_now"),
        sum_if(has_prior_sales, "prior_revenue").alias("stayed_before"),
    )
    with_prior_month = monthly_totals.withColumn(
        "before", lag_by_periods("revenue", "month", 1)
    ).filter(F.isnotnull("before"))
    return with_prior_month.select(
        format_month_number("month").alias("month"),
        (F.col("revenue") - F.col("before")).alias("revenue_change"),
        "volume_effect",
        (F.col("stayed_now") - F.col("stayed_before") - F.col("volume_effect")).alias(
            "price_effect"
        ),
        (F.col("revenue") - F.col("stayed_now")).alias("entering_effect"),
        (F.col("stayed_before") - F.col("before")).alias("leaving_effect"),
    )
