"""Monthly product demand forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import clock_time, format_month_number, month_number
from tillroll.functions.numbers import sum_if
from tillroll.model import Model
from tillroll.schema import QUARTER_START
from tillroll.sources.scratch import materialize

# Pseudo-count, in invoice lines, that shrinks a product's seasonality toward the shop-wide seasonality.
_SEASON_PRIOR_LINES = 8.0


def forecast_product_demand(
    model: Model, cutoff: str = QUARTER_START, months: int = 3
) -> DataFrame:
    """Forecast each product's monthly units for ``months`` months from ``cutoff``, with actuals and a baseline.

    The baseline is the mean over the preceding ``months`` months. The forecast multiplies four historical
    estimates: the shop's line count for the month (its recent level times last year's seasonal factor), the
    product's share of all lines, how that share differed in the same month of earlier years, and the product's
    typical quantity per line. Counting lines rather than units and using the geometric mean of quantities
    prevents one-off bulk orders from being extrapolated. As a result, the forecast represents a typical month
    for each product, and its total underestimates the shop's actual total.
    """
    # Months are offsets from the cutoff: historical months are negative, and the first forecast month is 0.
    month = F.col("month")
    monthly_sales = materialize(
        model.product_lines()
        .filter(F.col("quantity") > 0)
        .join(model.sales(), "invoice_no")
        .withColumn(
            "month", month_number("invoice_date") - month_number(clock_time(cutoff))
        )
        .filter(month < months)
        .groupBy("stock_code", "month")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.log("quantity")).alias("log_units"),
        )
    )
    is_past, target_month = month < 0, F.col("target")
    is_recent = is_past & (month >= -months)
    is_same_season = is_past & (F.pmod(month - target_month, 12) == 0)
    sales_by_target = monthly_sales.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )

    shop_stats = sales_by_target.groupBy("target").agg(
        sum_if(is_past, "lines").alias("shop_lines"),
        sum_if(is_same_season, "lines").alias("shop_season_lines"),
        (sum_if(is_recent, "lines") / months).alias("shop_level"),
        F.try_divide(
            sum_if(is_past & (month == target_month - 12), "lines"),
            sum_if(month.between(-12 - months, -13), "lines") / months,
        ).alias("shop_season"),
    )
    product_stats = sales_by_target.groupBy("stock_code", "target").agg(
        sum_if(is_past, "lines").alias("lines"),
        sum_if(is_same_season, "lines").alias("season_lines"),
        sum_if(is_past, "log_units").alias("log_units"),
        sum_if(month == target_month, "units").alias("actual_units"),
        (sum_if(is_recent, "units") / months).alias("baseline_units"),
    )

    product_share = F.col("lines") / F.col("shop_lines")
    expected_season_lines = product_share * F.col("shop_season_lines")
    product_seasonality = (F.col("season_lines") + _SEASON_PRIOR_LINES) / (
        expected_season_lines + _SEASON_PRIOR_LINES
    )
    forecast_lines = (
        F.col("shop_level")
        * F.coalesce("shop_season", F.lit(1.0))
        * product_share
        * product_seasonality
    )
    return (
        product_stats.filter(F.col("lines") > 0)
        .join(F.broadcast(shop_stats), "target")
        .select(
            "stock_code",
            format_month_number(month_number(clock_time(cutoff)) + target_month).alias(
                "month"
            ),
            "actual_units",
            "baseline_units",
            (forecast_lines * F.exp(F.col("log_units") / F.col("lines"))).alias(
                "forecast_units"
            ),
        )
    )
