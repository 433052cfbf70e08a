"""Customer retention metrics: cohorts, monthly lifecycle counts and repurchase intervals.

Any order counts as activity, including orders with only fees or no lines. Orders are reduced to one row per
customer and day or month before applying windows, so the date range bounds each customer's partition size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import calendar_date, format_month_number, month_number
from tillroll.functions.numbers import zero_if_null, percentage, safe_divide
from tillroll.model import Model, exclude_guests
from tillroll.operators.calendar import fill_gaps, running_total


def _get_order_months(model: Model) -> DataFrame:
    return (
        model.orders()
        .select("customer_id", month_number("invoice_date").alias("month"))
        .distinct()
    )


def _get_order_day_gaps(model: Model) -> DataFrame:
    """Return each customer's distinct order dates, with the ``gap`` in days since the previous one."""
    order_days = (
        model.orders()
        .select("customer_id", calendar_date("invoice_date").alias("day"))
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return order_days.withColumn("gap", F.datediff("day", previous_day).cast("long"))


def cohort_retention(model: Model, offsets: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Return each first-order cohort's size and its active customers exactly ``offsets`` months later.

    Retention at the first offset is also returned as a percentage. Months past the end of the data report 0.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    offset = F.col("month") - F.col("cohort_month")
    cohorts = (
        _get_order_months(model)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month")
        .agg(
            F.count_if(offset == 0).alias("cohort_size"),
            *(
                F.count_if(offset == months).alias(f"active_month_{months}")
                for months in offsets
            ),
        )
    )
    retention_pct = percentage(
        F.col(f"active_month_{offsets[0]}"), F.col("cohort_size"), 1
    )
    formatted_cohorts = cohorts.withColumn(
        "cohort_month", format_month_number("cohort_month")
    )
    return formatted_cohorts.withColumn(
        f"retained_month_{offsets[0]}_pct", retention_pct
    ).orderBy("cohort_month")


def cohort_value_matrix(model: Model) -> DataFrame:
    """Compute monthly retention and net product revenue per cohort, through the latest invoice month."""
    customer_months = (
        exclude_guests(model.invoices)
        .join(model.product_totals(), "invoice_no", "left")
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(
            F.bool_or(F.col("is_cancelled") == 0).alias("ordered"),
            F.sum("revenue").alias("revenue"),
        )
    )
    first_month = F.min(F.when(F.col("ordered"), F.col("month"))).over(
        Window.partitionBy("customer_id")
    )
    cohort_months = (
        customer_months.withColumn("cohort", first_month)
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count_if("ordered").alias("active_customers"),
            zero_if_null(F.sum("revenue")).alias("net_revenue"),
        )
    )
    cohort_matrix = fill_gaps(
        cohort_months,
        "month",
        ["cohort"],
        until=month_number(model.latest_invoice_date()),
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_matrix.select(
        format_month_number("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("long").alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        percentage(F.col("active_customers"), cohort_size, 1).alias("retained_pct"),
        "net_revenue",
        safe_divide(
            running_total("net_revenue", "month", ["cohort"]), cohort_size
        ).alias("cumulative_per_customer"),
    )


def customer_lifecycle_by_month(model: Model) -> DataFrame:
    """Count each month's active customers as new, retained or returning, along with churned customers."""
    month_gap = F.col("month") - F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly_counts = (
        _get_order_months(model)
        .withColumn("pause", month_gap)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.isnull("pause")).alias("new_customers"),
            F.count_if(F.col("pause") == 1).alias("retained_customers"),
            F.count_if(F.col("pause") > 1).alias("returning_customers"),
        )
    )
    prior_active_count = F.lag("active_customers", default=0).over(
        Window.orderBy("month")
    )
    return (
        fill_gaps(monthly_counts, "month")
        .withColumn(
            "dropped_customers", prior_active_count - F.col("retained_customers")
        )
        .withColumn("month", format_month_number("month"))
    )


def repurchase_intervals(model: Model, overdue_factor: int = 2) -> DataFrame:
    """Summarize the gaps between each repeat customer's order dates and flag unusually long inactivity."""
    interval_stats = (
        _get_order_day_gaps(model)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("day").alias("last_day"),
        )
    )
    return (
        interval_stats.filter(F.col("order_days") >= 2)
        .withColumn(
            "silent_days",
            F.datediff(calendar_date(model.latest_invoice_date()), "last_day").cast(
                "long"
            ),
        )
        .withColumn(
            "overdue", F.col("silent_days") > overdue_factor * F.col("median_gap_days")
        )
        .drop("last_day")
    )


def rolling_active_customers(
    model: Model, short_days: int = 30, long_days: int = 90
) -> DataFrame:
    """Compute exact daily counts of active customers per rolling window, and of lapsed customers.

    A running sum of deltas avoids a distinct count per day. Each order keeps its customer active for the
    window length, so it emits +1 on the first day not covered by their previous order and -1 on expiry.
    """
    order_counts = _get_order_day_gaps(model).groupBy("day", "gap").count()
    day, customer_count = F.col("day"), F.col("count")
    windows = {f"active_{days}_days": days for days in (short_days, long_days)}

    def build_delta(counter: str, effective_day: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(counter).alias("counter"),
            effective_day.alias("as_of_day"),
            delta.alias("change"),
        )

    deltas = [
        build_delta("seen", day, F.when(F.isnull("gap"), customer_count).otherwise(0))
    ]
    for counter, days in windows.items():
        overlap_days = F.greatest(days - F.col("gap"), F.lit(0)).cast("int")
        deltas += [
            build_delta(counter, day + overlap_days, customer_count),
            build_delta(counter, day + days, -customer_count),
        ]
    daily_deltas = (
        order_counts.select(F.inline(F.array(*deltas)))
        .groupBy("as_of_day")
        .agg(
            *(
                F.sum(F.when(F.col("counter") == name, F.col("change"))).alias(name)
                for name in ("seen", *windows)
            )
        )
    )
    last_order_day = F.max(F.when(F.isnotnull("seen"), F.col("as_of_day"))).over(
        Window.partitionBy()
    )
    in_range_deltas = (
        daily_deltas.withColumn("ended", F.col("as_of_day") > last_order_day)
        .filter(~F.col("ended"))
        .drop("ended")
    )
    totals = fill_gaps(in_range_deltas.fillna(0), "as_of_day").withColumns(
        {name: running_total(name, "as_of_day") for name in ("seen", *windows)}
    )
    lapsed_count = F.col("seen") - F.col(f"active_{long_days}_days")
    return totals.select(
        "as_of_day", *windows, lapsed_count.alias(f"lapsed_{long_days}_days")
    )
