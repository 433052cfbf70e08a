"""Helpers for time series with one row per day or month.

The length of a series depends on the date range rather than the data volume, so it fits in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.windows import cumulative_window


def running_total(
    value: Column | str, period: str, keys: Sequence[Column | str] = ()
) -> Column:
    """Return the cumulative sum of ``value`` up to and including each period."""
    return F.sum(value).over(cumulative_window(keys, period))


def lag_by_periods(
    value: Column | str, period: str, offset: int, keys: Sequence[str] = ()
) -> Column:
    """Return the value exactly ``offset`` periods earlier, or null if that period is missing."""
    return F.max(value).over(
        Window.partitionBy(*keys).orderBy(period).rangeBetween(-offset, -offset)
    )


def fill_gaps(
    series: DataFrame,
    period: str,
    keys: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period. The ``period`` column holds dates or month numbers.

    Each key's series runs from its first row to its last, or to ``until`` if given.
    """
    gap_end = F.lead(period).over(Window.partitionBy(*keys).orderBy(period)) - 1
    spans = series.withColumn(
        "_end", F.coalesce(gap_end, F.col(period) if until is None else until)
    )
    exploded = spans.withColumn("_period", F.explode(F.sequence(period, "_end")))
    metric_cols = [
        F.when(F.col("_period") == F.col(period), F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name not in (period, *keys)
    ]
    return exploded.select(*keys, F.col("_period").alias(period), *metric_cols)
