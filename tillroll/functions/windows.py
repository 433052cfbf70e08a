"""Window specs. Each window partition is processed by one task, so use these only when rows per key are bounded."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec


def rows_before(
    partition_by: Sequence[Column | str], order_by: Column | str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    partition_by: Sequence[Column | str], order_by: str
) -> WindowSpec:
    """Return a window from the start of the partition up to and including the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
