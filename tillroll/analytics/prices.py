"""Median prices, price outliers, price elasticity and a monthly price index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import format_month_number, month_number
from tillroll.model import Model
from tillroll.operators.combine import join_summary
from tillroll.operators.ordering import with_preceding_aggregates
from tillroll.sources.scratch import materialize


def compute_median_prices(model: Model) -> DataFrame:
    """Compute each product's exact ``median_price`` over its lines with a positive price, or null if it has none.

    Lines are counted per price first, and the median is derived from the cumulative count. Unlike the
    built-in ``median``, this avoids holding all of a product's prices in a single task.
    """
    priced_lines = model.invoice_lines.filter(F.col("unit_price") > 0)
    counts = materialize(priced_lines.groupBy("stock_code", "unit_price").count())
    totals = counts.groupBy("stock_code").agg(F.sum("count").alias("total"))
    cumulative_counts = with_preceding_aggregates(
        join_summary(counts, totals, "stock_code"),
        ["stock_code"],
        ["unit_price"],
        sums={"cheaper": F.col("count")},
    )
    count_below = F.col("cheaper")
    total = F.col("total")
    middle_prices = cumulative_counts.filter(
        (2 * count_below <= total) & (2 * (count_below + F.col("count")) >= total)
    )
    medians = middle_prices.groupBy("stock_code").agg(
        F.avg("unit_price").alias("median_price")
    )
    return materialize(
        model.goods().select("stock_code").join(medians, "stock_code", "left")
    )


def _classify_price_anomaly(factor: int) -> Column:
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        F.when(price <= 0, "not_positive")
        .when(price > factor * median, "high")
        .when(factor * price < median, "low")
    )


def price_outliers(model: Model, factor: int = 3) -> DataFrame:
    """Return product lines priced at or below zero, above ``median * factor`` or below ``median / factor``."""
    with_medians = model.invoice_lines.join(compute_median_prices(model), "stock_code")
    outliers = with_medians.withColumn(
        "finding", _classify_price_anomaly(factor)
    ).filter(F.isnotnull("finding"))
    return outliers.select(
        "invoice_line_id", "stock_code", "unit_price", "median_price", "finding"
    )


def price_elasticity(
    model: Model, min_lines: int = 20, min_prices: int = 3, factor: int = 3
) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log quantity on log price over its sales.

    Lines flagged by ``price_outliers`` are excluded, since a few mistyped prices would dominate the fit.
    """
    slope = F.regr_slope(F.log("quantity"), F.log("unit_price"))
    return (
        model.invoice_lines.join(compute_median_prices(model), "stock_code")
        .filter((F.col("quantity") > 0) & _classify_price_anomaly(factor).isNull())
        .join(model.sales(), "invoice_no")
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("unit_price").alias("prices"),
            F.round(slope, 4).alias("elasticity"),
        )
        .filter((F.col("line_count") >= min_lines) & (F.col("prices") >= min_prices))
        .drop("prices")
    )


def monthly_price_index(model: Model) -> DataFrame:
    """Compute a monthly price index that controls for product mix, with the first month set to 100.

    Log sale prices are fitted with product and month fixed effects. The product effects are eliminated
    on the cluster, leaving one equation per month. The index is null for months that are not connected
    to the first month, directly or transitively, through shared products.
    """
    product_months = materialize(
        model.product_lines()
        .filter(F.col("unit_price") > 0)
        .join(model.sales(), "invoice_no")
        .groupBy("stock_code", month_number("invoice_date").alias("month"))
        .agg(F.count("*").alias("lines"), F.sum(F.log("unit_price")).alias("log_sum"))
    )
    months = (
        product_months.groupBy("month")
        .agg(F.sum("lines").alias("line_count"))
        .toArrow()
        .sort_by("month")
    )
    effects = _solve_month_effects(
        _build_normal_equations(product_months, months["month"].to_numpy())
    )
    index = months.append_column(
        "price_index", pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    )
    return model.spark.createDataFrame(index).withColumn(
        "month", format_month_number("month")
    )


def _build_normal_equations(
    product_months: DataFrame, months: np.ndarray
) -> np.ndarray:
    """Build the normal equations for the month effects: one row per month, with the right-hand side last."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((len(months), len(months) + 1))
        for batch in batches:
            flattened = batch["cells"].flatten()
            indices = (
                batch["cells"].value_parent_indices(),
                np.searchsorted(months, flattened.field("month")),
            )
            line_counts, log_sums = np.zeros((2, len(batch), len(months)))
            line_counts[indices], log_sums[indices] = flattened.field(
                "lines"
            ), flattened.field("log_sum")
            shares = line_counts / line_counts.sum(axis=1, keepdims=True)
            partial_sums[:, :-1] += (
                np.diag(line_counts.sum(axis=0)) - shares.T @ line_counts
            )
            partial_sums[:, -1] += log_sums.sum(axis=0) - shares.T @ log_sums.sum(
                axis=1
            )
        rows, columns = partial_sums.nonzero()
        yield pa.record_batch(
            {"row": rows, "column": columns, "value": partial_sums[rows, columns]}
        )

    products = product_months.groupBy("stock_code").agg(
        F.collect_list(F.struct("month", "lines", "log_sum")).alias("cells")
    )
    entries = products.select("cells").mapInArrow(
        aggregate_partition, "row long, column long, value double"
    )
    summed = (
        entries.groupBy("row", "column").agg(F.sum("value").alias("value")).toArrow()
    )
    equations = np.zeros((len(months), len(months) + 1))
    equations[summed["row"].to_numpy(), summed["column"].to_numpy()] = summed[
        "value"
    ].to_numpy()
    return equations


def _solve_month_effects(equations: np.ndarray) -> np.ndarray:
    """Solve for each month's effect relative to the first month, returning NaN for months not connected to it."""
    matrix, rhs = equations[:, :-1], equations[:, -1]
    connected = np.arange(len(rhs)) == 0
    while (frontier := matrix[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    effects = np.where(connected, 0.0, np.nan)
    free_indices = np.flatnonzero(connected)[1:]
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return effects
