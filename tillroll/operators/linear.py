"""Distributed solver for large symmetric linear systems. Vectors are DataFrames with one row per unknown."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import zero_if_null
from tillroll.sources.scratch import materialize_with_metrics, drop_scratch_tables


def solve_conjugate_gradient(
    df: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 200,
) -> DataFrame:
    """Solve A x = 1 to within ``tolerance`` and add the solution as column ``x``. A must be positive definite.

    ``df`` must contain A's ``diagonal``, and ``matvec`` must add A times the ``value`` column as ``product``. Uses the
    Chronopoulos-Gear variant, whose two dot products can be computed while an iteration's result is materialized.
    """
    x, residual, direction, image = map(F.col, ("x", "residual", "direction", "image"))
    value, product = F.col("value"), F.col("product")
    state = df.withColumns(
        {
            "x": F.lit(0.0),
            "residual": F.lit(1.0),
            "direction": F.lit(0.0),
            "image": F.lit(0.0),
        }
    )
    step_size = norm = float("inf")
    materialized = state
    for _ in range(max_iterations):
        previous = materialized
        materialized, metrics = materialize_with_metrics(
            matvec(state.withColumn("value", residual / F.col("diagonal"))),
            norm=F.sum(residual * value),
            curvature=F.sum(product * value),
            error=zero_if_null(F.max(F.abs(residual))),
        )
        drop_scratch_tables(previous)
        if metrics["error"] <= tolerance:
            return materialized.select(*df.columns, x)
        momentum = metrics["norm"] / norm
        norm = metrics["norm"]
        step_size = norm / (metrics["curvature"] - momentum * norm / step_size)
        state = (
            materialized.withColumns(
                {
                    "direction": value + momentum * direction,
                    "image": product + momentum * image,
                }
            )
            .withColumns(
                {
                    "x": x + step_size * direction,
                    "residual": residual - step_size * image,
                }
            )
            .drop("product")
        )
    raise ArithmeticError(
        f"No solution within {tolerance} was reached in {max_iterations} steps."
    )
