"""Exact sums and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(32,4)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return zero_if_null(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the quotient as a decimal rounded half away from zero, or null if the denominator is zero.

    Decimal division also rounds, and double rounding would turn 0.04999999 into 0.1. To avoid this, the
    quotient is truncated exactly to one extra decimal place and then rounded once.
    """
    scale_factor = 10 ** (decimal_places + 1)
    dividend = numerator.cast(_EXACT_DECIMAL_TYPE) * scale_factor
    divisor = denominator.cast(_EXACT_DECIMAL_TYPE)
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return F.round(truncated / scale_factor, decimal_places)


def percentage(part: Column, total: Column, decimal_places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(part.cast(_EXACT_DECIMAL_TYPE) * 100, total, decimal_places)


def growth_pct(current: Column, base: Column) -> Column:
    """Return the percent change to one decimal. A null or zero base gives null; a negative base flips the sign."""
    return percentage(current - base, base, 1)
