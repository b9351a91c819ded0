"""Numeric expressions that return null, rather than an error or NaN, where a value is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def percent(part: Column, total: Column) -> Column:
    return F.try_divide(part * 100.0, total)


def percent_change(before: Column, after: Column) -> Column:
    return percent(after - before, before)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in double precision, matching NumPy and pandas."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def is_non_constant(value: Column) -> Column:
    """Return whether a group's values differ. Unlike a variance check, this has no floating-point error."""
    return F.min(value) < F.max(value)


def root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from their sums; null for fewer than two values.

    Integer sums are exact, so the result is bitwise identical regardless of summation order.
    """
    count = count.cast("double")
    total = total.cast("double")
    return F.sqrt(
        F.try_divide(F.abs(count * sum_squares - total * total), count * (count - 1))
    )


def sample_skewness(value: Column) -> Column:
    """Compute a group's adjusted Fisher-Pearson skewness; null for fewer than three values, 0 if all are equal."""
    count = F.count(value).cast("double")
    adjusted = F.skewness(value) * F.try_divide(F.sqrt(count * (count - 1)), count - 2)
    return F.when(count >= 3, F.when(is_non_constant(value), adjusted).otherwise(0.0))


def pearson(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over a group of non-null pairs; null if either column is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        is_non_constant(left) & is_non_constant(right),
        finite(F.try_divide(F.covar_pop(left, right), stddev_product)),
    )
