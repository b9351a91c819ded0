"""Aggregate expressions for regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelcast.functions.numeric import root_mean_square, is_non_constant

METRICS = ("mae", "rmse", "r2")
# Added to denominators to avoid division by zero.
EPSILON = 1e-10


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return `mae`, `rmse` and `r2` over rows where both inputs are non-null; `r2` is null if `actual` is constant."""
    error = actual - predicted
    return [
        F.avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
        F.when(
            is_non_constant(actual), 1 - F.avg(error * error) / F.var_pop(actual)
        ).alias("r2"),
    ]


def percentage_errors(actual: Column, predicted: Column) -> list[Column]:
    """Return `mape`, which a single actual value of 0 can dominate, and `mape_nonzero`, which excludes such rows."""
    abs_pct_error = 100 * F.abs((actual - predicted) / (actual + EPSILON))
    return [
        F.avg(abs_pct_error).alias("mape"),
        F.avg(F.when(actual != 0, abs_pct_error)).alias("mape_nonzero"),
    ]
