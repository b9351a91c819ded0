"""Robust scaling: centre on the median and divide by the interquartile range (IQR).

MLlib's `RobustScaler` is approximate, and zeroes out any column whose IQR is 0, such as a rare flag.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.reshape import Measures

# Mathematically equal means can differ by floating-point error, so scaled values this small are treated as 0.
NOISE_TOLERANCE = 1e-9

# The centre and the divisor of each feature.
Scaling = Mapping[str, Sequence[float]]


def fit_scaling(df: DataFrame, features: Measures) -> dict[str, list[float]]:
    """Compute each feature's exact median and IQR over non-null values. An IQR of 0 becomes a divisor of 1."""
    quartiles = exact_quantiles(df, features, [0.25, 0.5, 0.75])
    return {
        name: [median, q3 - q1 or 1.0]
        for name, (q1, median, q3) in quartiles.items()
        if median is not None
    }


def apply_scaling(features: Measures, scaling: Scaling) -> dict[str, Column]:
    """Apply the fitted scaling. Nulls and features without scaling parameters are left unchanged."""
    result = dict(features)
    for name, (centre, divisor) in scaling.items():
        if (centre, divisor) != (0, 1):
            scaled = (features[name] - centre) / divisor
            result[name] = F.when(F.abs(scaled) <= NOISE_TOLERANCE, 0.0).otherwise(
                scaled
            )
    return result
