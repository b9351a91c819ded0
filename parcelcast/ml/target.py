"""Log transform and its inverse for a highly skewed delay target."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import DELAY
from parcelcast.functions.numeric import sample_skewness

SKEWNESS_THRESHOLD = 1.0


@dataclass(frozen=True)
class TargetTransform:
    """A fitted target transform. `kind` is 'none', 'log1p', or 'log1p_shift' if negative values need shifting first."""

    kind: str = "none"
    shift: float = 0.0

    @classmethod
    def fit(cls, df: DataFrame, column: str = DELAY) -> "TargetTransform":
        skewness, min_value = df.agg(
            sample_skewness(F.col(column)), F.min(column)
        ).first()
        if skewness is None or abs(skewness) <= SKEWNESS_THRESHOLD:
            return cls()
        return cls("log1p_shift", 1.0 - min_value) if min_value < 0 else cls("log1p")

    def apply(self, delay_days: Column) -> Column:
        if self.kind == "none":
            return delay_days.cast("double")
        # Clamp to 0: a held-out delay can fall below the training minimum, where the logarithm may be undefined.
        return F.when(delay_days < -self.shift, 0.0).otherwise(
            F.log1p(delay_days + self.shift)
        )

    def invert(self, target: Column) -> Column:
        return target if self.kind == "none" else F.expm1(target) - self.shift
