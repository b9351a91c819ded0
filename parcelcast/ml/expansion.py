"""Interaction and polynomial features (products, ratios and powers) derived from the top-ranked features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import ORDER_ID
from parcelcast.operators.reshape import Measures

POWER_NAMES = {2: "squared", 3: "cubed"}


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def interaction_features(
    features: Measures, feature_names: Sequence[str]
) -> dict[str, Column]:
    """Build `<a>_x_<b>` and `<a>_div_<b>` for each pair in `feature_names`. The ratio is 0 when b is 0."""
    interactions = {}
    for left, right in combinations(feature_names, 2):
        interactions[f"{left}_x_{right}"] = features[left] * features[right]
        interactions[f"{left}_div_{right}"] = _divide_or_zero(
            features[left], features[right]
        )
    return interactions


def power_features(
    features: Measures, feature_names: Sequence[str], degree: int
) -> dict[str, Column]:
    """Build `<name>_squared` for each named feature, plus `<name>_cubed` if `degree` is at least 3."""
    return {
        f"{name}_{suffix}": features[name] ** exponent
        for name in feature_names
        for exponent, suffix in POWER_NAMES.items()
        if exponent <= degree
    }


def _explode_per_order(
    df: DataFrame, structs: Sequence[Column], struct_fields: str
) -> DataFrame:
    return df.select(
        ORDER_ID, F.inline(F.array(*structs).cast(f"array<struct<{struct_fields}>>"))
    )


def interaction_rows(
    df: DataFrame, features: Measures, feature_names: Sequence[str]
) -> DataFrame:
    """Return interactions in long format, so the schema does not depend on which features are crossed."""
    interactions = interaction_features(features, feature_names)
    structs = [
        F.struct(
            F.lit(left),
            F.lit(right),
            interactions[f"{left}_x_{right}"],
            interactions[f"{left}_div_{right}"],
        )
        for left, right in combinations(feature_names, 2)
    ]
    return _explode_per_order(
        df,
        structs,
        "feature_a: string, feature_b: string, product: double, ratio: double",
    )


def power_rows(
    df: DataFrame, features: Measures, feature_names: Sequence[str]
) -> DataFrame:
    """Return squares and cubes in long format, ranking each feature by its position in `feature_names`."""
    structs = [
        F.struct(
            F.lit(name),
            F.lit(rank),
            *power_features(features, [name], degree=3).values(),
        )
        for rank, name in enumerate(feature_names, start=1)
    ]
    return _explode_per_order(
        df,
        structs,
        "feature: string, feature_rank: int, squared: double, cubed: double",
    )
