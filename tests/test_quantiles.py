"""Test exact quantiles against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelcast.operators.quantiles import exact_quantiles, compute_order_statistics
from parcelcast.operators.reshape import measures_from_columns
from tests.support import table

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    columns = {
        "normal": rng.normal(size=3000),
        "crowded": 1e6 + rng.random(3000) * 1e-6,
        "heavy_tailed": rng.standard_cauchy(3000) ** 5,
        "mostly_zero": np.where(rng.random(3000) < 0.6, 0.0, rng.random(3000)),
        "constant": np.full(3000, -2.5),
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    )
    actual = exact_quantiles(df, measures_from_columns(columns), PROBABILITIES)
    for name, column in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(column, PROBABILITIES), rel=1e-14, abs=0
        )


def test_quantiles_ignore_nulls_and_nan(spark):
    df = table(
        spark,
        "x double, empty double",
        *((x, None) for x in (1.0, 2.0, None, 3.0, math.nan, 10.0)),
    )
    actual = exact_quantiles(df, measures_from_columns(df.columns), [0.25, 0.5, 0.75])
    assert actual == {"x": [1.75, 2.5, 4.75], "empty": [None, None, None]}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False) | st.floats(1, 1.001), min_size=1, max_size=60)
)
def test_order_statistics_are_exact_with_few_buckets(spark, sample):
    df = table(spark, "x double", *((x,) for x in sample))
    ranks = [F.lit(rank) for rank in range(0, len(sample), 3)]
    actual = compute_order_statistics(df, {"x": F.col("x")}, lambda _: ranks, buckets=8)
    assert actual == {"x": (len(sample), sorted(sample)[::3])}
