"""Test edge cases of column expressions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from parcelcast.functions.geo import great_circle_km
from parcelcast.functions.metrics import percentage_errors, regression_metrics
from parcelcast.functions.numeric import (
    finite,
    pearson,
    sample_skewness,
    round_half_even,
)
from parcelcast.functions.text import title_case
from parcelcast.functions.times import (
    add_days,
    days_between,
    parse_time,
    whole_days_between,
)
from tests.support import table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, data_type: str, inputs) -> list:
        df = table(spark, f"x {data_type}", *((value,) for value in inputs))
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate_expression


def test_parse_time_accepts_only_complete_valid_timestamps(evaluate):
    assert evaluate(parse_time, "string", ["2024-02-29 23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]
    # Intentionally malformed timestamps.
    malformed = [
        "2023-02-30 10:00:00",
        "2023-01-05",
        "2023-01-05T10:00:00",
        " 2023-01-05 10:00:00",
        "2023-01-05 24:00:00",
    ]
    assert set(
        evaluate(
            parse_time,
            "string",
            [*malformed, "2023-01-05 10:00:00\n", "pending", "", None],
        )
    ) == {None}


def test_dst_transition_does_not_affect_parsing_or_day_differences(spark, evaluate):
    assert evaluate(parse_time, "string", ["2023-03-12 02:30:00"]) == [
        datetime(2023, 3, 12, 2, 30)
    ]
    interval_df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        (datetime(2023, 3, 11), datetime(2023, 3, 13)),
    )
    assert interval_df.select(days_between("a", "b")).first()[0] == 2.0


def test_whole_days_round_down(spark):
    promised_at = datetime(2023, 5, 10)
    intervals = [
        (promised_at, promised_at + timedelta(hours=hours))
        for hours in (-25, -24, -1, 0, 23, 24)
    ]
    days_df = table(spark, "a timestamp_ntz, b timestamp_ntz", *intervals).select(
        whole_days_between("a", "b")
    )
    assert [row[0] for row in days_df.collect()] == [-2, -1, -1, 0, 0, 1]


def test_add_days_preserves_microseconds_and_returns_null_on_overflow(evaluate):
    start = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    results = evaluate(
        lambda days: add_days(start, days), "double", [-0.5, 1e-10, 1e300, None]
    )
    assert results == [
        datetime(2022, 12, 31, 12),
        datetime(2023, 1, 1, microsecond=9),
        None,
        None,
    ]


def test_great_circle_distances(spark):
    points = [
        (0.0, 0.0, 0.0, 1.0),
        (-23.5, -46.6, -23.5, -46.6),
        (12.0, 20.0, -12.0, -160.0),
        (None, 0.0, 0.0, 1.0),
    ]
    distances_df = table(
        spark, "a double, b double, c double, d double", *points
    ).select(great_circle_km(*map(F.col, "abcd")))
    assert [row[0] for row in distances_df.collect()] == [
        pytest.approx(111.194927),
        0.0,
        pytest.approx(math.pi * 6371),
        None,
    ]


def test_title_case_capitalises_each_letter_sequence(evaluate):
    texts = ["CREDIT CARD", "e-wallet", "élo2go", "", None]
    assert evaluate(title_case, "string", texts) == [
        "Credit Card",
        "E-Wallet",
        "Élo2Go",
        "",
        None,
    ]


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    assert evaluate(finite, "double", [1.5, math.nan, math.inf, -math.inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_halves_round_to_even(evaluate):
    assert evaluate(
        lambda value: round_half_even(value, 2), "double", [0.125, 0.375, 0.575]
    ) == [0.12, 0.38, 0.57]


@pytest.mark.parametrize(
    ("sample", "expected"),
    [([1, 2, 3, 10], 1.763633), ([4, 4, 4], 0.0), ([1, 2, None], None)],
)
def test_sample_skewness(evaluate, sample, expected):
    assert evaluate(sample_skewness, "long", sample) == [pytest.approx(expected)]


def test_pearson_returns_null_for_constant_column(spark):
    df = table(
        spark,
        "x double, y double, z double",
        (0.1, 1.0, 6.0),
        (0.1, 2.0, 4.0),
        (0.1, 3.0, 2.0),
    )
    assert tuple(df.agg(pearson(df.x, df.y), pearson(df.z, df.y)).first()) == (
        None,
        pytest.approx(-1),
    )


def test_regression_metrics(spark):
    df = table(spark, "y long, p double", (0, 1.0), (2, 2.0), (4, 1.0))
    actual = (
        df.agg(*regression_metrics(df.y, df.p), *percentage_errors(df.y, df.p))
        .first()
        .asDict()
    )
    expected = {
        "mae": 4 / 3,
        "rmse": math.sqrt(10 / 3),
        "r2": -0.25,
        "mape": 1e12 / 3,
        "mape_nonzero": 37.5,
    }
    assert actual == pytest.approx(expected)
