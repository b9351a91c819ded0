"""Tests for gradient boosting on synthetic signals of known strength."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from parcelcast.ml.vectors import assemble_feature_vector, checkpoint_training_vectors
from parcelcast.operators.ranking import deterministic_uniform


def make_training_vectors(
    spark, ids: range, features: dict[str, Column], label: Column
) -> DataFrame:
    orders_df = spark.range(ids.start, ids.stop).withColumn(
        "order_id", F.col("id").cast("string")
    )
    return checkpoint_training_vectors(
        orders_df, assemble_feature_vector(features), label.cast("double")
    )


def make_noise_vectors(spark, ids: range) -> DataFrame:
    return make_training_vectors(
        spark,
        ids,
        {"x": deterministic_uniform("order_id", "x")},
        deterministic_uniform("order_id", "label"),
    )


@pytest.fixture(scope="module")
def planted(spark) -> DataFrame:
    """Build training data with label mean 14. The strong, weak and constant features contribute variance 9, 1 and 0."""
    strong = F.col("id") % 2
    weak = F.floor(F.col("id") / 2) % 2
    return make_training_vectors(
        spark,
        range(400),
        {"strong": strong, "weak": weak, "flat": F.lit(1)},
        10 + 6 * strong + 2 * weak,
    )


@pytest.fixture
def fitted_trees(monkeypatch) -> list[int]:
    """Record the number of trees in each call to RandomForestRegressor.fit."""
    tree_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(estimator, df):
        tree_counts.append(estimator.getNumTrees())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    return tree_counts


def test_training_partition_count_is_unchanged_when_rows_double(spark):
    base_partitions, doubled_input_partitions = (
        make_noise_vectors(spark, range(n_rows)).rdd.getNumPartitions()
        for n_rows in (70_000, 140_000)
    )
    assert base_partitions == doubled_input_partitions > 1
