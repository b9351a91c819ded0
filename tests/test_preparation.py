"""Test fitted preprocessing: encoding, scaling, feature selection and data splits."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from parcelcast.columns import DELAY
from parcelcast.ml import selection
from parcelcast.ml.encoding import one_hot_encode
from parcelcast.ml.recipe import Recipe, as_columns
from parcelcast.ml.target import TargetTransform
from parcelcast.ml.vectors import assemble_feature_vector, checkpoint_training_vectors
from parcelcast.operators.reshape import measures_from_columns
from tests.support import collect_by_key, table, values


def test_one_hot_encodes_first_level_nulls_and_unseen_values_as_zeros(spark):
    df = table(spark, "kind string", ("a",), ("b.",), ("B`",), (None,), ("unseen",))
    encoded_df = df.select(*as_columns(one_hot_encode({"kind": ["a", "b.", "B`"]})))
    assert encoded_df.columns == ["kind_b_", "kind_B__"]
    assert encoded_df.collect() == [(0, 0), (1, 0), (0, 1), (0, 0), (0, 0)]


def test_scaling_preserves_rare_flags_and_nulls(spark):
    df = table(
        spark,
        "flag double, x double",
        *zip([0.0, 0.0, 0.0, 0.0, 1.0], [1.0, 2.0, 3.0, 10.0, None]),
    )
    scaled_df = df.select(*as_columns(Recipe(df.columns).scaled_on(df).inputs))
    assert scaled_df.collect() == [
        (0, -0.5),
        (0, -1 / 6),
        (0, 1 / 6),
        (0, 2.5),
        (1, None),
    ]


def test_feature_vector_replaces_null_and_non_finite_values_with_zero(spark):
    df = table(
        spark,
        "a double, b double, c double, d double",
        (None, math.nan, -math.inf, 1.5),
    )
    assert list(
        df.select(assemble_feature_vector(measures_from_columns("abcd"))).first()[0]
    ) == [0, 0, 0, 1.5]


def test_feature_vector_references_categorical_column_once_regardless_of_cardinality(
    spark,
):
    recipe = Recipe(["x"], {"kind": [f"level {index}" for index in range(40)]})
    assert str(recipe.vector).count("kind") == 1
    vector = (
        table(spark, "x double, kind string", (2.5, "level 7"))
        .select(recipe.vector)
        .first()[0]
    )
    assert list(vector) == [2.5, *(index == 7 for index in range(1, 40))]


@pytest.mark.parametrize(
    "steps",
    [
        {},
        {"numeric": []},
        {"numeric": ["x", "kind_c"]},
        {"selected": ["kind_c", "x"]},
        {"crossed": ["x", "kind_c"], "powered": ["x"]},
        {"scaling": {"kind_c": [1.0, 2.0]}},
    ],
)
def test_feature_vector_matches_recipe_inputs_in_order(spark, steps):
    levels = {
        "kind": ["a", "b.", "B`", "c"],
        "empty": [],
        "flat": ["a"],
        "pair": ["", "c"],
    }
    recipe = Recipe(**{"numeric": ["x"], "levels": levels} | steps)
    records = zip(
        [0.1, None, math.nan, math.inf, -2.0, 1 / 3, 0.0],
        ["a", "b.", "B`", "c", None, "unseen", ""],
    )
    df = table(spark, "x double, kind string", *records).withColumn(
        "kind_c", F.lit(7.0)
    )
    df = df.withColumns(dict.fromkeys(["empty", "flat", "pair"], F.col("kind")))
    assert (
        df.select(recipe.vector).collect()
        == df.select(assemble_feature_vector(recipe.inputs)).collect()
    )


@pytest.mark.parametrize(
    ("delays", "expected"),
    [
        ([1, 2, 3], ("none", 0)),
        ([0, 1, 2, 50], ("log1p", 0)),
        ([-3, 1, 2, 50], ("log1p_shift", 4)),
    ],
)
def test_target_transform_is_invertible(spark, delays, expected):
    df = table(spark, f"{DELAY} long", *((delay,) for delay in delays))
    transform = TargetTransform.fit(df)
    assert (transform.kind, transform.shift) == expected
    round_trip_df = df.withColumn(
        "back", transform.invert(transform.apply(F.col(DELAY)))
    )
    assert values(round_trip_df, "back", order=DELAY) == pytest.approx(delays)


def test_target_transform_clips_delay_below_fitted_range(spark):
    target = TargetTransform("log1p_shift", 4.0).apply(F.lit(-20))
    assert spark.range(1).select(target).first()[0] == 0


def test_only_nonlinear_scores_detect_quadratic_relationship(spark):
    rng = np.random.default_rng(2)
    points = [
        (str(index), x, rng.random(), 1.0, round(x * x))
        for index, x in enumerate(np.linspace(-3, 3, 600))
    ]
    df = table(
        spark,
        f"order_id string, curved double, noise double, constant double, {DELAY} long",
        *points,
    )
    features = measures_from_columns(["curved", "noise", "constant"])
    scores_df = selection.score_and_select(
        df, features, selection.SelectionConfig(most=1, forest_trees=5)
    )
    constant, quadratic, noise = sorted(scores_df.collect())
    assert (
        quadratic.abs_correlation < 1e-9
        and quadratic.mi_score > 5 * noise.mi_score
        and quadratic.importance > 0.9
    )
    assert constant[1:4] == (None, 0, 0)
    assert selection.selected_features(scores_df) == ["curved"]


def test_score_fusion_excludes_features_with_no_qualifying_score(spark):
    rows = [
        ("second", 0.002, 0.5, 0.3),
        ("informative", None, 0.9, 0.0),
        ("important", 0.001, 0.1, 0.7),
    ]
    scores_df = table(
        spark,
        "feature string, abs_correlation double, mi_score double, importance double",
        *rows,
    )
    fused_scores = collect_by_key(
        selection.fuse_scores(scores_df, most=1, min_correlation=0.003), "feature"
    )
    assert {name: row[-2:] for name, row in fused_scores.items()} == {
        "second": (2 / 3, False),
        "important": (1.0, True),
        "informative": (4 / 3, False),
    }


def test_random_forest_trains_on_all_rows_and_adds_partitions_only_above_row_limit(
    spark, monkeypatch
):
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        fit_calls.append((train_df.count(), train_df.rdd.getNumPartitions()))
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    df = spark.range(70_000).selectExpr(
        "string(id) AS order_id", "id % 2 AS odd", f"id % 2 AS {DELAY}"
    )
    selection.forest_importances(df, measures_from_columns(["odd"]), trees=1, depth=1)
    monkeypatch.setattr(selection, "_MOST_FOREST_ROWS_PER_TASK", 3500)
    selection.forest_importances(df, measures_from_columns(["odd"]), trees=1, depth=1)
    assert fit_calls == [(70_000, 12), (70_000, 20)]


def test_forest_importances_skip_checkpoint_and_match_checkpointed_fit(
    spark, monkeypatch
):
    columns = (
        "string(id) AS order_id",
        "id % 7 AS a",
        "id % 11 AS b",
        f"id % 7 + id % 11 + id % 13 AS {DELAY}",
    )
    df = spark.range(12_000).selectExpr(*columns)
    features = measures_from_columns("ab")
    checkpointed_df = checkpoint_training_vectors(
        df, assemble_feature_vector(features), F.col(DELAY).cast("double")
    )
    reference_model = RandomForestRegressor(
        numTrees=3, maxDepth=3, featureSubsetStrategy="all", seed=1
    ).fit(checkpointed_df)
    monkeypatch.setattr(
        type(df), "checkpoint", lambda _: pytest.fail("the rows were written")
    )
    importances_df = selection.forest_importances(
        df, features, trees=3, depth=3, seed=1
    )
    assert values(importances_df, "importance", order="feature") == list(
        reference_model.featureImportances.toArray()
    )
