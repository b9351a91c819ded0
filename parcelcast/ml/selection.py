"""Feature scoring and selection against the delay target. Results have one row per feature."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.columns import DELAY
from parcelcast.functions.numeric import zero_if_null, pearson, round_half_even
from parcelcast.ml.boosting import TREE_MEMORY_MB
from parcelcast.ml.vectors import (
    build_training_vectors,
    cached_for_one_fit,
    assemble_feature_vector,
)
from parcelcast.operators.quantiles import compute_order_statistics
from parcelcast.operators.ranking import SEED, rank_summary, top_n
from parcelcast.operators.reshape import (
    MEASURE_COL,
    VALUE_COL,
    Measures,
    create_small_dataframe,
    unpivot_measures,
    materialize_summary,
    summarise_measures,
)
from parcelcast.session import run_concurrently

MIN_STDDEV = 0.01
MUTUAL_INFORMATION_BINS = 10
FOREST_TREES, FOREST_DEPTH = 50, 10

# Each task sends split statistics for up to 50,000 forest nodes. With fewer rows per task, that overhead dominates.
_MOST_FOREST_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class SelectionConfig:
    """Maximum feature count, the correlation that alone qualifies a feature as a candidate, and the forest size."""

    most: int = 120
    min_correlation: float = 0.003
    forest_trees: int = FOREST_TREES


def feature_stddevs(
    df: DataFrame, features: Measures, min_stddev: float = MIN_STDDEV
) -> DataFrame:
    """Compute each feature's sample standard deviation. `kept` is true if it is null or at least `min_stddev`."""
    stddevs = summarise_measures(
        unpivot_measures(df, features),
        features,
        "feature",
        std_dev=F.stddev_samp(VALUE_COL),
    )
    return stddevs.withColumn(
        "kept", F.coalesce(F.col("std_dev") >= min_stddev, F.lit(True))
    )


def drop_low_variance_features(
    df: DataFrame, features: Measures, min_stddev: float = MIN_STDDEV
) -> dict[str, Column]:
    retained_names = {
        row.feature
        for row in feature_stddevs(df, features, min_stddev).collect()
        if row.kept
    }
    return {name: expr for name, expr in features.items() if name in retained_names}


def correlations(df: DataFrame, features: Measures) -> DataFrame:
    """Compute each feature's Pearson correlation with the delay over its non-null rows, or null if undefined."""
    correlation = pearson(F.col(VALUE_COL), F.col(DELAY))
    scores = summarise_measures(
        unpivot_measures(df, features, DELAY),
        features,
        "feature",
        correlation=correlation,
    )
    return scores.withColumnRenamed("value_count", "pair_count")


def top_correlations(df: DataFrame, features: Measures, n: int) -> DataFrame:
    """Return the top `n` features by absolute correlation with the delay. Ties at nine decimals are broken by name."""
    scores = correlations(df, features).dropna(subset="correlation")
    top_scores = top_n(
        scores,
        n,
        "feature_rank",
        round_half_even(F.abs("correlation"), 9).desc(),
        "feature",
    )
    return top_scores.select("feature", "feature_rank", "correlation", "pair_count")


def top_correlated_features(df: DataFrame, features: Measures, n: int) -> list[str]:
    return [
        row.feature
        for row in top_correlations(df, features, n).orderBy("feature_rank").collect()
    ]


def _compute_bin_edges(df: DataFrame, features: Measures, num_bins: int) -> DataFrame:
    """Compute each feature's quantile bin edges, and flag low cardinality using an approximate distinct count."""

    def get_edge_ranks(count: Column) -> list[Column]:
        return [F.ceil(i * count / num_bins) - 1 for i in range(1, num_bins)]

    approx_counts = (
        unpivot_measures(df, features)
        .groupBy(MEASURE_COL)
        .agg(F.approx_count_distinct(VALUE_COL, rsd=0.1))
    )
    cardinalities, order_stats = run_concurrently(
        df.sparkSession,
        approx_counts.collect,
        lambda: list(compute_order_statistics(df, features, get_edge_ranks).values()),
    )
    return create_small_dataframe(
        df.sparkSession,
        [
            (index, order_stats[index].values, cardinality <= 4 * num_bins)
            for index, cardinality in cardinalities
        ],
        f"{MEASURE_COL} int, cuts array<double>, has_few_values boolean",
    )


def _bin_counts(df: DataFrame, features: Measures, num_bins: int) -> DataFrame:
    """Count orders by feature, bin and delay. A feature with at most `num_bins` distinct values gets a bin per value.

    Low-cardinality features are first grouped by value to get their exact distinct count.
    """
    bin_index = sum(
        (F.col("cuts")[i] < F.col(VALUE_COL)).cast("int") for i in range(num_bins - 1)
    )
    counts = (
        unpivot_measures(df, features, DELAY)
        .join(F.broadcast(_compute_bin_edges(df, features, num_bins)), MEASURE_COL)
        .groupBy(
            MEASURE_COL,
            bin_index.alias("bin"),
            F.when(F.col("has_few_values"), F.col(VALUE_COL)).alias(VALUE_COL),
            DELAY,
        )
        .count()
    )
    num_distinct = F.size(
        F.collect_set(VALUE_COL).over(Window.partitionBy(MEASURE_COL))
    )
    binned = counts.withColumn(
        "bin",
        F.when(num_distinct.between(1, num_bins), F.col(VALUE_COL)).otherwise(
            F.col("bin")
        ),
    )
    return binned.groupBy(MEASURE_COL, "bin", DELAY).agg(
        F.sum("count").cast("double").alias("orders")
    )


def mutual_information(
    df: DataFrame, features: Measures, num_bins: int = MUTUAL_INFORMATION_BINS
) -> DataFrame:
    """Compute mutual information in nats between each quantile-binned feature and the delay, treating nulls as 0."""
    joint_counts = _bin_counts(
        df,
        {
            name: round_half_even(zero_if_null(expr), 6)
            for name, expr in features.items()
        },
        num_bins,
    )

    def sum_orders(*group_cols: str) -> Column:
        return F.sum("orders").over(Window.partitionBy(MEASURE_COL, *group_cols))

    orders = F.col("orders")
    term = (
        orders
        / sum_orders()
        * F.log(orders * sum_orders() / (sum_orders("bin") * sum_orders(DELAY)))
    )
    return summarise_measures(
        joint_counts.withColumn("term", term),
        features,
        "feature",
        bin_count=F.count_distinct("bin").cast("int"),
        mi_score=F.greatest(F.sum("term"), F.lit(0.0)),
    ).select(
        "feature",
        zero_if_null("bin_count").alias("bin_count"),
        zero_if_null("mi_score").alias("mi_score"),
    )


def importance_table(
    spark: SparkSession, names: Sequence[str], importances: Iterable[float]
) -> DataFrame:
    """Build a DataFrame of feature importances, ranked in descending order."""
    df = create_small_dataframe(
        spark,
        zip(names, map(float, importances), strict=True),
        "feature string, importance double",
    )
    return rank_summary(df, "importance_rank", F.desc("importance"), "feature")


def forest_importances(
    df: DataFrame,
    features: Measures,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest to predict the delay and return each feature's share of the squared error reduction."""
    importances = [0.0] * len(features)
    if features and not df.isEmpty():
        forest = RandomForestRegressor(
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy="all",
            maxMemoryInMB=TREE_MEMORY_MB,
            seed=seed,
        )
        label = F.col(DELAY).cast("double")
        vectors = build_training_vectors(
            df,
            assemble_feature_vector(features),
            label,
            most_rows_per_task=_MOST_FOREST_ROWS_PER_TASK,
        )
        with cached_for_one_fit(vectors) as train_df:
            importances = forest.fit(train_df).featureImportances.toArray()
    return importance_table(df.sparkSession, list(features), importances)


def fuse_scores(scores: DataFrame, most: int, min_correlation: float) -> DataFrame:
    """Combine each feature's three scores, adding `mean_rank` and `selected` columns.

    A feature is a candidate if it qualifies on any one score. Up to `most` candidates are selected by mean rank.
    """
    ranks = {
        score_col: F.row_number().over(
            Window.orderBy(F.desc_nulls_last(score_col), "feature")
        )
        - 1
        for score_col in ("abs_correlation", "mi_score", "importance")
    }
    is_correlated = F.coalesce(
        F.col("abs_correlation") >= min_correlation, F.lit(False)
    )
    is_candidate = (
        is_correlated | (ranks["mi_score"] < most) | (ranks["importance"] < most)
    )
    combined = scores.withColumns(
        {"mean_rank": sum(ranks.values()) / len(ranks), "in_pool": is_candidate}
    )
    ranked = rank_summary(combined, "place", F.desc("in_pool"), "mean_rank", "feature")
    return ranked.select(
        *scores.columns,
        "mean_rank",
        (F.col("in_pool") & (F.col("place") <= most)).alias("selected"),
    )


def score_and_select(
    df: DataFrame, features: Measures, selection: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Score and select features by correlation, mutual information and forest importance, treating nulls as 0."""
    imputed = {name: zero_if_null(expr) for name, expr in features.items()}
    correlation_df, mi_df, importance_df = run_concurrently(
        df.sparkSession,
        lambda: materialize_summary(
            correlations(df, imputed).select(
                "feature", F.abs("correlation").alias("abs_correlation")
            )
        ),
        lambda: materialize_summary(
            mutual_information(df, features).select("feature", "mi_score")
        ),
        lambda: forest_importances(df, features, selection.forest_trees).select(
            "feature", "importance"
        ),
    )
    scores = correlation_df.join(mi_df, "feature").join(importance_df, "feature")
    return materialize_summary(
        fuse_scores(scores, selection.most, selection.min_correlation)
    )


def selected_features(scores: DataFrame) -> list[str]:
    """Return the feature names selected by `score_and_select`, best first."""
    return [
        row.feature
        for row in scores.filter("selected").orderBy("mean_rank", "feature").collect()
    ]
