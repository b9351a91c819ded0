"""Distribution statistics. Most functions scan their input more than once, so materialize it first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.bands import Bands
from parcelcast.functions.numeric import (
    zero_if_null,
    percent_change,
    sample_skewness,
    round_half_even,
)
from parcelcast.operators.quantiles import exact_quantiles
from parcelcast.operators.reshape import (
    MEASURE_COL,
    VALUE_COL,
    Measures,
    create_small_dataframe,
    unpivot_measures,
    summarise_measures,
)
from parcelcast.operators.sequences import with_running_totals
from parcelcast.scratch import materialize

WHISKER_IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame, measures: Measures, percentiles: Sequence[int]
) -> DataFrame:
    """Return each measure's count, mean, sample stddev and skewness, min, max and exact percentiles (`p<n>`)."""
    value = F.col(VALUE_COL)
    stats_df = summarise_measures(
        unpivot_measures(df, measures),
        measures,
        "measure",
        mean_value=F.avg(value),
        std_dev=F.stddev_samp(value),
        min_value=F.min(value),
        max_value=F.max(value),
        skewness=sample_skewness(value),
    )
    quantiles = exact_quantiles(
        df, measures, [percentile / 100 for percentile in percentiles]
    )
    schema = ", ".join(
        ["measure string", *(f"p{percentile} double" for percentile in percentiles)]
    )
    quantiles_df = create_small_dataframe(
        df.sparkSession, [(name, *values) for name, values in quantiles.items()], schema
    )
    return stats_df.join(quantiles_df, "measure")


def approximate_percentiles(
    df: DataFrame,
    measures: Measures,
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles in a single scan, returning one row per measure and percentile.

    `relative_error` bounds the rank error as a fraction of the value count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(VALUE_COL, probabilities, round(1 / relative_error))
    summary_df = summarise_measures(
        unpivot_measures(df, measures), measures, "measure", estimates=estimates
    )
    return summary_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percentile")
    ).select(
        "measure",
        "percentile",
        "value_count",
        F.get("estimates", "position").alias("estimate"),
    )


def box_plot_statistics(df: DataFrame, measures: Measures) -> DataFrame:
    """Return box plot statistics for each measure: quartiles, whiskers and outlier count."""
    quartiles = exact_quantiles(df, measures, [0.25, 0.5, 0.75])
    quartiles_df = create_small_dataframe(
        df.sparkSession,
        [
            (measure_index, *quartiles[name])
            for measure_index, name in enumerate(measures)
        ],
        f"{MEASURE_COL} int, q1 double, q2 double, q3 double",
    )
    value = F.col(VALUE_COL)
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = round_half_even(value, 6).between(
        round_half_even(q1 - fence_offset, 6), round_half_even(q3 + fence_offset, 6)
    )
    return summarise_measures(
        unpivot_measures(df, measures).join(F.broadcast(quartiles_df), MEASURE_COL),
        measures,
        "measure",
        mean_value=F.avg(value),
        **{quartile: F.max(quartile) for quartile in ("q1", "q2", "q3")},
        whisker_low=F.min(F.when(is_inlier, value)),
        whisker_high=F.max(F.when(is_inlier, value)),
        outlier_count=F.count_if(~is_inlier),
    ).fillna({"outlier_count": 0})


def compute_histograms(
    df: DataFrame, measures: Measures, bins: Sequence[int]
) -> DataFrame:
    """Count values in equal-width bins from each measure's minimum to its maximum, including empty bins.

    `bins` gives the number of bins for each measure. A constant measure gets a range of width 1.
    """
    values_df = unpivot_measures(df, measures)
    names = list(measures)
    bounds = (
        values_df.groupBy(MEASURE_COL).agg(F.min(VALUE_COL), F.max(VALUE_COL)).collect()
    )
    bin_specs_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                measure_index,
                names[measure_index],
                bins[measure_index],
                *((low, high) if low < high else (low - 0.5, high + 0.5)),
            )
            for measure_index, low, high in bounds
        ],
        f"{MEASURE_COL} int, measure string, bins int, low double, high double",
    )
    num_bins = F.col("bins")
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_index = F.col("bin_index")
    bin_expr = F.least(
        F.floor(F.try_divide(num_bins * (F.col(VALUE_COL) - low), range_width)),
        num_bins - 1,
    ).cast("int")
    counts_df = (
        values_df.join(F.broadcast(bin_specs_df), MEASURE_COL)
        .groupBy(MEASURE_COL, bin_expr.alias("bin_index"))
        .count()
    )
    all_bins_df = bin_specs_df.withColumn(
        "bin_index", F.explode(F.sequence(F.lit(0), num_bins - 1))
    )
    return all_bins_df.join(
        F.broadcast(counts_df), [MEASURE_COL, "bin_index"], "left"
    ).select(
        "measure",
        bin_index,
        (low + bin_index * range_width / num_bins).alias("lower_edge"),
        (low + (bin_index + 1) * range_width / num_bins).alias("upper_edge"),
        zero_if_null("count").alias("value_count"),
    )


def summarise_by_band(
    df: DataFrame, value: Column, bands: Bands, **aggregates: Column
) -> DataFrame:
    """Return `band`, `label`, `lower`, `upper`, `row_count` and the aggregates per band, including empty bands."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    summary_df = df.groupBy(bands.index(value).alias("band")).agg(
        F.count("*").alias("row_count"), *agg_exprs
    )
    all_bands_df = create_small_dataframe(
        df.sparkSession,
        zip(range(len(bands.labels)), bands.labels, bands.edges, bands.edges[1:]),
        "band int, label string, lower double, upper double",
    )
    return all_bands_df.join(F.broadcast(summary_df), "band", "left").fillna(
        {"row_count": 0}
    )


def compute_distribution_drift(
    history_df: DataFrame, recent_df: DataFrame, measures: Measures
) -> DataFrame:
    """Compare historical and recent data per measure: counts, means and the exact Kolmogorov-Smirnov distance."""
    is_recent = F.col("is_recent")
    value = F.col(VALUE_COL)
    history_values_df = unpivot_measures(history_df, measures).withColumn(
        "is_recent", F.lit(False)
    )
    values_df = history_values_df.unionByName(
        unpivot_measures(recent_df, measures).withColumn("is_recent", F.lit(True))
    )
    periods = {"history": ~is_recent, "recent": is_recent}
    count_exprs = [
        F.count_if(condition).alias(f"{period}_step")
        for period, condition in periods.items()
    ]
    counts_df = materialize(values_df.groupBy(MEASURE_COL, VALUE_COL).agg(*count_exprs))
    cumulative_df = with_running_totals(
        counts_df,
        MEASURE_COL,
        [VALUE_COL],
        {f"{period}_below": F.col(f"{period}_step") for period in periods},
    )

    def count_and_mean(period: str) -> list[Column]:
        frequency = F.col(f"{period}_step")
        mean = F.try_divide(F.sum(value * frequency), F.sum(frequency))
        return [F.sum(frequency).alias(f"{period}_count"), mean.alias(f"{period}_mean")]

    def empirical_cdf(period: str) -> Column:
        return F.try_divide(
            F.col(f"{period}_below") + F.col(f"{period}_step"), F.col(f"{period}_count")
        )

    totals_df = counts_df.groupBy(MEASURE_COL).agg(
        *count_and_mean("history"), *count_and_mean("recent")
    )
    ks_df = (
        cumulative_df.join(F.broadcast(totals_df), MEASURE_COL)
        .groupBy(*totals_df.columns)
        .agg(
            F.max(F.abs(empirical_cdf("history") - empirical_cdf("recent"))).alias(
                "max_cdf_gap"
            )
        )
    )
    names_df = create_small_dataframe(
        history_df.sparkSession,
        enumerate(measures),
        f"{MEASURE_COL} int, measure string",
    )
    return names_df.join(F.broadcast(ks_df), MEASURE_COL, "left").select(
        "measure",
        *(
            zero_if_null(f"{period}_count").alias(f"{period}_count")
            for period in periods
        ),
        "history_mean",
        "recent_mean",
        percent_change(F.col("history_mean"), F.col("recent_mean")).alias(
            "mean_change_pct"
        ),
        "max_cdf_gap",
    )
