"""Evaluate logged forecasts from deployed models against actual delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.columns import ABS_ERROR, DELAY, ERROR, ORDER_ID, PREDICTED_DELAY
from parcelcast.functions.metrics import EPSILON, METRICS, regression_metrics
from parcelcast.functions.numeric import percent, percent_change
from parcelcast.operators.ranking import rank_summary


def get_latest_forecasts(forecast_log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest non-null forecast per order and `extra_keys`, breaking ties by highest forecast."""
    latest_forecast = F.max(F.struct("scored_at", "forecast_days"))["forecast_days"]
    return (
        forecast_log.dropna(subset="forecast_days")
        .groupBy(ORDER_ID, *extra_keys)
        .agg(latest_forecast.alias(PREDICTED_DELAY))
    )


def with_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Add the signed error (actual minus predicted) and the absolute error."""
    error = F.col(DELAY) - F.col(PREDICTED_DELAY)
    return predictions.withColumns({ERROR: error, ABS_ERROR: F.abs(error)})


def with_logged_forecasts(orders: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Add each order's latest forecast and its errors, or nulls if the order has no forecast."""
    return with_forecast_errors(
        orders.join(get_latest_forecasts(forecast_log), ORDER_ID, "left")
    )


def filter_scored_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col(PREDICTED_DELAY).isNotNull())


def overall_score(mae: Column, rmse: Column, r2: Column) -> Column:
    """Average the three metrics, each min-max scaled from 0 (worst) to 1 (best). Expects one row per model."""

    def min_max_scale(metric: Column) -> Column:
        min_value, max_value = (
            agg_func(metric).over(Window.partitionBy()) for agg_func in (F.min, F.max)
        )
        return (metric - min_value) / (max_value - min_value + EPSILON)

    return (
        (1 - min_max_scale(mae)) + (1 - min_max_scale(rmse)) + min_max_scale(r2)
    ) / 3


def compute_model_accuracy(orders: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Compute regression metrics per model, using its latest forecast for each order it scored."""
    return (
        orders.join(get_latest_forecasts(forecast_log, "model_name"), ORDER_ID)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_samples"),
            *regression_metrics(F.col(DELAY), F.col(PREDICTED_DELAY)),
        )
    )


def rank_models(model_metrics: DataFrame) -> DataFrame:
    scored_df = model_metrics.withColumn(
        "overall_score", F.round(overall_score(*map(F.col, METRICS)), 6)
    )
    return rank_summary(
        scored_df, "model_rank", F.desc_nulls_last("overall_score"), "model_name"
    )


def compute_tuning_gain(
    model_metrics: DataFrame,
    baseline: str = "boosted_baseline",
    tuned: str = "boosted_tuned",
) -> DataFrame:
    """Return one row with both models' metrics and the tuned model's percentage improvement in MAE and R2."""
    pivoted_df = model_metrics.agg(
        *(
            F.max(F.when(F.col("model_name") == model, F.col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for metric in METRICS
            for prefix, model in (("baseline", baseline), ("tuned", tuned))
        )
    )
    return pivoted_df.withColumns(
        {
            "mae_gain_pct": percent(
                F.col("baseline_mae") - F.col("tuned_mae"), F.col("baseline_mae")
            ),
            "r2_gain_pct": percent_change(F.col("baseline_r2"), F.col("tuned_r2")),
        }
    )
