"""Business, SLA and forecast reports, based on the latest predictions in the forecast log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelcast.columns import (
    ABS_ERROR,
    DELAY,
    ERROR,
    FORECAST,
    ORDER_ID,
    PREDICTED_DELAY,
)
from parcelcast.operators.distributions import box_plot_statistics, compute_histograms
from parcelcast.operators.reshape import measures_from_columns
from parcelcast.queries import inputs
from parcelcast.queries.layers import holdout_scan
from parcelcast.reports import errors, forecasts, kpis, risk, runs, sla, volumes
from parcelcast.reports.formatting import labelled_lines
from parcelcast.scratch import materialize
from parcelcast.session import map_concurrently
from parcelcast.sources.exports import read_export
from parcelcast.warehouse.master import order_delays


def _materialize_sla_statuses(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(
        sla.with_sla_status(inputs.load_master_with_forecasts(spark, data_dir)).select(
            *columns
        )
    )


def _load_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.compute_model_accuracy(
        inputs.master(spark, data_dir), read_export(spark, data_dir, "forecast_log")
    )


def _load_recent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    recent_order_ids = (
        read_export(spark, data_dir, "recent_orders").select(ORDER_ID).distinct()
    )
    latest_forecasts = forecasts.get_latest_forecasts(
        read_export(spark, data_dir, "forecast_log")
    )
    return recent_order_ids.join(latest_forecasts, ORDER_ID).withColumnRenamed(
        PREDICTED_DELAY, FORECAST
    )


def business_kpi_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the KPI reports and return a one-row summary of lateness, delays, review impact and forecast accuracy."""
    master = inputs.load_master_with_forecasts(
        spark, data_dir, "customers", "order_items", "order_payments", "order_reviews"
    )
    materialized_df = materialize(
        master.select(
            DELAY,
            PREDICTED_DELAY,
            "review_score",
            "customer_state",
            "payment_type",
            "price",
        )
    )
    return kpis.write_kpi_reports(
        materialized_df, inputs.create_run_output(spark, work_dir)
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten headline KPIs as formatted lines."""
    summary = kpis.kpi_summary(
        inputs.load_master_with_forecasts(spark, data_dir, "order_reviews")
    )
    return labelled_lines(summary, kpis.SUMMARY_LINES)


def kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customer states with the highest late delivery rate."""
    return kpis.worst_states(inputs.master(spark, data_dir, "customers"))


def kpis_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate and mean delay by the type of each order's first payment."""
    return kpis.lateness_by_payment(inputs.master(spark, data_dir, "order_payments"))


def kpis_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate and mean delay by the price band of each order's first line item."""
    return kpis.lateness_by_price(inputs.master(spark, data_dir, "order_items"))


def category_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual and predicted delay per product category, ranked worst first."""
    return kpis.delay_by_category(
        inputs.load_master_with_forecasts(spark, data_dir, "order_items", "products")
    )


def approx_route_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery time percentiles for each state-to-state route."""
    return volumes.route_delivery_times(
        inputs.master(spark, data_dir, "customers", "order_items", "sellers")
    )


def sla_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted SLA status of each order in the master table."""
    return sla.with_sla_status(
        inputs.load_master_with_forecasts(spark, data_dir)
    ).select(ORDER_ID, *sla.STATUS_COLUMNS)


def sla_compliance_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SLA report and return a one-row summary of violation frequency and duration."""
    statuses = _materialize_sla_statuses(spark, data_dir, *sla.STATUS_COLUMNS)
    return sla.write_sla_report(statuses, inputs.create_run_output(spark, work_dir))


def sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA report as formatted lines."""
    return sla.compliance_and_lines(
        _materialize_sla_statuses(spark, data_dir, *sla.STATUS_COLUMNS)
    )[1]


def sla_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how well the forecasts predict SLA violations."""
    return sla.forecast_summary(
        _materialize_sla_statuses(spark, data_dir, *sla.STATUS_COLUMNS)
    )


def sla_violation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin SLA violations by duration, with and without the outliers excluded from the master table."""
    return sla.violation_ranges(
        order_delays(inputs.load_cleaned_table(spark, data_dir, "orders"))
    )


def scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast and its error for each scored order in the master table."""
    return inputs.load_scored_orders(spark, data_dir).select(
        ORDER_ID, DELAY, PREDICTED_DELAY, ERROR, ABS_ERROR
    )


def forecast_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy metrics for each deployed model, ranked by overall score."""
    return forecasts.rank_models(_load_model_accuracy(spark, data_dir))


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned boosted model's improvement over the untuned baseline."""
    return forecasts.compute_tuning_gain(_load_model_accuracy(spark, data_dir))


def forecast_backtest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of logged forecasts on recent and historical orders."""
    forecast_log = read_export(spark, data_dir, "forecast_log")

    def materialize_scores(orders: DataFrame) -> DataFrame:
        scored_df = forecasts.filter_scored_orders(
            forecasts.with_logged_forecasts(orders, forecast_log)
        )
        return materialize(scored_df.select(DELAY, PREDICTED_DELAY, ABS_ERROR))

    datasets = [inputs.master(spark, data_dir), holdout_scan(spark, data_dir)]
    return errors.accuracy_drift(*map_concurrently(spark, materialize_scores, datasets))


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts by error band, measured in days."""
    return errors.error_band_counts(inputs.load_scored_orders(spark, data_dir)).drop(
        "label"
    )


def error_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts by error grade: excellent, good, acceptable or poor."""
    counts = errors.error_band_counts(
        inputs.load_scored_orders(spark, data_dir), errors.ERROR_GRADES
    )
    return counts.withColumnRenamed("label", "grade")


def error_by_delay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forecast errors by actual delay range to show where they are largest."""
    return errors.errors_by_actual_delay(inputs.load_scored_orders(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distributions of the forecasts and their signed and absolute errors."""
    return errors.error_distribution(
        materialize(
            inputs.load_scored_orders(spark, data_dir).select(
                PREDICTED_DELAY, ERROR, ABS_ERROR
            )
        )
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the largest forecast errors."""
    return errors.largest_errors(inputs.load_scored_orders(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of actual and predicted delays for scatter and timeline charts."""
    return errors.chart_series(inputs.load_scored_orders(spark, data_dir))


def report_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the delay, forecast errors and SLA deviation."""
    bins = dict.fromkeys([DELAY, ERROR, ABS_ERROR], errors.HISTOGRAM_BINS) | {
        sla.DEVIATION: sla.DEVIATION_BINS
    }
    return compute_histograms(
        _materialize_sla_statuses(spark, data_dir, *bins),
        measures_from_columns(bins),
        list(bins.values()),
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for promised, predicted and actual delivery days, and for the absolute error."""
    columns = [sla.PROMISED_DAYS, sla.PREDICTED_DAYS, sla.REAL_DAYS, ABS_ERROR]
    return box_plot_statistics(
        _materialize_sla_statuses(spark, data_dir, *columns),
        measures_from_columns(columns),
    )


def recent_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay category and risk level of each recent order that has a forecast."""
    return risk.with_risk_labels(_load_recent_forecasts(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, min and max of forecasts for recent orders, including undelivered ones."""
    return risk.forecast_overview(
        materialize(_load_recent_forecasts(spark, data_dir).select(FORECAST))
    )


def high_risk_orders(
    spark: SparkSession, data_dir: str, threshold: float = risk.HIGH_RISK_DAYS
) -> DataFrame:
    """Return recent orders whose latest predicted delay is at least `threshold` days, ranked worst first."""
    return risk.rank_high_risk(_load_recent_forecasts(spark, data_dir), threshold)


def run_metrics_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each model's train and test metrics from all readable metrics files, and write a report of skipped input."""
    return runs.load_runs(
        read_export(spark, data_dir, "metric_files"),
        inputs.create_run_output(spark, work_dir),
    )


def metric_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write and return an audit of each training run file: load status, skip reason and ignored entries."""
    audit = materialize(runs.audit_files(read_export(spark, data_dir, "metric_files")))
    runs.write_audit(audit, inputs.create_run_output(spark, work_dir))
    return audit


def run_metrics_table(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return test metrics by run time and model, optionally filtered by model and date range."""
    history = runs.parse_runs(read_export(spark, data_dir, "metric_files"))
    return runs.metrics_by_run(runs.choose_runs(history, models, first_day, last_day))


def latest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest training run with its test metrics."""
    return runs.newest_runs(
        runs.parse_runs(read_export(spark, data_dir, "metric_files"))
    )
