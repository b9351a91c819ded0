"""Maintain each order's current delay category and risk level from the forecast stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.columns import FORECAST, ORDER_ID
from parcelcast.reports.risk import with_risk_labels
from parcelcast.streaming.keyed_table import KeyedTable

_SCHEMA = (
    f"{ORDER_ID} string, model_name string, scored_at timestamp_ntz, {FORECAST} double, "
    "delay_category string, risk_level string"
)


def _latest_forecast_per_order(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per order, breaking ties by highest forecast, then by model name ascending."""
    window = Window.partitionBy(ORDER_ID).orderBy(
        F.desc("scored_at"), F.desc(FORECAST), "model_name"
    )
    return (
        forecasts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


class CurrentRisk:
    """Risk table with one row per order. A late-arriving forecast never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, (ORDER_ID,), _SCHEMA)

    def start(
        self, forecasts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts forecasts from the raw forecast log stream."""
        valid_forecasts = forecasts.dropna(subset="forecast_days").withColumnRenamed(
            "forecast_days", FORECAST
        )
        return self.table.maintain(
            valid_forecasts,
            with_risk_labels,
            _latest_forecast_per_order,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()
