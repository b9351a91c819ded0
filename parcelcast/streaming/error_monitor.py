"""Monthly error metrics for each deployed model, computed from the forecast and order streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.columns import DELAY, DELIVERED_AT, ORDER_ID
from parcelcast.functions.times import month_start
from parcelcast.sources.lake import ParquetLayer
from parcelcast.streaming.keyed_table import KeyedTable
from parcelcast.streaming.lookups import lookup_by_keys
from parcelcast.streaming.runtime import deduplicate_stream, start
from parcelcast.warehouse.cleaning import clean_orders
from parcelcast.warehouse.master import is_delay_in_range, with_delay

_KEYS = ("model_name", "delivery_month")
_SUM_COLUMNS = ("forecast_count", "error_sum", "absolute_sum", "square_sum")
_SCHEMA = (
    "model_name string, delivery_month date, "
    "forecast_count long, error_sum double, absolute_sum double, square_sum double"
)
_ARRIVALS_TABLE = "arrivals"


def _aggregate_errors(matches: DataFrame) -> DataFrame:
    error = F.col(DELAY) - F.col("forecast_days")
    agg_exprs = (F.count("*"), F.sum(error), F.sum(F.abs(error)), F.sum(error * error))
    return matches.groupBy(*_KEYS).agg(
        *(expr.alias(name) for name, expr in zip(_SUM_COLUMNS, agg_exprs))
    )


def _merge_monthly_totals(months: DataFrame) -> DataFrame:
    return months.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _get_new_matches(batch_id: int, events: DataFrame) -> DataFrame:
    """Join forecasts to outcomes and return the pairs whose later record arrived in the given batch."""
    forecasts = events.select(
        ORDER_ID, "model_name", "forecast_days", F.col("batch").alias("forecast_batch")
    )
    outcomes = events.select(
        ORDER_ID, "delivery_month", DELAY, F.col("batch").alias("outcome_batch")
    )
    matches = forecasts.dropna(subset="forecast_days").join(
        outcomes.dropna(subset=DELAY), ORDER_ID
    )
    return matches.filter(F.greatest("forecast_batch", "outcome_batch") == batch_id)


class ErrorMonitor:
    """Tracks error metrics per model and delivery month, over all distinct forecasts matched to a master order.

    Forecasts and outcomes are buffered in a table indefinitely, so either can arrive late. A stream-stream join
    would be prone to skew, because it keeps all forecasts for an order in a single task.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = KeyedTable(spark, table_dir, _KEYS, _SCHEMA)

    def start(
        self,
        forecasts: DataFrame,
        orders: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the metrics from the raw forecast log and order streams."""
        in_range_orders = with_delay(clean_orders(orders)).filter(is_delay_in_range())
        outcomes = in_range_orders.select(
            ORDER_ID, month_start(F.col(DELIVERED_AT)).alias("delivery_month"), DELAY
        )
        events = forecasts.dropna(subset="forecast_days").unionByName(
            outcomes, allowMissingColumns=True
        )
        return start(
            deduplicate_stream(events).drop("scored_at"),
            self._take_in,
            self.table.checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        count = F.col("forecast_count")
        return self.table.read().select(
            *_KEYS,
            count,
            (F.col("error_sum") / count).alias("mean_error"),
            (F.col("absolute_sum") / count).alias("mae"),
            F.sqrt(F.col("square_sum") / count).alias("rmse"),
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        layer = ParquetLayer(batch_df.sparkSession, self.table.folder)
        if not layer.has_reached(_ARRIVALS_TABLE, batch_id):
            layer.append(
                _ARRIVALS_TABLE, new_events.sortWithinPartitions(ORDER_ID), batch_id
            )
            layer.compact(_ARRIVALS_TABLE, ORDER_ID)
        related_events = lookup_by_keys(
            layer.read(_ARRIVALS_TABLE, new_events.schema), batch_df, ORDER_ID
        )
        self.table.upsert(
            _aggregate_errors(_get_new_matches(batch_id, related_events)),
            batch_id,
            _merge_monthly_totals,
        )
