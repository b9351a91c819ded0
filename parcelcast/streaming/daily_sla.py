"""Maintain daily SLA counts per customer state, updating them for late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.columns import APPROVED_AT, DELIVERED_AT, ESTIMATED_DELIVERY, ORDER_ID
from parcelcast.features.geography import UNKNOWN_STATE
from parcelcast.functions.numeric import percent
from parcelcast.functions.times import days_between
from parcelcast.operators.joins import lookup
from parcelcast.operators.reshape import deduplicate_by_key
from parcelcast.streaming.keyed_table import KeyedTable
from parcelcast.streaming.lookups import lookup_by_keys, materialize_for_lookup
from parcelcast.streaming.runtime import deduplicate_stream
from parcelcast.warehouse.cleaning import clean_orders

_KEYS = ("delivery_date", "customer_state")
_SCHEMA = "delivery_date date, customer_state string, completed_count long, violated_count long, max_violation_days double"


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy(*_KEYS).agg(
        F.sum("completed_count").alias("completed_count"),
        F.sum("violated_count").alias("violated_count"),
        F.max("max_violation_days").alias("max_violation_days"),
    )


class DailySla:
    """SLA aggregates with one row per delivery date and customer state."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _KEYS, _SCHEMA)

    def start(
        self,
        orders: DataFrame,
        customers: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Clean, deduplicate and aggregate a raw order stream, using a snapshot of `customers` taken at startup."""
        customer_states = materialize_for_lookup(
            deduplicate_by_key(customers, "customer_id").select(
                "customer_id", "customer_state"
            ),
            "customer_id",
        )
        completed_orders = (
            clean_orders(orders)
            .dropna(subset=[APPROVED_AT, DELIVERED_AT, ESTIMATED_DELIVERY])
            .select(
                ORDER_ID,
                "customer_id",
                F.col(DELIVERED_AT).cast("date").alias("delivery_date"),
                F.greatest(
                    days_between(ESTIMATED_DELIVERY, DELIVERED_AT), F.lit(0.0)
                ).alias("overrun"),
            )
        )

        def compute_daily_totals(batch_df: DataFrame) -> DataFrame:
            batch_customers = lookup_by_keys(customer_states, batch_df, "customer_id")
            enriched_df = lookup(batch_df, batch_customers, "customer_id").fillna(
                {"customer_state": UNKNOWN_STATE}
            )
            return enriched_df.groupBy(*_KEYS).agg(
                F.count("*").alias("completed_count"),
                F.count_if(F.col("overrun") > 0).alias("violated_count"),
                F.max("overrun").alias("max_violation_days"),
            )

        return self.table.maintain(
            deduplicate_stream(completed_orders),
            compute_daily_totals,
            _merge_daily_totals,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        violation_rate = percent(
            F.col("violated_count"), F.col("completed_count")
        ).alias("violation_rate")
        return self.table.read().select(
            *_KEYS,
            "completed_count",
            "violated_count",
            violation_rate,
            "max_violation_days"
        )
