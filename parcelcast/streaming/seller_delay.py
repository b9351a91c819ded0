"""Current rolling delay metrics per seller, ordered by purchase time rather than ingestion time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.columns import DELAY, ORDER_ID, PURCHASED_AT
from parcelcast.features.rolling import SELLER_ROLLING
from parcelcast.functions.numeric import zero_if_null
from parcelcast.operators.reshape import first_row_per_key
from parcelcast.operators.sequences import last_n_per_key
from parcelcast.streaming.keyed_table import KeyedTable
from parcelcast.streaming.lookups import lookup_by_keys, materialize_for_lookup
from parcelcast.streaming.runtime import deduplicate_stream
from parcelcast.warehouse.cleaning import clean_orders
from parcelcast.warehouse.master import is_delay_in_range, with_delay

STDDEV_WINDOW_ORDERS = 30

# An order that leaves a seller's largest rolling window can never re-enter it, so older orders can be discarded.
_MAX_RETAINED_ORDERS = max(SELLER_ROLLING.lengths)
_SCHEMA = (
    "seller_id string, order_count long, "
    f"newest array<struct<{PURCHASED_AT}: timestamp_ntz, {ORDER_ID}: string, {DELAY}: long>>"
)


def _aggregate_by_seller(sales: DataFrame) -> DataFrame:
    latest_sales = last_n_per_key(
        sales, "seller_id", [PURCHASED_AT, ORDER_ID], _MAX_RETAINED_ORDERS
    )
    latest_by_seller = latest_sales.groupBy("seller_id").agg(
        F.collect_list(F.struct(PURCHASED_AT, ORDER_ID, DELAY)).alias("newest")
    )
    return (
        sales.groupBy("seller_id")
        .agg(F.count("*").alias("order_count"))
        .join(latest_by_seller, "seller_id")
    )


def _merge_seller_aggregates(sellers: DataFrame) -> DataFrame:
    newest_first = F.sort_array(F.flatten(F.collect_list("newest")), asc=False)
    return sellers.groupBy("seller_id").agg(
        F.sum("order_count").alias("order_count"),
        F.slice(newest_first, 1, _MAX_RETAINED_ORDERS).alias("newest"),
    )


class SellerDelay:
    """Maintains one row per seller with its order count and most recent orders."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = KeyedTable(spark, table_dir, ("seller_id",), _SCHEMA)

    def start(
        self, orders: DataFrame, items: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest master orders that have a purchase time from a raw stream. `items` is snapshotted at startup."""
        first_items = first_row_per_key(items, ORDER_ID, "order_item_id")
        sellers = materialize_for_lookup(
            first_items.select(ORDER_ID, "seller_id").dropna(), ORDER_ID
        )
        delays = with_delay(clean_orders(orders)).select(ORDER_ID, PURCHASED_AT, DELAY)
        valid_delays = deduplicate_stream(
            delays.filter(is_delay_in_range()).dropna(subset=[PURCHASED_AT])
        )

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            return _aggregate_by_seller(
                batch_df.join(lookup_by_keys(sellers, batch_df, ORDER_ID), ORDER_ID)
            )

        return self.table.maintain(
            valid_delays, aggregate_batch, _merge_seller_aggregates, trigger_interval
        )

    def read(self) -> DataFrame:
        def delay_in_window(size: int) -> Column:
            return F.when(F.col("age") < size, F.col("sale")[DELAY])

        sales = self.table.read().select(
            "seller_id", "order_count", F.posexplode("newest").alias("age", "sale")
        )
        return sales.groupBy("seller_id", "order_count").agg(
            F.min_by(F.col("sale")[ORDER_ID], "age").alias("last_order_id"),
            *(
                F.avg(delay_in_window(size)).alias(f"avg_delay_last_{size}")
                for size in SELLER_ROLLING.lengths
            ),
            F.max(delay_in_window(STDDEV_WINDOW_ORDERS)).alias(
                f"max_delay_last_{STDDEV_WINDOW_ORDERS}"
            ),
            zero_if_null(F.stddev_samp(delay_in_window(STDDEV_WINDOW_ORDERS))).alias(
                f"std_delay_last_{STDDEV_WINDOW_ORDERS}"
            ),
        )
