"""Shared streaming utilities: file sources, deduplication, and starting queries with durable state."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelcast.sources.exports import CSV_OPTIONS, conform_to_schema, parse_csv_columns
from parcelcast.streaming.lookups import LOOKUP_SETTINGS

FILES_PER_BATCH = 1000

# Orders are accepted however late they arrive, so there is no watermark and state must be kept on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables adaptive query execution for stateful queries. Each micro-batch needs it to split skewed join keys,
# and to coalesce a small batch into few output files even when it is cached.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **LOOKUP_SETTINGS,
}
_query_start_lock = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(input_dir), schema)


def read_csv_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read CSV exports as a stream, like `read_parquet_stream`. Headers must list the schema's columns in order."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    reader = spark.readStream.schema(string_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    raw_df = reader.csv(
        input_dir, **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return parse_csv_columns(raw_df, schema, input_dir)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task; an aggregation combines them before the shuffle.
    """
    grouped = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def measured(rows: DataFrame) -> Iterator[int]:
    """Cache a DataFrame for the duration of a `with` block and yield its row count.

    This gives Spark accurate size statistics, so it can broadcast a small DataFrame in a join
    instead of shuffling the large table on every batch.
    """
    rows.persist()
    try:
        yield rows.count()
    finally:
        rows.unpersist()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each non-empty micro-batch. A restart may replay the last batch.

    With a `trigger_interval`, such as '5 minutes', the query keeps running. Otherwise it stops once it has caught up.
    `checkpoint_dir` must be on shared storage. State store settings already set on the session take precedence.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a batch that was already written must be fully computed, or the streaming state would not advance.
        with _override_settings(batch_df.sparkSession, _BATCH_SETTINGS), measured(
            batch_df
        ) as row_count:
            if row_count:
                write_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    state_settings = {
        name: spark.conf.get(name, default)
        for name, default in _STATE_STORE_SETTINGS.items()
    }
    # A query copies the session's settings at startup, so the overrides can be reverted after this call.
    with _query_start_lock, _override_settings(spark, state_settings):
        return writer.start()
