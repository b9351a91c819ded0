"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from parcelcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set via config or `setCheckpointDir`. Only local mode falls back to the temp directory."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if (sc.applicationId, checkpoint_dir) not in _scratch_roots:
            root = files.create_temp_dir(
                spark, checkpoint_dir, f"parcelcast-{uuid4().hex}"
            )
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(root)
            _scratch_roots[sc.applicationId, checkpoint_dir] = root
        return _scratch_roots[sc.applicationId, checkpoint_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def _register_materialized(df: DataFrame, path: str) -> DataFrame:
    with _lock:
        _materialized_paths[df] = path
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    The result is stored as Parquet, so later reads benefit from column pruning and the optimizer
    has accurate size statistics when choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression=files.PARQUET_CODEC)
    return _register_materialized(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so later joins and aggregations on that key avoid a shuffle.

    Bucketing requires a catalog entry, which is dropped once the table is resolved. The files remain until `release`.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    table_name = f"parcelcast_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    try:
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=files.PARQUET_CODEC
        )
        return _register_materialized(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    _get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return _register_materialized(
        checkpointed_df,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`, `materialize_bucketed` or `checkpoint`.

    Call this only after their last read. Other DataFrames are ignored, so only directories created by this
    module are ever removed.
    """
    for df in dfs:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            files.remove_owned_dir(df.sparkSession, path)
