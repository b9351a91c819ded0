"""Feature vector assembly and training data preparation for MLlib."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import ORDER_ID
from parcelcast.functions.numeric import finite, zero_if_null, round_half_even
from parcelcast.operators.reshape import Measures
from parcelcast.scratch import checkpoint

VECTOR = "features"
LABEL = "label"
PREDICTION = "prediction"

# Round inputs so that the floating-point summation order of a mean cannot change a tree split.
_INPUT_DECIMALS = 9
# Each task sends split statistics for every tree node, so partitions should be large while still fitting in the cache.
_USUAL_ROWS_PER_TASK = 5000
_MOST_ROWS_PER_TASK = 500_000
# Split statistics are a fixed cost per task, so beyond this many tasks, grow partitions before adding more.
_SOFT_MAX_TASKS = 12
# Vectors used for a single fit are recomputed rather than spilled to disk if memory runs out.
_MEMORY_ONLY_DESERIALIZED = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)


def assemble_feature_vector(inputs: Measures, *indicators: Column) -> Column:
    """Assemble inputs into a vector, replacing null, NaN and infinity with 0. Indicator arrays are appended as is."""
    # Use a single array transform; separate expressions for hundreds of inputs would exceed the JVM method size limit.
    values = F.array(*inputs.values()).cast("array<double>")
    cleaned = F.transform(
        values,
        lambda value: zero_if_null(finite(round_half_even(value, _INPUT_DECIMALS))),
    )
    return array_to_vector(F.concat(cleaned, *indicators) if indicators else cleaned)


def _compress_vectors(vectors: DataFrame, num_features: int) -> DataFrame:
    """Convert each vector to sparse format if smaller, since estimators recheck every stored value on each pass."""
    sized = VectorSizeHint(
        inputCol=VECTOR, size=num_features, handleInvalid="optimistic"
    ).transform(vectors)
    assembled = VectorAssembler(inputCols=[VECTOR], outputCol="compressed").transform(
        sized
    )
    return assembled.select(
        *vectors.drop(VECTOR).columns, F.col("compressed").alias(VECTOR, metadata={})
    )


def build_training_vectors(
    df: DataFrame,
    vector: Column,
    label: Column,
    *keep_cols: str,
    most_rows_per_task: int = _MOST_ROWS_PER_TASK,
) -> DataFrame:
    """Build training data that is deterministically partitioned and sorted by order id.

    MLlib samples rows by their position in a partition, so a seeded fit is only reproducible with a fixed layout.
    """
    row_count = df.count()
    target_partitions = min(
        math.ceil(row_count / _USUAL_ROWS_PER_TASK), _SOFT_MAX_TASKS
    )
    num_partitions = max(
        target_partitions, math.ceil(row_count / most_rows_per_task), 1
    )
    partitioned_df = df.repartition(num_partitions, ORDER_ID).sortWithinPartitions(
        ORDER_ID
    )
    vectors = partitioned_df.select(
        *keep_cols, label.alias(LABEL), vector.alias(VECTOR)
    )
    num_features = len(df.select(vector).first()[0]) if row_count else 0
    return _compress_vectors(vectors, num_features) if num_features else vectors


def checkpoint_training_vectors(
    df: DataFrame,
    vector: Column,
    label: Column,
    *keep_cols: str,
    most_rows_per_task: int = _MOST_ROWS_PER_TASK,
) -> DataFrame:
    """Checkpoint the result of `build_training_vectors` for reuse across fits."""
    return checkpoint(
        build_training_vectors(
            df, vector, label, *keep_cols, most_rows_per_task=most_rows_per_task
        )
    )


@contextmanager
def cached_for_one_fit(vectors: DataFrame) -> Iterator[DataFrame]:
    """Cache the vectors in memory for the duration of one fit.

    Tree estimators scan their input three times: to count rows, find split candidates and bin values.
    """
    try:
        yield vectors.persist(_MEMORY_ONLY_DESERIALIZED)
    finally:
        vectors.unpersist()


def max_parallel_fits_by_cores(vectors: DataFrame, max_fits: int) -> int:
    """Return how many fits can run concurrently without waiting for cores. For large datasets this is 1."""
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(vectors.rdd.getNumPartitions(), 1)
    return min(max(num_cores // num_partitions, 1), max_fits)


def max_parallel_fits_by_memory(vectors: DataFrame, max_fits: int) -> int:
    """Return how many fits can cache this data concurrently. A single fit leaves cores idle between its short jobs."""
    max_cached_rows = (
        vectors.sparkSession.sparkContext.defaultParallelism * _MOST_ROWS_PER_TASK
    )
    return min(max(max_cached_rows // max(vectors.count(), 1), 1), max_fits)
