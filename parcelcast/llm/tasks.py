"""Running Arrow functions on the executors, in slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import parcelcast
from parcelcast.llm.arrays import iter_batch_slices
from parcelcast.scratch import new_scratch_path
from parcelcast.sources import files

TEXT_BATCH_BYTES = 1 << 19

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor of the application, including those that join later."""
    context = spark.sparkContext
    package = Path(parcelcast.__file__).parent
    with _shipping_lock:
        if context.applicationId in _shipped_app_ids or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(
            content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        path = f"{new_scratch_path(spark, 'library')}.zip"
        context.addPyFile(files.write_bytes(spark, path, content.getvalue()))
        _shipped_app_ids.add(context.applicationId)


def iter_text_batches(
    texts: pa.Array, budget: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive whole texts of about `budget` bytes together, so that working arrays stay small."""
    return (
        texts[part]
        for part in iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, budget)
    )


def apply_text_udf(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    texts: Column,
    returns: str,
    budget: int = TEXT_BATCH_BYTES,
) -> Column:
    """The column that `work` computes from slices of `texts`. No other column leaves the JVM."""
    ship_library(spark)

    def in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [work(part) for part in iter_text_batches(batch, budget)]
        )

    in_slices.__name__ = work.__name__
    # The result is deterministic, but only this mark keeps the optimizer from computing it again for each use.
    return F.arrow_udf(in_slices, returns).asNondeterministic()(texts)
