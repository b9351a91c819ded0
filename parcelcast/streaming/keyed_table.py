"""A table with one current row per key and exactly-once streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from parcelcast.operators.reshape import create_small_dataframe
from parcelcast.sources.lake import COMPACTION_THRESHOLD, ParquetLayer
from parcelcast.streaming.lookups import lookup_by_keys
from parcelcast.streaming.runtime import Transform, measured, start

_TABLE_NAME = "rows"
_BATCH_ID_COL = "written_in_batch"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch appends only changed rows, and reads return the latest row per key.

    Loads are sorted by key, so a batch scans only the Parquet pages for its keys. Recent loads are compacted as they
    accumulate. The stream's checkpoint is stored in the table directory, since the two are only valid together.
    """

    spark: SparkSession
    folder: str
    keys: tuple[str, ...]
    schema: str
    merge_from: int = COMPACTION_THRESHOLD

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def read(self) -> DataFrame:
        return self._newest(self._versions()).drop(_BATCH_ID_COL)

    def maintain(
        self,
        stream_df: DataFrame,
        aggregate: Transform,
        merge: Transform,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch of a stream into the table.

        `aggregate` converts a batch to rows with the table's schema. `merge` receives those rows together with
        the existing rows for the same keys, and reduces them to one row per key.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(aggregate(batch_df), batch_id, merge)

        return start(stream_df, write_batch, self.checkpoint, trigger_interval)

    def upsert(self, updates_df: DataFrame, batch_id: int, merge: Transform) -> None:
        """Merge a batch into the table. Idempotent: a batch that has already been written is skipped."""
        if self._layer.has_reached(_TABLE_NAME, batch_id):
            return
        with measured(updates_df):
            existing_df = self._newest(
                lookup_by_keys(self._versions(), updates_df, *self.keys)
            ).drop(_BATCH_ID_COL)
            merged_df = merge(updates_df.unionByName(existing_df)).withColumn(
                _BATCH_ID_COL, F.lit(batch_id).cast("long")
            )
            self._layer.append(
                _TABLE_NAME, merged_df.sortWithinPartitions(self.keys[0]), batch_id
            )
        self._layer.compact(_TABLE_NAME, self.keys[0], self._newest, self.merge_from)

    @property
    def _layer(self) -> ParquetLayer:
        return ParquetLayer(self.spark, self.folder)

    def _versions(self) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, {_BATCH_ID_COL} long")
        return (
            self._layer.read(_TABLE_NAME, schema)
            if self._layer.has(_TABLE_NAME)
            else create_small_dataframe(self.spark, [], schema)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in versions.columns if name not in self.keys]
        return versions.groupBy(*self.keys).agg(
            *(F.max_by(name, _BATCH_ID_COL).alias(name) for name in value_columns)
        )
