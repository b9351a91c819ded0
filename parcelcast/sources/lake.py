"""Data lake storage layers: collections of tables that support overwrite and append."""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelcast.sources import files

COMPACTION_THRESHOLD = 8
# Parquet stores min/max statistics per page, so small pages let lookups on a key-sorted table skip most data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}

_COMMIT_MARKER = "_SUCCESS"
_FULL, _ADDED, _MERGED = "full", "added", "since"
_LOAD_NAME_PATTERN = re.compile(rf"(\d+)-({_FULL}|{_ADDED}|{_MERGED}\d+)-\w+")


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key`, so rows are ordered across all output files."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


class StorageLayer(Protocol):
    """Table storage interface for load jobs, backed by a Parquet directory or an SQL database."""

    spark: SparkSession

    def check_reachable(self) -> None:
        """Raise an error if the layer is not accessible."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table with `schema`, defaulting to the schema it was created with."""

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return only the appended rows as stored."""

    def compact(self, table: str, key: str) -> None:
        """Optimize a table with many small appends to keep reads and lookups by `key` fast."""


class TableCommit(NamedTuple):
    """One committed write to a table."""

    number: int
    kind: str
    path: str

    @property
    def since(self) -> int:
        """The first commit number that this commit covers, or -1 for a full load."""
        if self.kind.startswith(_MERGED):
            return int(self.kind.removeprefix(_MERGED))
        return self.number if self.kind == _ADDED else -1


@dataclass(frozen=True)
class ParquetLayer:
    """A storage layer backed by a directory of Parquet tables.

    Each write goes to a numbered subdirectory and becomes visible only once Spark commits it. A table consists of
    its latest full load plus subsequent appends, where a compacted commit supersedes those it merged. A failed job
    therefore leaves the table unchanged and is safe to retry, and files are never deleted while being read. Only
    one writer per table is supported at a time.
    """

    spark: SparkSession
    folder: str

    def check_reachable(self) -> None:
        files.create_dir(self.spark, self.folder)

    def has(self, table: str) -> bool:
        return self._newest_number(table) is not None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        paths = [commit.path for commit in self.loads(table)]
        if not paths:
            raise FileNotFoundError(f"there is no table {table} in {self.folder}")
        return self.spark.read.schema(
            schema or self.spark.read.parquet(paths[0]).schema
        ).parquet(*paths)

    def replace(
        self, table: str, df: DataFrame, commit_number: int | None = None
    ) -> DataFrame:
        return self._write(table, df, _FULL, commit_number)

    def append(
        self, table: str, df: DataFrame, commit_number: int | None = None
    ) -> DataFrame:
        return self._write(table, df, _ADDED, commit_number)

    def compact(
        self,
        table: str,
        key: str,
        prune_rows: Callable[[DataFrame], DataFrame] | None = None,
        merge_from: int = COMPACTION_THRESHOLD,
    ) -> None:
        """Compact the latest commits into one, sorted by `key`, once at least `merge_from` are eligible.

        Compaction starts at the oldest commit that is no larger than all newer ones combined, so each row is
        rewritten a logarithmic number of times and a small append never causes a large rewrite. If given,
        `prune_rows` can drop rows before they are written.
        """
        commits = self.loads(table)
        if len(commits) < merge_from:
            return
        sizes = [files.size(self.spark, commit.path) for commit in commits]
        to_compact = next(
            (
                commits[i:]
                for i in range(len(commits))
                if sizes[i] <= sum(sizes[i + 1 :])
            ),
            [],
        )
        if len(to_compact) >= merge_from:
            df = self.spark.read.parquet(
                *(commit.path for commit in to_compact), mergeSchema=True
            )
            kind = (
                _FULL
                if to_compact[0].kind == _FULL
                else f"{_MERGED}{to_compact[0].since}"
            )
            self._write(
                table,
                cluster_by_key(prune_rows(df) if prune_rows else df, key),
                kind,
                to_compact[-1].number,
            )

    def loads(self, table: str) -> list[TableCommit]:
        """Return the table's active commits, oldest first."""
        return list(self._current_newest_first(table))[::-1]

    def has_reached(self, table: str, commit_number: int) -> bool:
        """Return whether this commit or a later one exists. Streams number commits by batch to detect replays."""
        latest_number = self._newest_number(table)
        return latest_number is not None and latest_number >= commit_number

    def superseded(self, table: str) -> list[str]:
        """Return the paths of overwritten or compacted commits, which a retention job may delete once unused."""
        all_commits = sorted(filter(self._is_committed, self._begun(table)))
        active_commits = self.loads(table)
        return [commit.path for commit in all_commits if commit not in active_commits]

    def _begun(self, table: str) -> list[TableCommit]:
        matches = filter(
            None,
            map(
                _LOAD_NAME_PATTERN.fullmatch,
                files.list_dir(self.spark, f"{self.folder}/{table}"),
            ),
        )
        return [
            TableCommit(int(match[1]), match[2], f"{self.folder}/{table}/{match[0]}")
            for match in matches
        ]

    def _is_committed(self, commit: TableCommit) -> bool:
        return files.exists(self.spark, f"{commit.path}/{_COMMIT_MARKER}")

    def _current_newest_first(self, table: str) -> Iterator[TableCommit]:
        covered_from = math.inf
        for commit in sorted(
            self._begun(table), key=lambda commit: (-commit.number, commit.since)
        ):
            if commit.number < covered_from and self._is_committed(commit):
                covered_from = commit.since
                yield commit

    def _newest_number(self, table: str) -> int | None:
        return next(
            (commit.number for commit in self._current_newest_first(table)), None
        )

    def _write(
        self, table: str, df: DataFrame, kind: str, commit_number: int | None
    ) -> DataFrame:
        if commit_number is None:
            commit_number = (self._newest_number(table) or 0) + 1
        path = f"{self.folder}/{table}/{commit_number:010d}-{kind}-{uuid4().hex}"
        writer = df.write.options(**SMALL_PAGE_OPTIONS, compression=files.PARQUET_CODEC)
        # Enable the _SUCCESS marker explicitly, since some clusters disable it.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Lake:
    """Lake layers: raw exports (source), cleaned history (bronze), its published copy (silver), derived tables (gold)."""

    source: StorageLayer
    bronze: StorageLayer
    silver: StorageLayer
    gold: StorageLayer

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Lake":
        return cls(
            *(
                ParquetLayer(spark, f"{root}/{name}")
                for name in ("source", "bronze", "silver", "gold")
            )
        )

    @property
    def spark(self) -> SparkSession:
        return self.gold.spark

    def layers(self) -> dict[str, StorageLayer]:
        return dict(vars(self))
