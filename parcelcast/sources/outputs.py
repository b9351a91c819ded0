"""Write a run's user-facing output files: reports, metrics and predictions."""

import csv
import io
import json
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelcast.session import map_concurrently
from parcelcast.sources import files
from parcelcast.sources.exports import write_csv

SINGLE_FILE_ROWS = 100_000

_reservation_lock = threading.Lock()


@dataclass(frozen=True)
class RunOutput:
    """Writer for a run's output files, which suffixes each file name with the run's UTC start time."""

    spark: SparkSession
    folder: str
    started: datetime = field(default_factory=lambda: datetime.now(UTC))

    @cached_property
    def _stamp(self) -> str:
        """Reserve a unique timestamp with a hidden marker file, using the first free second from the start time."""
        timestamp = self.started
        while not files.create_file_if_absent(
            self.spark, f"{self.folder}/.run_{timestamp:%Y%m%d_%H%M%S}"
        ):
            timestamp += timedelta(seconds=1)
        return f"{timestamp:%Y%m%d_%H%M%S}"

    def path(self, name: str, extension: str) -> str:
        with _reservation_lock:
            return f"{self.folder}/{name}_{self._stamp}.{extension}"

    def write_report(self, name: str, report: DataFrame) -> str:
        """Write a report as one CSV file, preserving row order, or as a directory if it exceeds `SINGLE_FILE_ROWS`."""
        rows = report.limit(SINGLE_FILE_ROWS + 1).collect()
        if len(rows) > SINGLE_FILE_ROWS:
            return self.write_rows(name, report)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([report.columns, *rows])
        return self._write_text(self.path(name, "csv"), buffer.getvalue())

    def write_reports(self, reports: Mapping[str, DataFrame]) -> list[str]:
        return map_concurrently(
            self.spark, lambda name: self.write_report(name, reports[name]), reports
        )

    def write_rows(self, name: str, df: DataFrame) -> str:
        """Write `df` as a directory of CSV files. Use this for outputs that scale with order volume."""
        path = self.path(name, "csv")
        write_csv(df, path)
        return path

    def write_json(self, name: str, content: Mapping) -> str:
        return self._write_text(self.path(name, "json"), json.dumps(content, indent=2))

    def _write_text(self, path: str, text: str) -> str:
        files.write_text(self.spark, path, text)
        return path
