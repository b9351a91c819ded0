"""Helpers for building small DataFrames and comparing results."""

import csv
import os
import sys
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from parcelcast.operators.reshape import create_small_dataframe
from parcelcast.session import build_session


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a small local session with task retries and a DST time zone, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    spark = build_session("local[*, 2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def collect_by_key(df: DataFrame, key: str = "order_id") -> dict[object, Row]:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def values(df: DataFrame, column: str, order: str = "order_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_duckdb_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that two DataFrames are equal within floating-point tolerance, ignoring row and column order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    numeric_columns = list(actual.select_dtypes("number").columns)
    columns = [
        name for name in actual.columns if name not in numeric_columns
    ] + numeric_columns

    def normalize(df: pd.DataFrame) -> pd.DataFrame:
        df = (
            df[columns]
            .astype(dict.fromkeys(numeric_columns, float))
            .reset_index(drop=True)
        )
        df = df.map(
            lambda value: tuple(value) if isinstance(value, np.ndarray) else value
        )
        return df.loc[
            df.round(dict.fromkeys(numeric_columns, 5)).sort_values(columns).index
        ].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        normalize(actual), normalize(expected), check_dtype=False, rtol=1e-7, atol=1e-8
    )


def find_single_file(directory: Path | str, pattern: str) -> Path:
    (path,) = Path(directory).glob(pattern)
    return path


def read_report(report_dir: Path | str, name: str) -> list[dict[str, str]]:
    """Read the rows of the named timestamped CSV report. Exactly one file must match."""
    with find_single_file(report_dir, f"{name}_2*.csv").open(
        encoding="utf-8"
    ) as csv_file:
        return list(csv.DictReader(csv_file))
