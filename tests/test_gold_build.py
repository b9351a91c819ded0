"""End-to-end tests for the gold stage, its model and the CLI commands that consume its outputs."""

from dataclasses import replace
from pathlib import Path

import pytest

from parcelcast import cli
from parcelcast.ml.selection import SelectionConfig
from parcelcast.sources.exports import read_export, write_csv
from parcelcast.sources.schemas import TABLES


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("gold")


@pytest.fixture(scope="module")
def csv_exports(spark, odd_dir, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("exports")
    for name in ("recent_orders", *(spec.export for spec in TABLES.values())):
        write_csv(read_export(spark, odd_dir, name), f"{export_dir}/{name}.csv")
    return str(export_dir)


def test_cli_lists_and_runs_builtin_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "kpis_by_price: Late share" in capsys.readouterr().out
    cli.main(["job", "kpis_by_price", f"--data={odd_dir}", f"--save={tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5
