"""Test edge cases in reading metrics files. The contents are synthetic, and some are intentionally malformed."""

from datetime import UTC, datetime

import pytest
from parcelcast.sources import outputs
from parcelcast.sources.outputs import RunOutput
from tests.support import table

NAME = "model_metrics_20230601_120000.json"
METRICS_FILE_CASES = {
    "nested repeat": '{"m":{"best_params":{"a":1,"a":2},"test":{"mae":1,"mae":2.5}},"n":{"train":{"r2":-1e-2}}}',
    "top repeat": '{"m":{"test":{"mae":1}},"m":"gone","é":null,"k":[],"k":{"test":{"mae":"7","r2":true}}}',
    "spelled": '{"m":"{\\"test\\":{\\"mae\\":1}}","timestamp":"noon"}',
    "no members": " {} ",
    "sentinel": '{"m":{"test":{"mae":1}}},{}] junk',
    "named sentinel": '{"m":{"test":{"mae":1}}},"end"] junk',
    "trailing": '{"m":{}} {}',
    "cut off": '{"m":{"test":{"mae":1}',
    "single quotes": "{'m':{}}",
    "empty": "",
    "list": '[{"m":{}}]',
    "text": '"{}"',
    "null": "null",
}


@pytest.fixture(scope="module")
def metric_files(spark):
    misnamed_files = [
        ("a/Model_metrics_20230601_120000.json", "{}"),
        ("a/model_metrics_20230230_120000.json", "{"),
    ]
    case_files = [
        (f"{case_name}/{NAME}", text) for case_name, text in METRICS_FILE_CASES.items()
    ]
    return table(
        spark, "file_path string, file_text string", *case_files, *misnamed_files
    )


def test_runs_started_in_same_second_get_unique_filenames(spark, tmp_path):
    started_at = datetime(2024, 1, 1, tzinfo=UTC)
    first_path, second_path = (
        RunOutput(spark, str(tmp_path), started_at).write_json("model_metrics", {})
        for _ in range(2)
    )
    assert first_path.endswith("_20240101_000000.json") and second_path.endswith(
        "_20240101_000001.json"
    )


def test_report_above_single_file_limit_is_not_truncated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "SINGLE_FILE_ROWS", 10)
    path = RunOutput(spark, str(tmp_path)).write_report("long", spark.range(50))
    assert spark.read.csv(path, header=True).count() == 50
