"""Test that every job with an SQL definition matches the result of running that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelcast.cli import discover_jobs
from parcelcast.queries.definitions import build_sql_query, find_sql_files
from tests.support import assert_same_rows, to_pandas_df, run_duckdb_sql

JOBS = {name: job for name, job in discover_jobs().items() if name in find_sql_files()}
SLOW_OPERATOR_PATTERN = re.compile(
    "EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin"
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def outcomes(request, spark):
    """Run the selected cases concurrently and yield their futures, as one small job leaves most cores idle."""

    def run_case(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return (
            to_pandas_df(result_df),
            run_duckdb_sql(data_dir, build_sql_query(name)),
            result_df._jdf.queryExecution().sparkPlan().toString(),
        )

    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(run_case, case["name"], data_dir)
        for case in cases
        if case["outcomes"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(outcomes, name):
    actual, expected, plan = outcomes[name].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
    assert not SLOW_OPERATOR_PATTERN.search(plan)
