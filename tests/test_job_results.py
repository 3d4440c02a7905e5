"""Test every job against its SQL specification on the sample, edge-case and empty stores."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starload.jobs import JOBS
from starload.specifications import load_fixed_columns_sql
from tests.support import assert_matches_sql

STORE_FIXTURES = ("small_store", "awkward_store", "empty_store")

# Matches joins without a join key, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame the jobs write or return."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield captured_plans


@pytest.fixture(scope="module")
def checks(spark, request, plans) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since one job leaves most cores idle on datasets this small."""
    store_dirs = {store: request.getfixturevalue(store) for store in STORE_FIXTURES}

    def run_and_validate_job(name: str, store: str) -> None:
        job = JOBS[name]
        result_df = job(spark, store_dirs[store])
        plans.append(get_physical_plan(result_df))
        if load_fixed_columns_sql(job):
            assert_matches_sql(job, result_df, store_dirs[store])
        elif store == "empty_store":
            assert result_df.collect() == []

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result_is_as_stated
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["store"]): pool.submit(run_and_validate_job, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("store", STORE_FIXTURES)
@pytest.mark.parametrize("name", JOBS)
def test_result_is_as_stated(checks, name, store):
    checks[name, store].result()


def test_plans_have_no_unscalable_operators(checks, plans):
    wait(checks.values())
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []


@pytest.mark.parametrize(
    "query",
    ["SELECT rank() OVER (ORDER BY id) FROM range(9)", "FROM range(9), range(9)"],
)
def test_detects_unscalable_plans(spark, query):
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(spark.sql(query)))
