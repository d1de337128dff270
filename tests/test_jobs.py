"""Test every job against its SQL definition on realistic, edge-case and empty datasets."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside import sql_definitions
from quayside.jobs import get_all_jobs
from tests.support import row_multiset, run_duckdb_query

JOBS = get_all_jobs()
SQL_DEFINITION_NAMES = sql_definitions.names()

# Physical plan operators that indicate a Python UDF or a cross join.
FORBIDDEN_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, shop_dir, odd_dir, empty_dir):
    """Yield futures for the selected jobs' columns, rows and plans, keyed by (job, dataset).

    The jobs are small, so several run concurrently. For the edge-case dataset, the plans also
    include those of every intermediate table that a job writes.
    """
    data_dirs = {"shop_dir": shop_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    dataframe_class = type(spark.range(0))
    write_plans = defaultdict(list)

    def get_physical_plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    def spy_on_write(df, original_write=dataframe_class.write.fget):
        # Local properties are inherited by the threads that a job starts.
        if name := spark.sparkContext.getLocalProperty("recorded.job"):
            write_plans[name].append(get_physical_plan(df))
        return original_write(df)

    def run_job(name, data):
        spark.sparkContext.setLocalProperty(
            "recorded.job", name if data == "odd_dir" else None
        )
        df = JOBS[name](spark, data_dirs[data])
        return (
            df.columns,
            row_multiset(df),
            "".join([get_physical_plan(df), *write_plans[name]]),
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, "write", property(spy_on_write))
        yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
@pytest.mark.parametrize("data", ["shop_dir", "odd_dir", "empty_dir"])
def test_job_matches_sql_definition(request, outcomes, name, data):
    columns, actual, _ = outcomes[name, data].result()
    expected_columns, expected = run_duckdb_query(
        request.getfixturevalue(data), sql_definitions.build_statement(name)
    )
    assert columns == expected_columns
    assert actual == row_multiset(expected)
    assert expected or data != "shop_dir"


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(SQL_DEFINITION_NAMES)))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    outcomes, name, data
):
    _, actual, _ = outcomes[name, data].result()
    assert not actual


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("data", ["odd_dir"])
def test_job_plan_has_no_python_udfs_or_cross_joins(outcomes, name, data):
    _, _, plan = outcomes[name, data].result()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def test_sql_definitions_have_jobs_and_jobs_have_docstrings():
    assert set(SQL_DEFINITION_NAMES) <= set(JOBS)
    assert all(job.__doc__ for job in JOBS.values())
