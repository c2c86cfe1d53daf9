"""Jobs with a SQL definition must return exactly the same rows as that SQL and have a scalable query plan."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.definitions import load_statement
from starloom.jobs import JOBS
from tests.support import to_multiset, connect_duckdb

ALWAYS_PASSING_CHECKS = {"dq_customer_key", "dq_product_key"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_export):
    """Yield futures for each selected job's DataFrame and rows. Jobs run concurrently, as each leaves most cores idle."""

    def run_job(job):
        result_df = JOBS[job](spark, odd_export)
        return result_df, to_multiset(result_df)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", ["warehouse_incremental_load"])
def test_run_log_matches_warehouse_before_and_after_incremental_loads(
    outcomes, odd_export, job
):
    run_log = {
        (run, layer, name): values
        for run, layer, _, name, *values in outcomes[job].result()[1]
    }
    connection = connect_duckdb(odd_export)
    initial_counts_query = f"FROM ({load_statement('warehouse_refresh')}) UNION ALL SELECT #1, #2, #3 FROM ({load_statement('dq_report')})"
    final_sales_queries = {
        "bronze": "SELECT sls_sales FROM crm_sales_details UNION ALL SELECT sls_sales FROM crm_sales_delta",
        "silver": load_statement("merge_sales_orders"),
    }

    assert len(run_log) == 3 * 28
    assert {key[1:]: values[0] for key, values in run_log.items() if key[0] == 1} == {
        (layer, name): count
        for layer, name, count in connection.sql(initial_counts_query).fetchall()
    }
    for layer, query in final_sales_queries.items():
        expected_totals = connection.sql(
            f"SELECT count(*), sum(sls_sales), NULL FROM ({query})"
        ).fetchall()
        assert [tuple(run_log[3, layer, "crm_sales_details"])] == expected_totals
    assert all(
        len(json.loads(samples_json)) == min(count, 20)
        for count, _, samples_json in run_log.values()
        if samples_json is not None
    )
