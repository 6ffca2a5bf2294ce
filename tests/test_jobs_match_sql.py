"""Check that every job with a reference SQL query returns exactly that query's result."""

import pytest

from boxtally.jobs import JOBS
from boxtally.plans import (
    aggregates_sql,
    equations_sql,
    mappings_sql,
    positions_sql,
    scripts_sql,
    steps_sql,
)
from boxtally.scaling import BROADCAST_LIMIT_SETTING
from boxtally.streaming import jobs_sql
from tests.sql_checks import assert_same_rows, run_sql

SQL_MODULES = (
    aggregates_sql,
    equations_sql,
    mappings_sql,
    positions_sql,
    scripts_sql,
    steps_sql,
    jobs_sql,
)
SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(SQL_BY_JOB[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_equations",
        "preprocess_flow_files",
        "parse_constant_equations",
        "build_summation_scripts",
        "resolve_drafted_lookups",
        "store_drafted_scripts",
        "sum_positions",
    ],
)
def test_main_pipeline_matches_reference_sql_on_realistic_data(spark, medium_dir, name):
    assert_same_rows(
        JOBS[name](spark, medium_dir).toArrow(), run_sql(SQL_BY_JOB[name], medium_dir)
    )


@pytest.mark.parametrize(
    "name", ["signed_sum", "sum_positions_columnwise", "serve_run_requests"]
)
def test_results_do_not_depend_on_broadcasts(spark, edge_dir, settings, capsys, name):
    settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    result_df = JOBS[name](spark, edge_dir)
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_same_rows(result_df.toArrow(), run_sql(SQL_BY_JOB[name], edge_dir))
