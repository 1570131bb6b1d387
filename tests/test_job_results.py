"""Compare the result of every deterministic job with its reference SQL statement run in DuckDB."""

import pytest

from braidlog.plans.jobs import JOBS
from tests.support.tables import STATEMENTS, assert_rows_equal, run_named_statement

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name in JOBS if name in STATEMENTS]
)


@parametrize_sql_jobs
def test_result_matches_sql_on_sample_fleet(spark, fleet_dir, name):
    assert_rows_equal(
        JOBS[name](spark, fleet_dir), run_named_statement(fleet_dir, name)
    )


@parametrize_sql_jobs
def test_result_matches_sql_on_edge_cases_with_large_data_strategies(
    spark, odd_dir, at_scale, name
):
    expected = run_named_statement(odd_dir, name)
    assert expected.num_rows > 0
    assert_rows_equal(JOBS[name](spark, odd_dir), expected)
