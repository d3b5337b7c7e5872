"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from samecar.cli import discover_jobs
from tests.support import assert_same_rows, get_physical_plan, run_duckdb_query


def _find_jobs_with_sql():
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            if sql := getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            ):
                yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(_find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, league, job, sql):
    result_df = job(spark, league)
    expected = run_duckdb_query(league, sql)
    assert result_df.columns == expected.columns
    assert expected.fetchall(), "an empty result would prove nothing"
    assert_same_rows(result_df.collect(), expected.fetchall())
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)
