"""Compare jobs with their reference SQL, where defined, on sample, edge-case and empty tables."""

import sys
from importlib import import_module

import pytest

from dockflow.jobs import JOBS
from dockflow.session import map_concurrently
from tests.support import assert_results_equal, assert_scalable_plan, run_sql


def _get_reference_sql(job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``sql`` module, if any."""
    sql_module = import_module(".sql", sys.modules[job.__module__].__package__)
    return getattr(sql_module, job.__name__.upper(), None)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if _get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, name, small_tables, odd_tables, empty_tables):
    def assert_matches_sql(folder: str) -> None:
        try:
            result_df = JOBS[name](spark, folder)
            assert_scalable_plan(result_df)
            assert_results_equal(
                result_df, run_sql(_get_reference_sql(JOBS[name]), folder)
            )
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    map_concurrently(
        spark, assert_matches_sql, [small_tables, odd_tables, empty_tables]
    )
