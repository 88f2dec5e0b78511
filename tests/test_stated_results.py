"""Check job output against the reference SQL for every job that has a reference query."""

from functools import partial

import pytest

from ballotlink.jobs import JOBS
from ballotlink.session import run_concurrently
from tests.support import STATEMENTS, assert_matches_sql


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_sql_on_typical_edge_case_and_empty_data(
    spark, name, small_data, awkward_data, empty_data
):
    def assert_job_matches_sql(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), STATEMENTS.render(name), data_dir
        )

    data_dirs = (small_data, awkward_data, empty_data)
    run_concurrently(
        spark, *[partial(assert_job_matches_sql, data_dir) for data_dir in data_dirs]
    )
