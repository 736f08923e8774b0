"""Test that every job expressible in SQL matches its reference query on data made up mostly of edge cases."""

import pytest

from claimrisk.cli import discover_jobs
from claimrisk.plans import sql
from tests.helpers import assert_matches_reference_sql


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, awkward_dir, job):
    rows = assert_matches_reference_sql(
        discover_jobs()[job](spark, awkward_dir), job, awkward_dir
    )
    assert rows, "The data must give the job something to return."


@pytest.mark.parametrize(
    "job", ["build_training_table", "quarterly_score_history", "shared_patient_pairs"]
)
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_reference_sql(
        discover_jobs()[job](spark, sample_dir), job, sample_dir
    )
