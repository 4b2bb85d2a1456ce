"""Test that every job handles empty tables, since a new deployment has no trips yet."""

import pytest

from tripflow.cli import discover_dataset_jobs
from tripflow.plans.loading import MissingMonthError

JOBS_REQUIRING_ARCHIVE = {"monthly_load", "monthly_refresh", "load_on_object_store"}
TOTAL_ROWS = {
    "approx_distinct_rides_and_routes": 1,
    "dashboard_extract": 3,
    "check_published_models": 12,
}


@pytest.fixture(scope="module")
def outcomes(side_by_side, empty_dir):
    return side_by_side(
        lambda spark, name: discover_dataset_jobs()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", discover_dataset_jobs())
def test_job_on_empty_tables(outcomes, name):
    if name in JOBS_REQUIRING_ARCHIVE:
        assert isinstance(outcomes[name].exception(), MissingMonthError)
    else:
        assert len(outcomes[name].result()) == TOTAL_ROWS.get(name, 0)
