"""Some jobs use a different code path for hot keys or large inputs. That path must return the same rows."""

import pytest

from tests.support import assert_matches_sql
from tripflow.operators import merge, nearest, skew

SIZE_AWARE_JOBS = [
    "conflicting_ride_ids",
    "dockless_hotspots",
    "group_rides",
    "ignored_corrections",
    "load_reconciliation",
    "merge_new_rides",
    "nearest_station_for_dockless",
    "peak_bikes_in_use",
    "replay_load_runs",
    "rides_under_several_ids",
    "route_duration_outliers",
    "station_identity_groups",
    "station_rebalancing_need",
    "unseen_rides",
    "upsert_corrections",
]


@pytest.fixture(scope="module")
def outcomes(side_by_side, awkward_dir):
    def check_job(spark, name):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert_matches_sql(spark, name, awkward_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HEAVY_ROWS", 2)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "PARTITION_SHARE", 0.02)
        patch.setattr(merge, "SMALL_DELIVERY_BYTES", 0)
        patch.setattr(nearest, "CROWDED_CELL", 3)
        return side_by_side(check_job)


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_job_matches_sql_on_large_input_path(outcomes, name):
    outcomes[name].result()
