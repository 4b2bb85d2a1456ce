import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_same_rows, read_rows, rows
from tripflow.models.publish import publish_models, read_models, union_models
from tripflow.plans.maintenance import compact
from tripflow.sources.dataset import stream_table
from tripflow.sources.trip_table import TripTable
from tripflow.streaming.continuous import follow_archives


def read_model_rows(warehouse):
    publish_models(warehouse)
    return rows(union_models(read_models(warehouse)))


def test_models_match_full_rebuild_after_restart_and_compaction(
    spark, warehouse, awkward_dir, monkeypatch
):
    def assert_matches_rebuild(models_df):
        assert_same_rows(models_df, read_model_rows(warehouse))
        verified_models.append(models_df)

    def fail_after_second_merge(self, *args):
        original_append(self, *args)
        if verified_models:
            raise RuntimeError("stopped")

    archives = sorted(
        read_rows(awkward_dir, "trip_archives"),
        key=lambda row: (row["modified_at"], row["file_name"]),
    )
    batch_bytes = sum(len(archive["content"]) for archive in archives) // 3 + 1
    stream = stream_table(spark, awkward_dir, "trip_archives", batch_bytes=None)
    verified_models = []
    original_append = TripTable.append
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="RuntimeError: stopped"
    ):
        patch.setattr(TripTable, "append", fail_after_second_merge)
        follow_archives(warehouse, stream, batch_bytes, assert_matches_rebuild)

    assert compact(warehouse.ensure_trip_table())
    models_df = follow_archives(
        warehouse, stream, 3 * batch_bytes, assert_matches_rebuild
    )
    assert len(verified_models) == 2
    assert_same_rows(
        warehouse.read_trips(),
        brute_force.merge_deliveries([], *map(brute_force.archive_rows, archives)),
    )
    assert_same_rows(models_df, read_model_rows(warehouse))
    assert warehouse.change_feed.read(after=0) == (None, 0)


def test_models_are_empty_without_archives(spark, warehouse, empty_dir):
    assert (
        rows(
            follow_archives(
                warehouse,
                stream_table(spark, empty_dir, "trip_archives", batch_bytes=None),
            )
        )
        == []
    )
