"""Tests for how many times a merge scans its input and for the statistics collected in the first pass."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import trip, create_trips_df
from tripflow.operators import merge, skew
from tripflow.plans import loading
from tripflow.scratch import get_checkpoint_dir


@pytest.mark.parametrize("small_delivery_bytes", [0, merge.SMALL_DELIVERY_BYTES])
def test_merge_scans_delivery_twice_and_cleans_up_id_counts(
    spark, warehouse, monkeypatch, small_delivery_bytes
):
    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def create_delivery_df(month: str, *ride_ids: str | None):
        df = create_trips_df(
            spark, [trip(ride_id, load_month=month) for ride_id in ride_ids]
        )
        return df.mapInArrow(count_rows_read, df.schema)

    monkeypatch.setattr(merge, "SMALL_DELIVERY_BYTES", small_delivery_bytes)
    rows_read = spark.sparkContext.accumulator(0)
    table = warehouse.ensure_trip_table()
    table.append(create_trips_df(spark, [trip("a")]))
    scratch_dir = Path(get_checkpoint_dir(spark), "tripflow")
    dirs_before = set(scratch_dir.glob("*"))

    assert (
        loading.merge_new_rides(
            table, create_delivery_df("2021-03", "a", "b", "b", None), "2021-03"
        )
        == 2
    )
    assert rows_read.value == 2 * 4
    assert loading.backfill_staged(
        table, create_trips_df(spark, [trip("c", load_month="2021-04")])
    ) == ["2021-04"]
    assert set(scratch_dir.glob("*")) == dirs_before

    rows_read.value = 0
    inserts_df = merge.find_new_rides_in_order(
        create_delivery_df("2021-05", "c", "d", None), table.scan(), "load_month"
    )
    assert {row.ride_id for row in inserts_df.collect()} == {"d", None}
    assert rows_read.value == 2 * 3


def test_delivery_dominated_by_hot_key_is_still_classified_as_small(spark):
    ride_id = F.when(F.col("id") < 10, F.col("id").cast("string")).when(
        F.col("id") % 3 > 0, "4.52E+15"
    )
    stats = merge.count_rows_per_id(
        spark.range(1_500_010).select(ride_id.alias("ride_id")), None
    )
    assert (stats.ids, stats.rows, stats.is_small) == (11, 1_500_010, True)
    assert sorted(
        skew.find_hot_keys_from_counts(stats.per_id, ["ride_id"], stats.rows).values()
    ) == [500_000, 1_000_000]
