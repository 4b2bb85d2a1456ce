import hashlib

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, trip, create_trips_df
from tripflow.operators.merge import find_existing_ids
from tripflow.plans import loading, maintenance
from tripflow.schema import TRIP_SCHEMA
from tripflow.scratch import materialize
from tripflow.sources import ride_index

STORED_ID_COUNT = 600_000


def ride_id(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()[:16]


@pytest.fixture
def ids_read(spark, monkeypatch):
    """Record the number of IDs each point lookup reads from the index, using Spark's scan metrics."""

    def materialize_with_metrics(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        row_counts.append(
            sum(
                scans.apply(i).metrics().apply("numOutputRows").value()
                for i in range(scans.size())
            )
        )
        return materialize(df)

    row_counts = []
    monkeypatch.setattr(ride_index, "INDEXED_FROM_BYTES", 0)
    monkeypatch.setattr(ride_index, "materialize", materialize_with_metrics)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield row_counts
    spark.conf.set("spark.sql.adaptive.enabled", True)


def test_small_merge_reads_one_index_page_per_id(
    spark, warehouse, ids_read, monkeypatch
):
    def merge_rides(numbers) -> int:
        return loading.merge_new_rides(
            table,
            create_trips_df(spark, [trip(ride_id(n)) for n in numbers]),
            "2021-03",
        )

    nulls = {field.name: F.lit(None).cast(field.dataType) for field in TRIP_SCHEMA}
    ride_columns = {
        "ride_id": F.md5(F.col("id").cast("string"))[1:16],
        "started_at": F.lit(at("2021-03-01")),
    }
    table = warehouse.ensure_trip_table()
    table.append(spark.range(STORED_ID_COUNT).withColumns({**nulls, **ride_columns}))
    assert merge_rides(range(STORED_ID_COUNT - 10, STORED_ID_COUNT + 10)) == 10
    assert merge_rides(range(STORED_ID_COUNT - 200, STORED_ID_COUNT + 250)) == 240
    monkeypatch.setattr(ride_index, "_IDS_PER_LIST", 2)
    monkeypatch.setattr(ride_index, "_LISTS_PER_SCAN", 10)
    assert merge_rides(range(STORED_ID_COUNT + 220, STORED_ID_COUNT + 270)) == 20
    assert ids_read[0] <= 20 * ride_index.IDS_PER_PAGE < 0.02 * STORED_ID_COUNT
    assert (
        ids_read[1] <= 450 * ride_index.IDS_PER_PAGE
        and ids_read[2] <= 52 * ride_index.IDS_PER_PAGE
    )
    assert merge_rides(range(0, STORED_ID_COUNT, 100)) == 0 and len(ids_read) == 3


def test_edge_case_ids_match_exactly_before_and_after_compaction(
    spark, warehouse, ids_read, monkeypatch
):
    monkeypatch.setattr(ride_index, "_PAGE_BYTES", 0)
    stored = [
        "a",
        "a ",
        "it's",
        "\\",
        "${user.name}",
        "é𝒳",
        "",
        "long" * 500,
        *map(ride_id, range(40)),
    ]
    missing = ["A", " a", "e\u0301𝒳", "long" * 501, None]
    table = warehouse.ensure_trip_table()
    for batch in (stored[::2], stored[1::2], []):
        assert loading.merge_new_rides(
            table, create_trips_df(spark, list(map(trip, batch))), "2021-03"
        ) == len(batch)

    index = table.ride_index()
    source_df = create_trips_df(spark, list(map(trip, stored + missing)))
    index_path = f"{table.folder.path}/{index.folders()[0]}"
    assert_same_rows(find_existing_ids(source_df, table.scan(), index), zip(stored))
    assert table.folder.files.size(index_path).files > 12
    maintenance.compact(table)
    assert_same_rows(find_existing_ids(source_df, table.scan(), index), zip(stored))
    assert (
        table.folder.files.size(index_path).files <= 9
        and not index.compact()
        and len(ids_read) == 5
    )
