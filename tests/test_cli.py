from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, csv_text, trip, trip_table, build_zip
from tripflow.cli import discover_dataset_jobs, main
from tripflow.models.definitions import AVG_DURATION
from tripflow.sources.warehouse import Warehouse


@pytest.fixture
def publisher(tmp_path):
    archive_dir = tmp_path / "publisher"
    archive_dir.mkdir()
    for month in ("01", "02"):
        content = csv_text(
            f"r{month},,2024-{month}-10 10:00:00,,Alder",
            f"late{month},,2024-01-10 11:00:00,,Birch",
        )
        (archive_dir / f"2024{month}-trips.zip").write_bytes(
            build_zip({f"2024{month}.csv": content})
        )
    return str(archive_dir)


@pytest.fixture
def stored(tmp_path):
    return [
        "--warehouse",
        str(tmp_path / "it's a warehouse"),
        "--namespace",
        f"cli_{uuid4().hex}",
    ]


def test_backfill_load_compact_and_report(spark, publisher, stored, tmp_path):
    main(
        [
            "backfill",
            *stored,
            "--archives",
            publisher,
            "--first-run",
            "2024-02-15",
            "--as-of",
            "2024-02-15",
        ]
    )
    main(
        [
            "load",
            *stored,
            "--archives",
            publisher,
            "--run-date",
            "2024-03-15",
            "--as-of",
            "2024-03-20",
        ]
    )
    main(["compact", *stored])
    model_df = spark.table(f"{stored[3]}.Top_Start_Stations_Weekly")
    assert_same_rows(
        model_df.select("Station", "TripsCount"),
        [("Birch", 2), ("Alder", 1), ("Alder", 1)],
    )

    main(
        [
            "run",
            "station_rider_mix",
            "--data",
            stored[1],
            "--output",
            str(tmp_path / "mix"),
        ]
    )
    rider_mix_df = spark.read.parquet(str(tmp_path / "mix"))
    assert_same_rows(
        rider_mix_df.select("Station", "departures"), [("Alder", 2), ("Birch", 2)]
    )
    assert (
        discover_dataset_jobs()["publish_models"](spark, stored[1]).count()
        == 2 + 3 + 2 + 2
    )


def test_ingest_and_publish(spark, publisher, stored):
    main(["ingest", *stored, "--archives", publisher])
    main(["publish", *stored, "--materialize", "table"])
    assert (
        spark.table(f"{stored[3]}.Trips_Count_Per_Customer_Bike_Daily")
        .groupBy()
        .sum()
        .first()[0]
        == 4
    )


def test_missing_month_exits_with_error(spark, publisher, stored):
    with pytest.raises(SystemExit, match="no archive has been published for 2024-03"):
        main(["load", *stored, "--archives", publisher, "--run-date", "2024-04-15"])


def test_lists_all_jobs_with_summaries(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_dataset_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_check_fails_on_stale_model_and_modified_average(spark, publisher, stored):
    main(
        [
            "backfill",
            *stored,
            "--archives",
            publisher,
            "--first-run",
            "2024-02-15",
            "--as-of",
            "2024-02-15",
        ]
    )
    main(["publish", *stored, "--materialize", "table"])
    main(["check", *stored])

    warehouse = Warehouse(spark, stored[1], stored[3])
    warehouse.replace_table(
        AVG_DURATION, warehouse.read_table(AVG_DURATION).fillna(1.0, "TripDurationMins")
    )
    with pytest.raises(
        SystemExit, match=f"^tripflow: {AVG_DURATION} fails matches_trips 1 times$"
    ):
        main(["check", *stored[:3], "a_catalog_that_never_knew_it"])

    main(["ingest", *stored, "--archives", publisher])
    with pytest.raises(
        SystemExit, match="Top_Start_Stations_Weekly fails matches_trips"
    ):
        main(["check", *stored])


def test_incremental_models_pass_check_after_corrections_and_reload(
    spark, publisher, stored, tmp_path, capsys
):
    (Path(publisher) / "202403-trips.zip").touch()
    main(["follow", *stored, "--archives", publisher])
    rejected_df = Warehouse(spark, stored[1], stored[3]).reports("rejected_archives")
    assert_same_rows(
        rejected_df.select("archive", "reason"), [("202403-trips.zip", "unreadable")]
    )

    corrected_trip = trip(
        "r01", "2024-02-20", start_station_name="Cedar", load_month="2024-03"
    )
    pq.write_table(
        trip_table([corrected_trip], staged=True),
        staged_path := str(tmp_path / "staged.parquet"),
    )
    main(["correct", *stored, "--staged", staged_path])
    main(["reload", *stored, "--staged", staged_path, "--month", "2024-02"])
    with pytest.raises(SystemExit, match="fails matches_trips"):
        main(["check", *stored])
    main(["update", *stored])
    main(["check", *stored[:3], "a_catalog_that_never_knew_it"])
    model_df = spark.table(f"{stored[3]}.Top_Start_Stations_Weekly")
    assert_same_rows(
        model_df.select("Station", "TripsCount"),
        [("Birch", 2), ("Cedar", 1)],
        ordered=True,
    )

    main(["expire", *stored])
    assert {line.split("\t")[1] for line in capsys.readouterr().out.splitlines()} == {
        "replaced",
        "taken_changes",
    }


def test_concurrent_run_exits_with_error(spark, stored):
    table = Warehouse(spark, stored[1], stored[3]).ensure_trip_table()
    with table.writing(), pytest.raises(SystemExit, match="is being changed by run"):
        main(["compact", *stored])
