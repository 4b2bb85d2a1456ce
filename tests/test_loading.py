from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    SQL_FILES,
    assert_same_rows,
    at,
    csv_text,
    create_files_df,
    read_rows,
    rows,
    run_sql,
    trip_table,
    build_zip,
)
from tripflow.models import definitions, publish
from tripflow.plans import jobs, loading, schedule
from tripflow.schema import TRIP_COLUMNS
from tripflow.sources.files import list_files
from tripflow.sources.warehouse import STAGING_TABLE

# Two synthetic months with duplicates, a correction, truncated records, a missing ID and a quoted newline.
JANUARY_CSV = csv_text(
    "r1,classic_bike,2024-01-06 23:50:00,2024-01-07 00:10:30,Alder,K1,Birch,K2,41.9,-87.6,41.8,-87.7,member",
    "r1,classic_bike,2024-01-06 23:50:00,2024-01-07 00:10:30,Alder,K1,Birch,K2,41.90,-87.6,41.8,-87.7,member",
    "r2,classic_bike,2024-01-07 00:00:00,2024-01-07 00:10:59,Alder,K1,Birch,K2,41.9,-87.6,41.8,-87.7,member",
    "r3,classic_bike,2024-01-07 10:00:00.900,2024-01-07 10:01:00.100,Alder,007,Birch,K2,41.9,-87.6,41.8,-87.7,member",
    "r4,classic_bike,2024-01-07 11:02:30,2024-01-07 11:00:00,Birch,K2,Alder,K1,41.8,-87.7,41.9,-87.6,member",
    "r5,electric_bike,2024-01-08 08:00:00,2024-01-08 08:05:00,,,,,41.9,-87.6,,,casual",
    "r5,electric_bike,2024-01-08 08:00:00,2024-01-08 08:06:00,,,,,41.9,-87.6,,,casual",
    'r6,electric_bike,2024-01-31 09:00:00,2024-01-31 09:30:00,"Cedar, ""North""\nGate",K3,Alder,K1,,,,,casual',
    "r7,docked_bike,2024-01-31 12:00:00",
    ",classic_bike,2024-01-31 13:00:00,2024-01-31 13:04:00,Alder,K1,Alder,K1,41.9,-87.6,41.9,-87.6,member",
    "r8",
)
FEBRUARY_CSV = csv_text(
    "r6,electric_bike,2024-02-01 09:00:00,2024-02-01 09:45:00,Cedar,K3,Alder,K1,41.7,-87.5,41.9,-87.6,member",
    "r9,classic_bike,2024-02-01 07:00:00,2024-02-01 07:15:00,Alder,K1,Birch,K2,41.9,-87.6,41.8,-87.7,member",
    "r10,classic_bike,2024-02-29 23:55:00,2024-03-01 00:05:00,Birch,K2,Alder,K1,41.8,-87.7,41.9,-87.6,member",
)
LOADS_JANUARY = date(2024, 2, 15)
LOADS_FEBRUARY = date(2024, 3, 15)


@pytest.fixture
def published(spark, tmp_path):
    (tmp_path / "202401-trips.zip").write_bytes(
        build_zip({"202401-trips.csv": JANUARY_CSV, "__MACOSX/._202401.csv": "x"})
    )
    (tmp_path / "202402-trips.zip").write_bytes(
        build_zip({"202402-trips.csv": FEBRUARY_CSV})
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "202402-trips.zip").write_bytes(
        build_zip({"202402-trips.csv": csv_text("not published")})
    )
    return list_files(spark, str(tmp_path), "*.zip")


def expected_june_rows(data_dir) -> list[tuple]:
    existing = [tuple(row.values()) for row in read_rows(data_dir, "trips")]
    return brute_force.merge_deliveries(
        existing,
        brute_force.month_rows(read_rows(data_dir, "trip_archives"), "2021-06"),
    )


@pytest.mark.parametrize(
    ("run_date", "month"),
    [
        (date(2020, 5, 15), "2020-04"),
        (date(2024, 1, 14), "2023-11"),
        (date(2024, 1, 15), "2023-12"),
        (date(2024, 2, 14), "2023-12"),
        (date(2024, 3, 1), "2024-01"),
        (date(2024, 3, 31), "2024-02"),
    ],
)
def test_get_due_month(spark, run_date, month):
    assert schedule.get_due_month(spark, run_date) == month


def test_get_due_months(spark):
    assert schedule.get_due_months(spark, date(2023, 12, 15), date(2024, 3, 14)) == [
        "2023-11",
        "2023-12",
        "2024-01",
    ]
    assert schedule.get_due_months(spark, date(2024, 3, 15), date(2024, 3, 14)) == []


def test_reload_inserts_only_null_id_rows_and_retry_is_idempotent(
    spark, warehouse, published
):
    runs = [
        (LOADS_JANUARY, "1"),
        (LOADS_FEBRUARY, "2"),
        (LOADS_JANUARY, "1"),
        (LOADS_JANUARY, "3"),
    ]
    assert [
        loading.load_month(warehouse, published, *run).inserted_rows for run in runs
    ] == [10, 2, 0, 1]
    assert warehouse.ensure_trip_table().scan().count() == 13
    assert (
        spark.table(warehouse.table_name(STAGING_TABLE))
        .select("ride_id", "end_lat")
        .count()
        == 11
    )


def test_backfill_publishes_the_expected_models_in_order(warehouse, published):
    result = loading.backfill(warehouse, published, date(2024, 1, 15), LOADS_FEBRUARY)
    assert (result.months, result.missing_months, result.inserted_rows) == (
        ["2024-01", "2024-02"],
        ["2023-12"],
        12,
    )
    assert rows(warehouse.reports("missing_months")) == [("2023-12",)]
    models = publish.read_models(warehouse)
    assert rows(models[definitions.AVG_DURATION]) == [
        (None, None, None, None),
        (None, "docked_bike", "Wednesday", None),
        ("casual", "electric_bike", "Monday", 5.5),
        ("casual", "electric_bike", "Wednesday", 30.0),
        ("member", "classic_bike", "Saturday", 20.0),
        ("member", "classic_bike", "Sunday", 2.67),
        ("member", "classic_bike", "Thursday", 12.5),
        ("member", "classic_bike", "Wednesday", 4.0),
    ]
    assert rows(models[definitions.END_STATIONS]) == [
        (None, None, 1),
        ("Birch", at("2023-12-31"), 1),
        (None, at("2024-01-07"), 2),
        ("Birch", at("2024-01-07"), 2),
        ("Alder", at("2024-01-07"), 1),
        ("Alder", at("2024-01-28"), 2),
        (None, at("2024-01-28"), 1),
        ("Birch", at("2024-01-28"), 1),
        ("Alder", at("2024-02-25"), 1),
    ]
    assert (
        loading.backfill(
            warehouse, published, date(2024, 1, 15), LOADS_FEBRUARY
        ).inserted_rows
        == 0
    )


def test_missing_month_fails_before_any_writes(spark, warehouse, published):
    with pytest.raises(loading.MissingMonthError, match="2024-03"):
        loading.refresh(warehouse, published, date(2024, 4, 15), date(2024, 4, 15))
    assert warehouse.raw_zone.folder.partitions() == []
    assert spark.catalog.listTables(warehouse.table_name("any").split(".")[0]) == []


def test_invalid_record_rejects_its_entire_archive_but_not_others(spark, warehouse):
    # Record r2 and the HTML error page are synthetic inputs that should be rejected.
    archives = {
        "202401-a.zip": build_zip(
            {
                "202401-1.csv": csv_text("r1"),
                "202401-2.csv": csv_text("r2,,,,,,,,north"),
            }
        ),
        "202401-b.zip": build_zip(
            {"202401-1.csv": csv_text("r3"), "202401-2.csv": csv_text("r4")}
        ),
        "202401-c.zip": b"<html>Not found</html>",
    }
    loading.load_month(warehouse, create_files_df(spark, archives), LOADS_JANUARY)
    assert_same_rows(
        warehouse.ensure_trip_table().scan().select("ride_id"), [("r3",), ("r4",)]
    )
    rejected_df = warehouse.reports("rejected_archives").select("archive", "reason")
    assert_same_rows(
        rejected_df, [("202401-a.zip", "bad_number"), ("202401-c.zip", "unreadable")]
    )


def test_refresh_builds_models_only_for_latest_month(spark, warehouse, published):
    model_table = warehouse.table_name(definitions.DAILY_TRIPS)
    loading.refresh(warehouse, published, LOADS_JANUARY, as_of=LOADS_FEBRUARY)
    assert not spark.catalog.tableExists(model_table)
    loading.refresh(warehouse, published, LOADS_FEBRUARY, as_of=date(2024, 4, 14))
    assert spark.table(model_table).groupBy().sum("TripsCount").first()[0] == 12


def test_monthly_load_matches_reference_merge(spark, data_dir):
    assert_same_rows(jobs.monthly_load(spark, data_dir), expected_june_rows(data_dir))


def test_monthly_refresh_publishes_models_from_merged_table(
    spark, awkward_dir, tmp_path
):
    merged = [dict(zip(TRIP_COLUMNS, row)) for row in expected_june_rows(awkward_dir)]
    pq.write_table(trip_table(merged), tmp_path / "trips.parquet")
    models_sql = SQL_FILES["publish_models"].read_text()
    assert_same_rows(
        jobs.monthly_refresh(spark, awkward_dir), run_sql(models_sql, tmp_path)
    )


def test_backfill_matches_sequential_monthly_loads(spark, data_dir):
    archives = read_rows(data_dir, "trip_archives")
    months = [f"2020-{month:02}" for month in range(4, 13)] + [
        f"2021-{month:02}" for month in range(1, 6)
    ]
    expected = brute_force.merge_deliveries(
        [], *(brute_force.month_rows(archives, month) for month in months)
    )
    assert_same_rows(jobs.backfill_history(spark, data_dir), expected)


def test_audit_reports_validation_result_per_archive(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "trip_archives"):
        name, texts = archive["file_name"], [
            text.decode() for text in brute_force.trip_members(archive).values()
        ]
        checked = [
            entry
            for text in texts
            for entry in enumerate(
                map(brute_force.faults, brute_force.parse_csv_records(text))
            )
        ]
        invalid = sorted((i, errors[0]) for i, errors in checked if errors)
        archive_error = (
            "unreadable"
            if brute_force.members(archive["content"]) is None
            else "no_trip_member"
        )
        reason = (invalid[0][1] if invalid else None) if texts else archive_error
        if name[:6].isdigit() and name.endswith(".zip"):
            expected.append(
                (
                    name,
                    f"{name[:4]}-{name[4:6]}",
                    len(checked),
                    len(invalid),
                    reason,
                    reason is None,
                )
            )
    assert_same_rows(jobs.audit_archives(spark, data_dir), expected)


def test_month_with_failed_download_loads_once_archive_is_replaced(spark, warehouse):
    corrupt_df = create_files_df(spark, {"202402-trips.zip": b"<html>Not found</html>"})
    result = loading.backfill(warehouse, corrupt_df, LOADS_FEBRUARY, LOADS_FEBRUARY)
    assert (result.months, result.missing_months) == ([], ["2024-02"])
    assert loading.load_month(
        warehouse, corrupt_df, LOADS_FEBRUARY, "run"
    ).missing_months == ["2024-02"]
    assert warehouse.ensure_trip_table().folder.applied_changes() == []

    valid_df = create_files_df(
        spark, {"202402-trips.zip": build_zip({"202402-trips.csv": FEBRUARY_CSV})}
    )
    assert (
        loading.backfill(
            warehouse, valid_df, LOADS_FEBRUARY, LOADS_FEBRUARY
        ).inserted_rows
        == 3
    )
