from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, records, rows, trip, create_trips_df
from tripflow.functions.numeric import rounded_mean
from tripflow.models import checks, definitions, incremental, jobs, publish
from tripflow.operators.merge import find_new_rides
from tripflow.sources.dataset import read_staged, read_trips, table_path

MODELS = {
    definitions.AVG_DURATION: definitions.avg_trip_duration_dow,
    definitions.START_STATIONS: definitions.top_start_stations_weekly,
    definitions.END_STATIONS: definitions.top_end_stations_weekly,
    definitions.DAILY_TRIPS: definitions.trips_count_per_customer_bike_daily,
}


def test_time_fields_handle_boundary_values(spark):
    trips = [
        trip("saturday night", "2024-01-06 23:59:59.999999", 59.9),
        trip("sunday midnight", "2024-01-07 00:00", -150),
        trip("clocks change", "2024-03-10 07:50", 20 * 60),
        trip("before the epoch", "1969-12-31 23:59:59.5", None),
        trip("undated", None),
    ]
    fields_df = definitions.trip_time_fields(create_trips_df(spark, trips)).select(
        "DayOfWeek", "Day", "WEEK", "DurationMins"
    )
    assert rows(fields_df) == [
        ("Saturday", at("2024-01-06"), at("2023-12-31"), 0),
        ("Sunday", at("2024-01-07"), at("2024-01-07"), -2),
        ("Sunday", at("2024-03-10"), at("2024-03-10"), 20),
        ("Wednesday", at("1969-12-31"), at("1969-12-28"), None),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (10**10 - 1, 2 * 10**12, 0.0),
        (None, 0, None),
    ],
)
def test_rounded_mean_is_exact_and_rounds_half_away_from_zero(
    spark, total, count, mean
):
    assert (
        spark.range(1)
        .select(rounded_mean(F.lit(total).cast("long"), F.lit(count).cast("long")))
        .first()[0]
        == mean
    )


def test_model_scan_prunes_unused_columns(spark, awkward_dir, capsys):
    definitions.top_end_stations_weekly(read_trips(spark, awkward_dir)).explain(
        "formatted"
    )
    assert (
        "ReadSchema: struct<started_at:timestamp,end_station_name:string>"
        in capsys.readouterr().out
    )


def test_models_match_definitions_when_republished_as_tables_or_views(
    spark, warehouse, awkward_dir
):
    warehouse.attach_trips(table_path(awkward_dir, "trips"))
    expected = {
        name: build_model(read_trips(spark, awkward_dir)).toArrow()
        for name, build_model in MODELS.items()
    }
    for materialization in ("table", "table", "view", "view", "table"):
        publish.publish_models(warehouse, materialization)
        for name, published_df in publish.read_models(warehouse).items():
            is_view = (
                spark.catalog.getTable(warehouse.table_name(name)).tableType == "VIEW"
            )
            assert is_view == (materialization == "view")
            assert_same_rows(published_df, expected[name], ordered=is_view)


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, awkward_dir
):
    trips_df = read_trips(spark, awkward_dir)
    inserted_df = find_new_rides(read_staged(spark, awkward_dir), trips_df)
    incremental.store_count_models(warehouse, trips_df)
    changes = rows(incremental.refresh_count_models(warehouse, inserted_df, "load 1"))
    assert_same_rows(
        incremental.refresh_count_models(warehouse, inserted_df, "load 1"), changes
    )
    for name, rebuilt_df in incremental.build_count_models(
        trips_df.union(inserted_df)
    ).items():
        stored_df = spark.table(
            warehouse.table_name(incremental.stored_table_name(name))
        ).select(*rebuilt_df.columns)
        assert_same_rows(stored_df, rebuilt_df.toArrow())


def test_dashboard_panels_reconcile_with_trip_counts(spark, awkward_dir):
    trips = records(read_trips(spark, awkward_dir))
    metrics = records(jobs.dashboard_extract(spark, awkward_dir))

    def get_panel(name):
        return [metric for metric in metrics if metric["panel"] == name]

    for name in (
        "total_trips",
        *(
            f"trips_by_{dimension}"
            for dimension in ("rider", "bike", "weekday", "month", "day")
        ),
    ):
        assert sum(metric["value"] for metric in get_panel(name)) == len(trips)
    for side in ("start", "end"):
        names = [row[f"{side}_station_name"] for row in trips]
        busiest_stations = sorted(
            set(names) - {None}, key=lambda name: (-names.count(name), name)
        )[:10]
        top_counts = {
            metric["Station"]: metric["value"]
            for metric in get_panel(f"top_{side}_stations")
        }
        assert top_counts == {name: names.count(name) for name in busiest_stations}
        assert [
            metric["value"] for metric in get_panel(f"trips_without_{side}_station")
        ] == [names.count(None)]


def test_checks_pass_on_fresh_models_and_fail_on_invalid_models(spark, awkward_dir):
    assert {
        row[2:] for row in rows(jobs.check_published_models(spark, awkward_dir))
    } == {(0, True)}

    trips_df = read_trips(spark, awkward_dir)
    stale_df = definitions.daily_counts(
        trips_df.filter(F.col("started_at").isNotNull())
    )
    shifted_weeks_df = definitions.weekly_station_counts(trips_df, "start").withColumn(
        "WEEK", F.col("WEEK") + timedelta(days=1)
    )
    duplicate_keys_df = definitions.avg_trip_duration_dow(trips_df).withColumn(
        "DayOfWeek", F.lit("Friday")
    )
    invalid = {
        definitions.DAILY_TRIPS: stale_df,
        definitions.START_STATIONS: shifted_weeks_df,
        definitions.AVG_DURATION: duplicate_keys_df,
    }
    assert_same_rows(
        checks.check_models(invalid, trips_df)
        .filter(~F.col("passed"))
        .select("model", "check"),
        [
            *zip(invalid, ("matches_trips", "valid_periods", "unique_keys")),
            (definitions.AVG_DURATION, "matches_trips"),
        ],
    )
