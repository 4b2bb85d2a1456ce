import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, read_rows, ride, rows, create_trips_df
from tripflow.learning import anomalies, duration, forecast, jobs, profiles, riders
from tripflow.sources.dataset import read_trips

CUT_OFF = date(2021, 4, 1)
LAST_DAY = date(2021, 5, 31)


def has_valid_position(row: dict, side: str) -> bool:
    lat, lng = row[f"{side}_lat"], row[f"{side}_lng"]
    return (
        None not in (lat, lng)
        and abs(lat) <= 90
        and abs(lng) <= 180
        and (lat, lng) != (0, 0)
    )


def valid_trip_minutes(trips: list[dict], held_out: bool) -> list[float]:
    with_timestamps = (row for row in trips if row["started_at"] and row["ended_at"])
    in_split = (
        row
        for row in with_timestamps
        if (row["started_at"].date() >= CUT_OFF) == held_out
    )
    with_positions = (
        row
        for row in in_split
        if has_valid_position(row, "start") and has_valid_position(row, "end")
    )
    durations = (
        (row["ended_at"] - row["started_at"]) / timedelta(minutes=1)
        for row in with_positions
    )
    return [minutes for minutes in durations if 1 <= minutes <= 180]


def daily_departures(trips: list[dict]) -> Counter:
    departures = (
        row
        for row in trips
        if row["started_at"] and row["start_station_name"] is not None
    )
    return Counter(
        (row["start_station_name"], row["started_at"].date()) for row in departures
    )


def test_forecasts_cover_every_known_station_and_day(spark, data_dir):
    counts = daily_departures(read_rows(data_dir, "trips"))
    days = [CUT_OFF + timedelta(offset) for offset in range(61)]
    stations = {name for name, day in counts if day < CUT_OFF}
    result_df = jobs.forecast_station_demand(spark, data_dir)
    assert_same_rows(
        result_df.drop("forecast"),
        [(name, day, counts[name, day]) for name in stations for day in days],
    )
    assert all(0 <= row[-1] < math.inf for row in rows(result_df))


def test_forecasts_beat_seasonal_naive_baseline_without_lookahead(spark, sample_dir):
    counts = daily_departures(read_rows(sample_dir, "trips"))
    forecasts = rows(jobs.forecast_station_demand(spark, sample_dir))
    sse = sum((actual - predicted) ** 2 for *_, actual, predicted in forecasts)
    assert sse <= 0.6 * sum(
        (actual - counts[name, day - timedelta(7)]) ** 2
        for name, day, actual, _ in forecasts
    )

    truncated_df = (
        read_trips(spark, sample_dir)
        .filter(F.col("started_at") < at("2021-04-20"))
        .repartition(3)
    )
    result_df = forecast.forecast_station_demand(
        truncated_df, CUT_OFF, date(2021, 4, 20)
    ).drop("actual")
    assert_same_rows(
        result_df,
        [
            (name, day, value)
            for name, day, _, value in forecasts
            if day <= date(2021, 4, 20)
        ],
    )


def test_predicts_duration_for_every_held_out_trip(spark, data_dir):
    predictions = rows(jobs.predict_trip_duration(spark, data_dir))
    held_out_minutes = valid_trip_minutes(read_rows(data_dir, "trips"), held_out=True)
    assert sorted(row[2] for row in predictions) == pytest.approx(
        sorted(held_out_minutes)
    )
    assert all(0 < row[3] < math.inf for row in predictions)


def test_duration_model_beats_median_baseline_without_end_time_leakage(
    spark, sample_dir
):
    baseline = median(
        valid_trip_minutes(read_rows(sample_dir, "trips"), held_out=False)
    )
    result_df = jobs.predict_trip_duration(spark, sample_dir)
    predictions = rows(result_df)
    assert mean(abs(row[2] - row[3]) for row in predictions) <= 0.6 * mean(
        abs(row[2] - baseline) for row in predictions
    )

    is_held_out = F.col("started_at") >= at("2021-04-01")
    duration_us = F.unix_micros("ended_at") - F.unix_micros("started_at")
    masked_end = F.when(
        is_held_out & duration_us.between(6e7, 180 * 6e7),
        F.col("started_at") + timedelta(minutes=5),
    )
    masked_df = (
        read_trips(spark, sample_dir)
        .withColumn("ended_at", F.coalesce(masked_end, "ended_at"))
        .repartition(3)
    )
    assert_same_rows(
        duration.predict_trip_duration(masked_df, CUT_OFF).drop("actual_minutes"),
        rows(result_df.drop("actual_minutes")),
    )


def test_predicts_casual_probability_for_every_held_out_trip(spark, awkward_dir):
    trips = read_rows(awkward_dir, "trips")
    held_out_trips = [
        row
        for row in trips
        if row["started_at"] and row["started_at"].date() >= CUT_OFF
    ]
    result_df = jobs.classify_rider_type(spark, awkward_dir)
    assert_same_rows(result_df.drop("p_casual"), held_out_trips)
    assert all(0 <= row[-1] <= 1 for row in rows(result_df))


def test_rider_classifier_meets_auc_threshold_without_label_leakage(spark, sample_dir):
    result_df = jobs.classify_rider_type(spark, sample_dir)
    predictions = rows(result_df)
    casual, member = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in ("casual", "member")
    )
    assert (np.sign(casual[:, None] - member).mean() + 1) / 2 >= 0.8

    training_label = F.when(
        F.col("started_at") < at("2021-04-01"), F.col("member_casual")
    )
    masked_df = (
        read_trips(spark, sample_dir)
        .withColumn("member_casual", training_label)
        .repartition(3)
    )
    assert_same_rows(
        riders.classify_rider_type(masked_df, CUT_OFF).drop("member_casual"),
        rows(result_df.drop("member_casual")),
    )


@pytest.mark.parametrize("history", [[], ["member"], ["member", "casual"]])
def test_rider_classifier_returns_probability_with_little_or_no_training_data(
    spark, history
):
    training = [
        ride("A", "B", f"2021-03-01 {hour}:00", member_casual=label)
        for hour, label in zip((17, 12), history)
    ]
    trips_df = create_trips_df(spark, [*training, ride("C", None, "2021-05-01")])
    ((*_, probability),) = rows(riders.classify_rider_type(trips_df, CUT_OFF))
    assert 0 < probability < 1


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in read_rows(sample_dir, "trips"):
        if row["started_at"] and row["start_station_name"] is not None:
            hourly_counts[row["start_station_name"]][row["started_at"].hour] += 1
    actual = rows(jobs.cluster_station_profiles(spark, sample_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: n.sum() for name, n in hourly_counts.items() if n.sum() >= 30
    }

    features = np.array([hourly_counts[row[0]] / row[1] for row in actual])
    labels = np.array([row[2] for row in actual])
    distances = np.linalg.norm(
        features[:, None] - [features[labels == k].mean(axis=0) for k in range(4)],
        axis=2,
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert distances.min(axis=1) == pytest.approx([row[3] for row in actual])
    assert (distances.min(axis=1) ** 2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        profiles.cluster_station_profiles(read_trips(spark, sample_dir).repartition(5)),
        actual,
    )


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([8], 1), ([8, 8, 8], 1), ([8, 9], 2), ([8] * 30 + [9, 10, 11], 4)],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, hours, clusters):
    trips = [
        ride(f"S{i}", None, f"2021-03-01 {hour:02}:00") for i, hour in enumerate(hours)
    ]
    actual = rows(
        profiles.cluster_station_profiles(
            create_trips_df(spark, trips), min_departures=1
        )
    )
    assert {row[2] for row in actual} == set(range(clusters)) and all(
        row[3] == 0 for row in actual
    )


def test_classifies_injected_anomalies_and_flags_few_other_trips(spark, sample_dir):
    trips = read_rows(sample_dir, "trips")
    base_trip = next(
        row
        for row in trips
        if None not in row.values() and abs(row["start_lat"] - row["end_lat"]) > 0.02
    )
    # Synthetic trips, each with one injected anomaly.
    faults = {
        "not_returned": {"ended_at": base_trip["started_at"] + timedelta(days=3)},
        "too_fast": {"ended_at": base_trip["started_at"] + timedelta(seconds=20)},
        "bad_gps": {"start_lat": base_trip["start_lat"] + 0.02},
    }
    injected = [
        {**base_trip, **overrides, "ride_id": cause}
        for cause, overrides in faults.items()
    ]
    scored = rows(
        anomalies.score_unusual_trips(create_trips_df(spark, trips + injected)).select(
            "ride_id", "suspicion"
        )
    )
    assert {ride_id: cause for ride_id, cause in scored if ride_id in faults} == {
        cause: cause for cause in faults
    }
    assert len(scored) == len(trips) + 3 and sum(
        cause is not None for *_, cause in scored
    ) < 0.05 * len(trips)


def test_anomaly_score_is_finite_for_every_edge_case_trip(spark, awkward_dir):
    scores = rows(jobs.score_unusual_trips(spark, awkward_dir).select("score"))
    assert len(scores) == len(read_rows(awkward_dir, "trips")) and all(
        0 <= score < math.inf for (score,) in scores
    )
