"""Classify trips by rider type (casual or member)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import is_weekend, utc_date, utc_hour
from tripflow.learning.features import (
    started_before,
    bike_flags,
    round_to_step,
    clip,
    is_loop,
    log_km,
    trip_measures,
)
from tripflow.learning.linear import fit_logistic
from tripflow.operators.skew import estimate_hot_keys, skew_join
from tripflow.schema import RIDER_TYPES
from tripflow.scratch import materialize

# Weight of the prior, in trips, when smoothing a station's casual share toward the global share.
_PRIOR_TRIPS = 50
# Inclusive weekday hour ranges, split where the rider mix changes. Night is the baseline category.
_DAY_PARTS = ((5, 6), (7, 8), (9, 9), (10, 14), (15, 15), (16, 19), (20, 22))
_PEAK_MONTH = 7
_STATION_KEY = ["start_station_name"]


def classify_rider_type(trips: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on labelled trips before `cutoff_date` and predict the casual probability of trips on or after it."""
    is_casual = F.col("member_casual") == "casual"
    enriched_trips = trips.withColumns(trip_measures())
    training_trips = enriched_trips.filter(
        started_before(cutoff_date) & F.col("member_casual").isin(*RIDER_TYPES)
    )
    counts = training_trips.groupBy(*_STATION_KEY).agg(
        F.count("*").alias("seen"), F.count_if(is_casual).alias("casual")
    )
    station_counts = materialize(counts)
    global_share = station_counts.agg(F.sum("casual") / F.sum("seen")).first()[0] or 0.0
    hot_keys = estimate_hot_keys(trips, _STATION_KEY)
    features = _trip_features()

    # Leave-one-out encoding: exclude each training trip from its station's share to avoid target leakage.
    leave_one_out_share = _smoothed_station_share(
        F.col("casual") - is_casual.cast("int"), F.col("seen") - 1, global_share
    )
    model = fit_logistic(
        skew_join(training_trips, station_counts, _STATION_KEY, "left", hot_keys),
        [leave_one_out_share, *features],
        is_casual,
    )

    scoring_trips = skew_join(
        enriched_trips.filter(~started_before(cutoff_date)),
        station_counts,
        _STATION_KEY,
        "left",
        hot_keys,
    )
    log_odds = model.score(
        [
            _smoothed_station_share(F.col("casual"), F.col("seen"), global_share),
            *features,
        ]
    )
    return scoring_trips.select(
        "ride_id",
        "started_at",
        "member_casual",
        (1 / (1 + F.exp(-log_odds))).alias("p_casual"),
    )


def _smoothed_station_share(
    casual_count: Column, trip_count: Column, global_share: float
) -> Column:
    return round_to_step(
        (casual_count + _PRIOR_TRIPS * global_share) / (trip_count + _PRIOR_TRIPS)
        - global_share,
        0.1,
    )


def _trip_features() -> list[Column]:
    """Build features for start time, season, bike type, pace, distance and round-trip duration."""
    hour = utc_hour("started_at")
    weekend = is_weekend("started_at")
    months_from_peak = F.abs(F.month(utc_date("started_at")) - _PEAK_MONTH)
    log_minutes = F.log(clip(F.col("minutes"), 1, 180))
    pace = round_to_step(clip(log_minutes - log_km(), 0.5, 3.5), 0.25)
    return [
        *(
            ~weekend & hour.between(start_hour, end_hour)
            for start_hour, end_hour in _DAY_PARTS
        ),
        weekend,
        round_to_step(months_from_peak, 2),
        *bike_flags(),
        pace,
        pace * pace,
        pace.isNull(),
        round_to_step(log_km(), 1),
        is_loop(),
        F.when(is_loop(), round_to_step(log_minutes, 0.5)),
    ]
