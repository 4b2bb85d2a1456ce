"""Anomaly scoring of trips to detect theft, faulty docks and bad GPS."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import great_circle_km, has_position
from tripflow.learning.duration import is_valid_trip, fit_duration_model
from tripflow.learning.features import trip_measures
from tripflow.operators.quantiles import exact_percentiles
from tripflow.operators.sightings import unpivot_trip_endpoints, station_positions
from tripflow.operators.skew import estimate_hot_keys, skew_join
from tripflow.schema import SIDES
from tripflow.scratch import materialize

# Trips scoring at or above this threshold are assigned a suspected cause.
SUSPICIOUS_THRESHOLD = 5.0
# Fixed score for cases with no z-score: a missing end time, a non-positive duration or invalid coordinates.
IMPOSSIBLE_SCORE = 10.0
# Station offsets are scaled relative to typical GPS noise.
_GPS_NOISE_METRES = 25
_MIN_ROBUST_STDDEV = 0.4
_STEPS_PER_UNIT = 1_000


def score_unusual_trips(trips: DataFrame) -> DataFrame:
    """Return every trip with an anomaly `score` and, for high scores, the suspected cause in `suspicion`.

    The expected duration (given distance, rider type and bike type), the station positions and the typical spread
    around both are estimated from the input trips. Scores are robust z-scores, and the possible causes are:

    - not_returned: far longer than expected or never ended, e.g. a theft or a return the dock did not register;
    - too_fast: too short for the distance or a non-positive duration, e.g. a faulty dock lock or clock;
    - bad_gps: coordinates that are invalid or far from the trip's recorded station.
    """
    with_measures = trips.withColumns(trip_measures())
    expected_minutes = fit_duration_model(with_measures.filter(is_valid_trip()))
    positions = materialize(
        station_positions(unpivot_trip_endpoints(trips, "station_id", "lat", "lng"))
    )
    signals = materialize(
        _with_station_offsets(with_measures, positions).select(
            "ride_id",
            "started_at",
            "start_station_name",
            "end_station_name",
            "minutes",
            expected_minutes.alias("expected_minutes"),
            F.greatest("start_offset", "end_offset").alias("off_station_metres"),
            (_has_invalid_position("start") | _has_invalid_position("end")).alias(
                "is_misplaced"
            ),
        )
    )
    duration_z_score = _robust_z_score(
        signals, F.log(F.col("minutes") / F.col("expected_minutes"))
    )
    offset_z_score = _robust_z_score(
        signals, F.log1p(F.col("off_station_metres") / _GPS_NOISE_METRES)
    )
    never_ended = F.col("started_at").isNotNull() & F.col("minutes").isNull()
    cause_scores = {
        "not_returned": F.when(never_ended, IMPOSSIBLE_SCORE).otherwise(
            duration_z_score
        ),
        "too_fast": F.when(F.col("minutes") <= 0, IMPOSSIBLE_SCORE).otherwise(
            -duration_z_score
        ),
        "bad_gps": F.when(F.col("is_misplaced"), IMPOSSIBLE_SCORE).otherwise(
            offset_z_score
        ),
    }
    scored = signals.withColumns(cause_scores).withColumn(
        "score", F.greatest(*cause_scores, F.lit(0.0))
    )
    top_cause = F.coalesce(
        *(F.when(F.col(name) == F.col("score"), name) for name in cause_scores)
    )
    return scored.withColumn(
        "suspicion", F.when(F.col("score") >= SUSPICIOUS_THRESHOLD, top_cause)
    ).drop("is_misplaced", *cause_scores)


def _with_station_offsets(trips: DataFrame, positions: DataFrame) -> DataFrame:
    """Add `start_offset` and `end_offset`: each endpoint's distance in metres from its station's typical position."""
    hot_keys = {
        side: estimate_hot_keys(trips, [f"{side}_station_id"]) for side in SIDES
    }
    for side in SIDES:
        join_key = f"{side}_station_id"
        joined = skew_join(
            trips,
            positions.toDF(join_key, "usual_lat", "usual_lng"),
            [join_key],
            "left",
            hot_keys[side],
        )
        distance_km = great_circle_km(
            F.col(f"{side}_lat"),
            F.col(f"{side}_lng"),
            F.col("usual_lat"),
            F.col("usual_lng"),
        )
        offset = F.when(has_position(side), 1000 * distance_km)
        trips = joined.withColumn(f"{side}_offset", offset).drop(
            "usual_lat", "usual_lng"
        )
    return trips


def _has_invalid_position(side: str) -> Column:
    """Check for coordinates that are present but invalid. A fully missing position is not an anomaly."""
    return ~has_position(side) & (
        F.col(f"{side}_lat").isNotNull() | F.col(f"{side}_lng").isNotNull()
    )


def _robust_z_score(signals: DataFrame, signal: Column) -> Column:
    """Return a log-scale signal's signed deviation from its median, in robust standard deviations."""
    quantized = signals.select(F.round(signal * _STEPS_PER_UNIT).alias("steps"))
    percentiles = exact_percentiles(
        quantized, [], "steps", {"low": 16, "median": 50, "high": 84}
    ).first()
    low, median, high = (
        (percentiles[name] or 0) / _STEPS_PER_UNIT for name in ("low", "median", "high")
    )
    return (signal - median) / max((high - low) / 2, _MIN_ROBUST_STDDEV)
