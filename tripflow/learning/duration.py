"""Trip duration prediction from endpoints, start time, rider type and bike type."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import has_position
from tripflow.functions.time import is_weekend, utc_hour
from tripflow.learning.features import (
    started_before,
    bike_flags,
    round_to_step,
    is_loop,
    log_km,
    trip_measures,
)
from tripflow.learning.linear import fit_linear

SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180
_RUSH_HOURS = (7, 8, 16, 17, 18)


def is_valid_trip() -> Column:
    """Check that a trip has a plausible duration in `minutes` and valid start and end coordinates."""
    return (
        F.col("minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES)
        & has_position("start")
        & has_position("end")
    )


def fit_duration_model(valid_trips: DataFrame) -> Column:
    """Fit a duration model on trips with the `trip_measures` columns and return its prediction expression.

    The target is log-transformed, so effects are multiplicative and predictions approximate the median.
    """
    is_casual = F.col("member_casual") == "casual"
    weekend = is_weekend("started_at")
    log_distance = round_to_step(log_km(), 0.05)
    features = [
        log_distance,
        log_distance * log_distance,
        is_loop(),
        is_loop() & is_casual,
        is_casual,
        *bike_flags(),
        *(flag & is_loop() for flag in bike_flags()),
        weekend,
        ~weekend & utc_hour("started_at").isin(*_RUSH_HOURS),
    ]
    model = fit_linear(valid_trips, features, F.log("minutes"))
    return F.least(
        F.greatest(F.exp(model.score(features)), F.lit(SHORTEST_MINUTES)),
        F.lit(LONGEST_MINUTES),
    )


def predict_trip_duration(trips: DataFrame, cut_off: date) -> DataFrame:
    """Train on valid trips before `cut_off` and return actual and predicted minutes for those on or after it."""
    valid_trips = trips.withColumns(trip_measures()).filter(is_valid_trip())
    prediction = fit_duration_model(valid_trips.filter(started_before(cut_off)))
    return valid_trips.filter(~started_before(cut_off)).select(
        "ride_id",
        "started_at",
        F.col("minutes").alias("actual_minutes"),
        prediction.alias("predicted_minutes"),
    )
