"""Trip-level model features. Values are clipped so that outliers cannot dominate a fit."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.geo import has_position, trip_km
from tripflow.functions.time import MICROS_PER_MINUTE, duration_micros, start_of_day
from tripflow.schema import ELECTRIC_BIKE

# Trips with endpoints closer than this are round trips, for which distance does not predict duration.
LOOP_KM = 0.05


def started_before(day: date) -> Column:
    return F.col("started_at") < start_of_day(F.lit(day))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_step(value: Column, step: float) -> Column:
    """Round to the nearest multiple of `step`, so that similar trips aggregate into one training example."""
    return F.rint(value / step) * step


def trip_measures() -> dict[str, Column]:
    """Return expressions for a trip's unrounded `minutes` and straight-line `km`, each null if not computable."""
    return {
        "minutes": duration_micros() / MICROS_PER_MINUTE,
        "km": F.when(has_position("start") & has_position("end"), trip_km()),
    }


def is_loop() -> Column:
    return F.col("km") < LOOP_KM


def log_km() -> Column:
    return F.when(~is_loop(), F.log(clip(F.col("km"), LOOP_KM, 30)))


def bike_flags() -> list[Column]:
    return [
        F.col("rideable_type") == bike_type
        for bike_type in (ELECTRIC_BIKE, "docked_bike")
    ]
