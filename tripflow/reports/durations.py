"""Trip duration statistics that, unlike the mean, are robust to outliers such as week-long rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import (
    duration_micros,
    duration_minutes,
    duration_seconds,
    weekday_name,
)
from tripflow.models.definitions import (
    RIDER_AND_BIKE,
    count_trips,
    customer_type,
    rideable_type,
)
from tripflow.operators.quantiles import exact_percentiles
from tripflow.operators.running import cumulative_window
from tripflow.operators.skew import skew_join
from tripflow.schema import ROUTE_COLUMNS


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return the exact min, p50, p90, p99 and max duration in seconds per rider type, bike type and weekday."""
    weekday = weekday_name("started_at").alias("DayOfWeek")
    durations = trips.select(
        customer_type(), rideable_type(), weekday, duration_seconds().alias("seconds")
    )
    percentiles = {
        "min_seconds": 0,
        "p50_seconds": 50,
        "p90_seconds": 90,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    return exact_percentiles(
        durations, [*RIDER_AND_BIKE, "DayOfWeek"], "seconds", percentiles
    ).withColumnRenamed("n", "trips")


def duration_histogram(
    trips: DataFrame, bin_minutes: int = 5, last_bin_start: int = 120
) -> DataFrame:
    """Count trips per duration bin, with the cumulative share. The last bin includes all longer trips."""
    minutes = F.least(duration_minutes(), F.lit(last_bin_start))
    bin_start = (minutes - minutes % bin_minutes).cast("int").alias("from_minutes")
    bin_counts = count_trips(
        trips.filter(duration_micros() >= 0),
        customer_type(),
        rideable_type(),
        bin_start,
    )
    running_total = F.sum("TripsCount").over(
        cumulative_window(RIDER_AND_BIKE, "from_minutes")
    )
    return bin_counts.withColumn(
        "cumulative_share",
        running_total / F.sum("TripsCount").over(Window.partitionBy(*RIDER_AND_BIKE)),
    )


def route_duration_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose duration is over `iqr_multiplier` interquartile ranges below their route's Q1 or above its Q3."""
    durations = trips.dropna(subset=["started_at", "ended_at", *ROUTE_COLUMNS]).select(
        "ride_id", "started_at", *ROUTE_COLUMNS, duration_seconds().alias("seconds")
    )
    quartiles = exact_percentiles(
        durations, ROUTE_COLUMNS, "seconds", {"q1_seconds": 25, "q3_seconds": 75}
    )
    with_quartiles = skew_join(
        durations, quartiles.filter(F.col("n") >= min_trips).drop("n"), ROUTE_COLUMNS
    )
    seconds = F.col("seconds")
    q1 = F.col("q1_seconds")
    q3 = F.col("q3_seconds")
    outlier_type = F.when(seconds - q3 > iqr_multiplier * (q3 - q1), "long").when(
        q1 - seconds > iqr_multiplier * (q3 - q1), "short"
    )
    return with_quartiles.withColumn("kind", outlier_type).filter(
        F.col("kind").isNotNull()
    )
