"""Data quality audits of the trip table. The merge does no cleaning, so these describe the models' actual input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import has_position
from tripflow.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    duration_micros,
    month_label,
    month_start,
)
from tripflow.operators.merge import deduplicate_with_counts
from tripflow.operators.skew import filter_duplicate_key_candidates
from tripflow.schema import RIDE_DETAIL_COLUMNS, RIDER_TYPES


def conflicting_ride_ids(trips: DataFrame) -> DataFrame:
    """Return ride IDs with multiple distinct versions, along with the columns that differ."""
    versions = deduplicate_with_counts(
        filter_duplicate_key_candidates(
            trips.filter(F.col("ride_id").isNotNull()), ["ride_id"]
        )
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(_has_multiple_values(col_name), col_name)
            for col_name in RIDE_DETAIL_COLUMNS
        )
    )
    rides = versions.groupBy("ride_id").agg(
        F.sum("copies").alias("stored_rows"),
        F.count("*").alias("versions"),
        differing_columns.alias("differing_columns"),
    )
    return rides.filter(F.col("versions") > 1)


def rides_under_several_ids(trips: DataFrame) -> DataFrame:
    """Return duplicate rides that the merge missed because they differ only in ride ID."""
    complete_trips = trips.dropna(subset=["ride_id", "started_at", "ended_at"])
    per_id = deduplicate_with_counts(
        filter_duplicate_key_candidates(complete_trips, RIDE_DETAIL_COLUMNS)
    )
    rides = per_id.groupBy(*RIDE_DETAIL_COLUMNS).agg(
        F.min("ride_id").alias("first_ride_id"),
        F.max("ride_id").alias("last_ride_id"),
        F.count("*").alias("ride_ids"),
        F.sum("copies").alias("stored_rows"),
    )
    return rides.filter(F.col("ride_ids") > 1).select(
        "first_ride_id",
        "last_ride_id",
        "ride_ids",
        "stored_rows",
        "started_at",
        "ended_at",
        "start_station_name",
    )


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Count the trips that fail each data quality check, per start month. A trip can fail several checks."""
    duration = duration_micros()
    violations = {
        "no_ride_id": F.col("ride_id").isNull(),
        "missing_time": duration.isNull(),
        "negative_duration": duration < 0,
        "under_a_minute": (duration >= 0) & (duration < MICROS_PER_MINUTE),
        "over_a_day": duration > 24 * MICROS_PER_HOUR,
        "no_start_station": _is_blank("start_station_name")
        | _is_blank("start_station_id"),
        "no_end_station": _is_blank("end_station_name") | _is_blank("end_station_id"),
        "bad_position": ~(has_position("start") & has_position("end")),
        "unknown_rider": F.col("member_casual").isNull()
        | ~F.col("member_casual").isin(*RIDER_TYPES),
    }
    monthly_counts = trips.groupBy(month_start("started_at").alias("start_month")).agg(
        F.count("*").alias("trips"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items())
    )
    return monthly_counts.withColumn("start_month", month_label("start_month"))


def _has_multiple_values(col_name: str) -> Column:
    return (F.min(col_name) != F.max(col_name)) | F.count(col_name).between(
        1, F.count("*") - 1
    )


def _is_blank(col_name: str) -> Column:
    return F.col(col_name).isNull() | (F.col(col_name) == "")
