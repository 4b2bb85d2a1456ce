"""Low-cost approximate reports for very large tables, using fixed-size mergeable sketches and sampling."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import (
    duration_seconds,
    month_label,
    month_start,
    utc_date,
    week_start,
)
from tripflow.models.definitions import station_name
from tripflow.operators.sampling import stratified_sample
from tripflow.schema import ROUTE_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
# A frequent-items sketch with m counters overcounts by at most 3.5 / m of all rows.
_OVERCOUNT_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_rides_and_routes(trips: DataFrame) -> DataFrame:
    """Return exact trip counts and approximate distinct ride id and route counts, per start month and overall (`all`)."""
    monthly = trips.groupBy(month_start("started_at").alias("month")).agg(
        F.count("*").alias("trips"),
        _distinct_count_sketch("ride_id").alias("ride_ids"),
        _distinct_count_sketch(*ROUTE_COLUMNS).alias("routes"),
    )
    periods = F.explode(
        F.array(F.coalesce(month_label("month"), F.lit("unknown")), F.lit("all"))
    )
    # Emit the `all` row even when the input is empty.
    default_total = trips.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("period"), F.lit(0).alias("trips")
    )
    partial_aggregates = monthly.withColumn("period", periods).unionByName(
        default_total, allowMissingColumns=True
    )
    return partial_aggregates.groupBy("period").agg(
        F.sum("trips").alias("trips"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("ride_ids", "routes")
        ),
    )


def weekly_destination_sketches(trips: DataFrame) -> DataFrame:
    """Return the departure count and a HyperLogLog sketch of destinations per start station and week."""
    valid_trips = trips.dropna(subset=["started_at", *ROUTE_COLUMNS])
    return valid_trips.groupBy(
        station_name("start"), week_start("started_at").alias("WEEK")
    ).agg(
        F.count("*").alias("departures"),
        _distinct_count_sketch("end_station_name").alias("sketch"),
    )


def rolling_destinations(sketches: DataFrame, weeks: int = 4) -> DataFrame:
    """Return departures and approximate distinct destinations over a rolling window, using only the weekly sketches."""
    rolling_window = (
        Window.partitionBy("Station")
        .orderBy(F.unix_date(utc_date("WEEK")))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return sketches.select(
        "Station",
        "WEEK",
        F.sum("departures").over(rolling_window).alias("departures"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "destinations"
        ),
    )


def station_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration in seconds per start station, with at most 0.1% rank error."""
    durations = trips.select(
        station_name("start"), duration_seconds().alias("seconds")
    ).dropna(subset=["seconds"])
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "seconds",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return durations.groupBy("Station").agg(
        F.count("*").alias("trips"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return estimated counts for all routes with at least `min_share` of trips, and none with under half that share.

    Frequent-items sketches are built in a single pass and overcount by at most a quarter of `min_share`. They are
    merged in two stages so that no single task receives a sketch from every input file.
    """
    num_counters = F.lit(math.ceil(_OVERCOUNT_FACTOR / (min_share / 4)))
    # Prefix the key with the origin's length so it can be decoded even if a name contains the delimiter.
    route_key = F.concat_ws(":", F.length(ROUTE_COLUMNS[0]), *ROUTE_COLUMNS).alias(
        "route"
    )
    routes = trips.dropna(subset=ROUTE_COLUMNS).select(
        route_key, (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("route"), num_counters)
    sketches = routes.groupBy("group").agg(
        F.count("*").alias("trips"), sketch.alias("sketch")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    # Spark cannot combine zero sketches; grouping by a constant key returns no rows for empty input instead.
    top_k = sketches.groupBy(F.lit("all")).agg(
        F.sum("trips").alias("total_trips"),
        F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
        ).alias("top"),
    )
    route_counts = top_k.select("total_trips", F.inline("top"))
    key_parts = F.split("item", ":", 2)
    origin_length = key_parts[0].cast("int")
    return route_counts.filter(
        F.col("count") >= 0.8 * min_share * F.col("total_trips")
    ).select(
        F.left(key_parts[1], origin_length).alias("origin"),
        F.substr(key_parts[1], origin_length + 2).alias("destination"),
        F.col("count").alias("estimated_trips"),
        "total_trips",
    )


def stratified_trip_sample(
    trips: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted sample that covers every start month, rider type and bike type."""
    with_start_month = trips.withColumn("start_month", month_start("started_at"))
    sample = stratified_sample(
        with_start_month,
        ["start_month", "member_casual", "rideable_type"],
        one_in,
        seed,
    )
    return sample.withColumn("start_month", month_label("start_month"))


def _distinct_count_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of rows with no nulls in `columns`. Values are hashed first so empty strings count."""
    all_non_null = reduce(and_, (F.col(name).isNotNull() for name in columns))
    return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS)
