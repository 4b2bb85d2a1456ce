"""Reports on stations and the traffic between them.

The source has no station table: ids, names and positions are denormalized onto every trip and change over time.
Trips are aggregated per station before any window or join, so busy stations do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import is_weekend, start_of_day, utc_date, week_start
from tripflow.models.definitions import station_name, weekly_counts_by_direction
from tripflow.operators.running import cumulative_window
from tripflow.operators.sightings import unpivot_trip_endpoints, station_positions
from tripflow.schema import ELECTRIC_BIKE, RIDER_TYPES, ROUTE_COLUMNS
from tripflow.scratch import materialize


def station_directory(trips: DataFrame) -> DataFrame:
    """Return one row per station id with its most frequent name, median position, active period and trip counts."""
    endpoints = unpivot_trip_endpoints(trips, "station_id", "station_name").filter(
        F.col("station_id").isNotNull()
    )
    name_stats = endpoints.groupBy("station_id", "station_name").agg(
        F.count("*").alias("count"),
        F.count_if("is_start").alias("departures"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    stations = name_stats.groupBy("station_id").agg(
        _most_frequent_name().alias("station_name"),
        F.count("station_name").alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("departures").alias("departures"),
        F.sum(F.col("count") - F.col("departures")).alias("arrivals"),
    )
    positions = station_positions(
        unpivot_trip_endpoints(trips, "station_id", "lat", "lng")
    )
    return stations.join(positions, "station_id", "left").select(
        "station_id",
        "station_name",
        "names",
        "lat",
        "lng",
        "first_seen",
        "last_seen",
        "departures",
        "arrivals",
    )


def station_name_history(trips: DataFrame) -> DataFrame:
    """Return the SCD Type 2 name history of each station id, with version numbers and validity dates."""
    endpoints = unpivot_trip_endpoints(trips, "station_id", "station_name").dropna()
    name_counts = endpoints.groupBy(
        "station_id", utc_date("started_at").alias("day"), "station_name"
    ).count()
    daily_names = name_counts.groupBy("station_id", "day").agg(
        _most_frequent_name().alias("station_name")
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    with_change_flag = daily_names.withColumn(
        "renamed",
        ~F.col("station_name").eqNullSafe(F.lag("station_name").over(station_window)),
    )
    with_version = with_change_flag.withColumn(
        "version",
        F.count_if("renamed")
        .over(cumulative_window(["station_id"], "day"))
        .cast("int"),
    )
    versions = with_version.groupBy("station_id", "version", "station_name").agg(
        F.min("day").alias("valid_from"), F.count("*").alias("active_days")
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("station_id").orderBy("version"))
        .alias("valid_to")
    )
    return versions.select(
        "station_id", "version", "station_name", "valid_from", valid_to, "active_days"
    )


def station_idle_spells(trips: DataFrame, min_days: int = 7) -> DataFrame:
    """Return gaps of at least `min_days` days with no departures or arrivals between a station's active days."""
    endpoints = unpivot_trip_endpoints(trips, "station_name", "at")
    active_days = (
        endpoints.select(
            F.col("station_name").alias("Station"), utc_date("at").alias("day")
        )
        .dropna()
        .distinct()
    )
    next_active_day = F.lead("day").over(Window.partitionBy("Station").orderBy("day"))
    gaps = active_days.select(
        "Station",
        F.date_add("day", 1).alias("first_idle_day"),
        F.date_sub(next_active_day, 1).alias("last_idle_day"),
        (F.datediff(next_active_day, "day") - 1).alias("idle_days"),
    )
    return gaps.filter(F.col("idle_days") >= min_days)


def top_stations_weekly(trips: DataFrame, places: int = 10) -> DataFrame:
    """Return each week's busiest start and end stations, with their rank among all stations in the previous week.

    To avoid ranking every station in a week, each task emits only its local top N. A top station's previous
    rank is computed by counting the stations that ranked at or above it that week.
    """
    partition_keys = ["direction", "WEEK"]
    counts = materialize(
        weekly_counts_by_direction(trips).dropna(subset=["Station", "WEEK"])
    )
    rank = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(F.desc("TripsCount"), "Station")
    )
    prev_week_counts = counts.withColumn(
        "WEEK", start_of_day(F.date_add(utc_date("WEEK"), 7))
    )
    top_stations = materialize(
        counts.withColumn("position", rank)
        .filter(F.col("position") <= places)
        .join(
            prev_week_counts.withColumnRenamed("TripsCount", "trips_before"),
            [*partition_keys, "Station"],
            "left",
        )
    )
    peer_counts = prev_week_counts.withColumnsRenamed(
        {"Station": "rival", "TripsCount": "rival_trips"}
    )
    count_diff = F.col("rival_trips") - F.col("trips_before")
    ranked_at_or_above = peer_counts.join(top_stations, partition_keys).filter(
        (count_diff > 0) | ((count_diff == 0) & (F.col("rival") <= F.col("Station")))
    )
    prev_ranks = ranked_at_or_above.groupBy(*partition_keys, "position").agg(
        F.count("*").cast("int").alias("previous_position")
    )
    return top_stations.drop("trips_before").join(
        prev_ranks, [*partition_keys, "position"], "left"
    )


def station_net_flow_weekly(trips: DataFrame) -> DataFrame:
    """Return arrivals, departures and net flow per station name and start week. Each week's net flows sum to 0."""
    endpoints = unpivot_trip_endpoints(trips, "station_name")
    by_station_week = endpoints.groupBy(
        F.col("station_name").alias("Station"), week_start("started_at").alias("WEEK")
    )
    flows = by_station_week.agg(
        F.count_if("is_start").alias("departures"),
        F.count_if(~F.col("is_start")).alias("arrivals"),
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Count trips per route, with the reverse-direction count and the route's share and rank at its origin."""
    origin, destination = map(F.col, ROUTE_COLUMNS)
    low = F.least(origin, destination).alias("low")
    high = F.greatest(origin, destination).alias("high")
    pair_counts = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(low, high)
        .agg(
            F.count_if(origin <= destination).alias("up"),
            F.count_if(origin >= destination).alias("down"),
        )
    )
    reverse_count = F.when(F.col("low") != F.col("high"), F.col("down"))
    both_directions = F.stack(
        F.lit(2), "low", "high", "up", "down", "high", "low", reverse_count, "up"
    )
    routes = pair_counts.select(
        both_directions.alias("origin", "destination", "TripsCount", "opposite_trips")
    )
    origin_window = Window.partitionBy("origin")
    count = F.col("TripsCount")
    return routes.filter(count > 0).withColumns(
        {
            "share_of_origin": count / F.sum(count).over(origin_window),
            "rank_at_origin": F.rank().over(origin_window.orderBy(count.desc())),
        }
    )


def station_rider_mix(trips: DataFrame) -> DataFrame:
    """Return rider type counts and electric, weekend and round-trip shares per start station."""
    departures = F.count("*")
    members, casuals = (
        F.count_if(F.col("member_casual") == rider_type) for rider_type in RIDER_TYPES
    )
    share_conditions = {
        "electric_share": F.col("rideable_type") == ELECTRIC_BIKE,
        "weekend_share": is_weekend("started_at"),
        "round_trip_share": F.col("end_station_name") == F.col("start_station_name"),
    }
    return trips.groupBy(station_name("start")).agg(
        departures.alias("departures"),
        members.alias("members"),
        casuals.alias("casuals"),
        (departures - members - casuals).alias("other_riders"),
        *(
            (F.count_if(condition) / departures).alias(name)
            for name, condition in share_conditions.items()
        ),
    )


def _most_frequent_name() -> Column:
    """Return the non-null `station_name` with the highest `count`, breaking ties by ascending name."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), "station_name")
    return F.min(F.when(F.col("station_name").isNotNull(), sort_key))["station_name"]
