"""Job entry points that run the graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.network import communities, identity, importance, travel_times
from tripflow.sources.dataset import read_trips


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical id to each group of station ids that share names."""
    return identity.station_identity_groups(read_trips(spark, data_dir))


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank over the observed trips."""
    return importance.station_importance(read_trips(spark, data_dir))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest station, using median ride durations."""
    return travel_times.fastest_times_from_hub(read_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: groups of stations that mostly exchange trips among themselves."""
    return communities.station_communities(read_trips(spark, data_dir))
