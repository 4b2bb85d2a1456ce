"""Machine learning jobs that run against a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.learning import anomalies, duration, forecast, profiles, riders
from tripflow.sources.dataset import read_trips

CUT_OFF = date(2021, 4, 1)


def forecast_station_demand(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    last_day: date = date(2021, 5, 31),
) -> DataFrame:
    """Return day-ahead forecasts and actual departures per station for the holdout period."""
    return forecast.forecast_station_demand(
        read_trips(spark, data_dir), cut_off, last_day
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return predicted and actual durations in minutes for the holdout trips."""
    return duration.predict_trip_duration(read_trips(spark, data_dir), cut_off)


def classify_rider_type(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the probability of a casual rider for each holdout trip, including those with no rider type."""
    return riders.classify_rider_type(read_trips(spark, data_dir), cut_off)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by hourly departure profile into four groups, such as commuter, leisure and nightlife."""
    return profiles.cluster_station_profiles(read_trips(spark, data_dir))


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for signs of theft, a faulty dock or bad GPS, and report the suspected cause."""
    return anomalies.score_unusual_trips(read_trips(spark, data_dir))
