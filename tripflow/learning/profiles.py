"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import utc_hour
from tripflow.models.definitions import station_name
from tripflow.scratch import materialize

_HOURS = range(24)
_SEEDS = range(3)
_STATIONS_PER_TASK = 50_000
# If k-means has not converged after this many iterations, assume it is cycling and fail the job.
MAX_ITERATIONS = 10_000


def cluster_station_profiles(
    trips: DataFrame, num_clusters: int = 4, min_departures: int = 30
) -> DataFrame:
    """Run k-means on the 24 hourly departure shares of stations with at least `min_departures` departures.

    Returns each station's `cluster` and its `distance` from that cluster's centroid.
    """
    profiles = materialize(
        _hourly_profiles(trips).filter(F.col("departures") >= min_departures)
    )
    num_stations, num_distinct_profiles = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if num_distinct_profiles < 2:
        return profiles.select(
            "Station",
            "departures",
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )

    # K-means samples its initial centers per partition, so partition and sort by station name for determinism.
    ordered = profiles.repartition(
        1 + num_stations // _STATIONS_PER_TASK, "Station"
    ).sortWithinPartitions("Station")
    vectors = ordered.withColumn("features", array_to_vector("profile")).persist()
    try:
        k_means = KMeans(
            k=min(num_clusters, num_distinct_profiles),
            initSteps=num_clusters,
            tol=1e-12,
            predictionCol="cluster",
        )
        models = [
            _fit_until_converged(k_means.setSeed(seed), vectors) for seed in _SEEDS
        ]
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        assignments = materialize(best_model.transform(vectors).drop("features"))
    finally:
        vectors.unpersist()

    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("mean")
    )
    # Safe to broadcast: there is only one row per cluster.
    joined = assignments.join(F.broadcast(centroids), "cluster")
    return joined.select(
        "Station",
        "departures",
        "cluster",
        _euclidean_distance("profile", "mean").alias("distance"),
    )


def _fit_until_converged(k_means: KMeans, vectors: DataFrame) -> KMeansModel:
    model = k_means.setMaxIter(MAX_ITERATIONS).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"k-means did not converge in {MAX_ITERATIONS} steps")
    return model


def _hourly_profiles(trips: DataFrame) -> DataFrame:
    departures = trips.select(
        station_name("start"), utc_hour("started_at").alias("hour")
    ).dropna()
    count = F.col("count")
    shares = (
        F.sum(F.when(F.col("hour") == hour, count).otherwise(0)) / F.sum(count)
        for hour in _HOURS
    )
    hourly_counts = departures.groupBy("Station", "hour").count()
    return hourly_counts.groupBy("Station").agg(
        F.sum(count).alias("departures"), F.array(*shares).alias("profile")
    )


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(
        left_col, right_col, lambda left, right: (left - right) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
