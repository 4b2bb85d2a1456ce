"""Entity resolution for stations that were renamed or had their ids reissued over the years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.components import connected_components
from tripflow.operators.sightings import unpivot_trip_endpoints
from tripflow.operators.skew import skew_join
from tripflow.scratch import materialize


def station_identity_groups(trips: DataFrame) -> DataFrame:
    """Group station ids that are transitively linked by shared names, using the smallest id as the group id."""
    endpoints = unpivot_trip_endpoints(trips, "station_id", "station_name").select(
        "station_id", "station_name"
    )
    pairs = materialize(
        endpoints.filter(
            (F.col("station_id") != "") & (F.col("station_name") != "")
        ).distinct()
    )
    # Represent each name by its smallest id, so that the graph contains only ids.
    min_id_per_name = pairs.groupBy("station_name").agg(
        F.min("station_id").alias("first_id")
    )
    edges = skew_join(pairs, min_id_per_name, ["station_name"])
    components = connected_components(edges.select("station_id", "first_id")).toDF(
        "station_id", "group_id"
    )

    ids = edges.groupBy("station_id").agg(
        F.count_if(F.col("station_id") == F.col("first_id")).alias("own_names")
    )
    grouped = materialize(
        ids.join(components, "station_id", "left").withColumn(
            "group_id", F.coalesce("group_id", "station_id")
        )
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_ids"), F.sum("own_names").alias("group_names")
    )
    return skew_join(grouped.drop("own_names"), sizes, ["group_id"])
