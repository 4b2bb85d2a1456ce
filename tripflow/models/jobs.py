"""Job entry points that run the models on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.models import checks, dashboard, definitions, incremental, publish, stored
from tripflow.operators.merge import find_new_rides
from tripflow.plans import loading, maintenance
from tripflow.sources.dataset import read_staged, read_trips, table_path
from tripflow.sources.warehouse import Warehouse


def avg_trip_duration_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration in minutes by rider type, bike type and weekday."""
    return definitions.avg_trip_duration_dow(read_trips(spark, data_dir))


def top_start_stations_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and week, sorted by week and descending trip count."""
    return definitions.top_start_stations_weekly(read_trips(spark, data_dir))


def top_end_stations_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per station and week, sorted by week and descending trip count."""
    return definitions.top_end_stations_weekly(read_trips(spark, data_dir))


def trips_count_per_customer_bike_daily(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count trips per day, rider type and bike type."""
    return definitions.trips_count_per_customer_bike_daily(read_trips(spark, data_dir))


def trip_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the models' grouping columns, for ad hoc analysis."""
    return definitions.trip_time_fields(read_trips(spark, data_dir))


def publish_models(
    spark: SparkSession, data_dir: str, materialize: publish.Materialization = "view"
) -> DataFrame:
    """Publish the four models over the trips, read them back and return their union."""
    return publish.union_models(_publish_and_read_models(spark, data_dir, materialize))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models as tables and compute the dashboard metrics from them."""
    return dashboard.dashboard_extract(
        _publish_and_read_models(spark, data_dir, "table")
    )


def check_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models as tables, validate their keys and periods, and reconcile their totals with the trips."""
    return checks.check_models(
        _publish_and_read_models(spark, data_dir, "table"), read_trips(spark, data_dir)
    )


def refresh_models_incrementally(
    spark: SparkSession, data_dir: str, month: str = "2021-06"
) -> DataFrame:
    """Materialize the count models, add a staged month's new rides and return the changed rows."""
    warehouse = Warehouse.temporary(spark)
    trips_df = read_trips(spark, data_dir)
    incremental.store_count_models(warehouse, trips_df)
    inserted_df = find_new_rides(
        read_staged(spark, data_dir).filter(F.col("load_month") == month), trips_df
    )
    return incremental.refresh_count_models(warehouse, inserted_df, load=month)


def models_follow_corrections(
    spark: SparkSession,
    data_dir: str,
    merged_month: str = "2021-06",
    reloaded_month: str = "2021-03",
) -> DataFrame:
    """Refresh the stored models after a merge, corrections and a reload, and return the published rows.

    Simulates a restart: the first run stops after upserting corrections but before refreshing the models, and a
    second run resumes from persisted state.
    """
    warehouse = Warehouse.temporary(spark)
    staged_df = read_staged(spark, data_dir)
    table = warehouse.ensure_trip_table()
    table.append(read_trips(spark, data_dir))
    models = stored.update_models(warehouse)
    loading.merge_new_rides(
        table, staged_df.filter(F.col("load_month") == merged_month), merged_month
    )
    models.catch_up()
    maintenance.upsert_corrections(table, staged_df)

    warehouse = warehouse.reopened()
    models = stored.update_models(warehouse)
    maintenance.reload_month(warehouse.ensure_trip_table(), staged_df, reloaded_month)
    models.catch_up()
    return publish.union_models(publish.read_models(warehouse))


def _publish_and_read_models(
    spark: SparkSession, data_dir: str, materialize: publish.Materialization
) -> dict[str, DataFrame]:
    warehouse = Warehouse.temporary(spark)
    warehouse.attach_trips(table_path(data_dir, "trips"))
    publish.publish_models(warehouse, materialize)
    return publish.read_models(warehouse)
