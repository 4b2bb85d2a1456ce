"""Data quality checks that detect stale or manually modified tables among the published models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import WEEKDAY_NAMES, day_start, week_start
from tripflow.models.definitions import AVG_DURATION, avg_trip_duration_dow, count_trips
from tripflow.models.publish import MODEL_QUERIES
from tripflow.models.stored import read_stored_models
from tripflow.scratch import materialize
from tripflow.sources.warehouse import Warehouse

_MEASURES = ("TripsCount", "TripDurationMins")


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `check_models` on a warehouse's published models against its current trips. This is read-only."""
    models = {model: warehouse.read_table(model) for model in MODEL_QUERIES}
    if any(model_df is None for model_df in models.values()):
        models |= read_stored_models(warehouse)
    if missing_models := [
        model for model, model_df in models.items() if model_df is None
    ]:
        raise LookupError(
            f"{', '.join(missing_models)}: neither in {warehouse.namespace} nor stored in {warehouse.root}"
        )
    return check_models(models, warehouse.read_trips())


def check_models(models: Mapping[str, DataFrame], trips_df: DataFrame) -> DataFrame:
    """Validate the models and return one row per model and check, with its number of `violations`.

    - unique_keys counts duplicate keys.
    - valid_periods counts rows with an invalid weekday name, or a day or week not aligned to the period start.
    - matches_trips counts weeks in which a count model does not reconcile with the trip table, and averages that
      are incorrect, missing or unexpected.
    """
    weekly_trips_df = materialize(
        count_trips(trips_df, week_start("started_at").alias("week"))
    )
    results = []
    for model, model_df in models.items():
        duplicate_keys_df = (
            model_df.groupBy(*model_df.drop(*_MEASURES).columns)
            .count()
            .filter(F.col("count") > 1)
        )
        violations = {"unique_keys": duplicate_keys_df}
        if model == AVG_DURATION:
            violations["valid_periods"] = model_df.filter(
                ~F.col("DayOfWeek").isin(*WEEKDAY_NAMES)
            )
            violations["matches_trips"] = _find_mean_mismatches(
                avg_trip_duration_dow(trips_df), model_df
            )
        else:
            period_column, period_start = (
                ("WEEK", week_start)
                if "WEEK" in model_df.columns
                else ("Day", day_start)
            )
            violations["valid_periods"] = model_df.filter(
                F.col(period_column) != period_start(period_column)
            )
            violations["matches_trips"] = _find_weekly_count_mismatches(
                weekly_trips_df,
                model_df.select(week_start(period_column), "TripsCount"),
            )
        results += [
            _summarize_check(model, check, violations_df)
            for check, violations_df in violations.items()
        ]
    return reduce(DataFrame.union, results)


def _find_mean_mismatches(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    signed_df = expected_df.withColumn("side", F.lit(1)).unionByName(
        actual_df.withColumn("side", F.lit(-1))
    )
    unmatched_df = (
        signed_df.groupBy(*expected_df.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )
    return unmatched_df.drop("surplus", *_MEASURES).distinct()


def _find_weekly_count_mismatches(
    expected_df: DataFrame, actual_df: DataFrame
) -> DataFrame:
    signed_df = expected_df.withColumn("TripsCount", -F.col("TripsCount")).union(
        actual_df
    )
    return (
        signed_df.groupBy("week")
        .agg(F.sum("TripsCount").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def _summarize_check(model: str, check: str, violations_df: DataFrame) -> DataFrame:
    count = F.count("*")
    return violations_df.agg(F.lit(model), F.lit(check), count, count == 0).toDF(
        "model", "check", "violations", "passed"
    )
