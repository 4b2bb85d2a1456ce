"""Map run dates to load months, and replay a run log against the trip table.

Runs are triggered by an external scheduler. Its log has one row per run, so window functions over it are cheap.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.months import month_date, month_file_key, published_month
from tripflow.functions.time import month_label
from tripflow.operators.merge import deduplicate_with_counts, find_new_rides_in_order
from tripflow.operators.skew import skew_join
from tripflow.schema import TRIP_COLUMNS
from tripflow.scratch import materialize
from tripflow.sources.archives import scan_archives
from tripflow.sources.files import file_size
from tripflow.sources.trip_table import TripTable

_COUNT_COLUMNS = ["staged_rows", "distinct_rows", "inserted_rows"]


def get_due_month(spark: SparkSession, run_date: date) -> str:
    """Return the month that a run on `run_date` loads."""
    return spark.range(0, 1, 1, 1).select(published_month(F.lit(run_date))).first()[0]


def get_due_months(spark: SparkSession, first_run: date, as_of: date) -> list[str]:
    """Return every month due from `first_run` through `as_of`, oldest first."""
    first, last = (
        month_date(published_month(F.lit(day))) for day in (first_run, as_of)
    )
    months = F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    )
    return [
        row[0]
        for row in spark.range(0, 1, 1, 1)
        .select(months.alias("day"))
        .select(month_label("day"))
        .collect()
    ]


def plan_load_runs(runs: DataFrame, archives: DataFrame) -> DataFrame:
    """Return each run's load month and file prefix, with the count and total size of that month's archives."""
    aggregations = (
        F.count("*").alias("archives"),
        F.sum(file_size(archives)).alias("archive_bytes"),
    )
    archive_stats = scan_archives(archives).groupBy("load_month").agg(*aggregations)
    planned = runs.withColumn("load_month", published_month("run_date")).join(
        archive_stats, "load_month", "left"
    )
    return planned.fillna(0, ["archives", "archive_bytes"]).select(
        "run_id",
        "run_date",
        "load_month",
        month_file_key("load_month").alias("file_prefix"),
        "archives",
        "archive_bytes",
        (F.col("archives") == 0).alias("missing"),
    )


def replay_load_runs(table: TripTable, runs: DataFrame, staged: DataFrame) -> DataFrame:
    """Replay the runs in launch order using a single merge, and report row counts for each run.

    Only a month's first run can insert new ride ids, and an id found in several months is inserted by the earliest
    run. Every rerun of a month reinserts that month's null-id rows.
    """
    launched = materialize(_with_run_order(runs))
    first_runs = launched.filter(F.col("turn") == F.col("first_turn")).select(
        "load_month", "first_turn"
    )
    reruns = launched.filter(F.col("turn") > F.col("first_turn")).select(
        "first_turn", "turn"
    )
    deduped = materialize(
        deduplicate_with_counts(
            skew_join(staged, first_runs, ["load_month"]).drop("load_month")
        )
    )

    rerun_inserts = skew_join(
        deduped.filter(F.col("ride_id").isNull()), reruns, ["first_turn"]
    )
    with table.writing():
        first_run_inserts = find_new_rides_in_order(
            deduped, table.scan(), "first_turn"
        ).withColumnRenamed("first_turn", "turn")
        inserts = materialize(
            first_run_inserts.unionByName(rerun_inserts.select(*TRIP_COLUMNS, "turn"))
        )
        rows_before = table.scan().count()
        table.append(inserts)

    staged_counts = deduped.groupBy("first_turn").agg(F.sum("copies"), F.count("*"))
    report = (
        launched.join(
            staged_counts.toDF("first_turn", "staged_rows", "distinct_rows"),
            "first_turn",
            "left",
        )
        .join(
            inserts.groupBy("turn").agg(F.count("*").alias("inserted_rows")),
            "turn",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
    )
    table_rows = rows_before + F.sum("inserted_rows").over(Window.orderBy("turn"))
    return report.select(
        "run_id", "load_month", *_COUNT_COLUMNS, table_rows.alias("table_rows")
    )


def _with_run_order(runs: DataFrame) -> DataFrame:
    """Return launched runs with their month, sequence number (`turn`) and the month's lowest one (`first_turn`)."""
    run_order = (
        F.row_number().over(Window.orderBy("launched_at", "run_id")).alias("turn")
    )
    launched = runs.filter(F.col("launched_at").isNotNull())
    numbered = launched.select(
        "run_id", published_month("run_date").alias("load_month"), run_order
    )
    return numbered.withColumn(
        "first_turn", F.min("turn").over(Window.partitionBy("load_month"))
    )
