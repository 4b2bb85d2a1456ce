"""Audits of the staged monthly deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.months import month_date, month_number
from tripflow.functions.time import month_label, utc_date
from tripflow.operators.cells import CELL_COLUMNS, has_value, unpivot_trips
from tripflow.operators.merge import (
    deduplicate_with_counts,
    find_existing_ids,
    anti_join_null_safe,
)
from tripflow.operators.running import cumulative_window
from tripflow.operators.skew import skew_join
from tripflow.schema import RIDE_DETAIL_COLUMNS, TRIP_COLUMNS
from tripflow.scratch import ScratchDir

_LOAD_OUTCOMES = ("already_loaded", "in_earlier_month", "inserted")


def load_reconciliation(staged_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Count each month's staged rows by outcome, simulating a merge into the trips in month order.

    Each row is a duplicate within its month, already loaded, present in an earlier month, or inserted.
    """
    id_counts_df = (
        deduplicate_with_counts(staged_df)
        .groupBy("ride_id", "load_month")
        .agg(F.sum("copies").alias("staged_rows"), F.count("*").alias("distinct_rows"))
        .join(
            find_existing_ids(staged_df, trips_df).withColumn("is_stored", F.lit(True)),
            "ride_id",
            "left",
        )
    )
    has_id = F.col("ride_id").isNotNull()
    seen_earlier = has_id & (
        F.col("load_month") > F.min("load_month").over(Window.partitionBy("ride_id"))
    )
    outcome = (
        F.when(F.col("is_stored"), "already_loaded")
        .when(seen_earlier, "in_earlier_month")
        .otherwise("inserted")
    )
    monthly_df = (
        id_counts_df.withColumn("fate", outcome)
        .groupBy("load_month")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum(F.col("staged_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            *(
                _sum_distinct_rows(F.col("fate") == name).alias(name)
                for name in _LOAD_OUTCOMES
            ),
            _sum_distinct_rows(~has_id).alias("inserted_without_id"),
        )
    )
    base_count = trips_df.agg(F.count("*")).scalar()
    return monthly_df.withColumn(
        "table_rows",
        base_count + F.sum("inserted").over(cumulative_window([], "load_month")),
    )


def ignored_corrections(staged_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return staged rows that the merge skips despite differing from every stored row, with their changed columns.

    A column counts as changed if its value appears in none of the ride's stored rows. Values are unpivoted before
    comparison to avoid a many-to-many join when a ride ID has many versions on both sides.
    """
    scratch = ScratchDir(staged_df.sparkSession)
    existing_ids_df = scratch.keep(find_existing_ids(staged_df, trips_df))
    stored_df = scratch.keep(
        deduplicate_with_counts(
            skew_join(trips_df, existing_ids_df, ["ride_id"], "left_semi")
        )
    )
    stored_counts_df = stored_df.groupBy("ride_id").agg(
        F.sum("copies").alias("stored_rows")
    )
    matched_df = skew_join(staged_df, stored_counts_df, ["ride_id"]).distinct()
    changed_df = anti_join_null_safe(matched_df, stored_df)
    corrections_df = scratch.keep(
        changed_df.withColumn("row", F.monotonically_increasing_id())
    )

    cell = F.struct("ride_id", *CELL_COLUMNS).alias("cell")
    staged_cells_df = unpivot_trips(
        corrections_df, RIDE_DETAIL_COLUMNS, "ride_id", "row"
    ).select("row", cell)
    stored_cells_df = (
        unpivot_trips(stored_df, RIDE_DETAIL_COLUMNS, "ride_id").select(cell).distinct()
    )
    changes_by_row = skew_join(
        staged_cells_df, stored_cells_df, ["cell"], "left_anti"
    ).groupBy("row")
    bitmasks_df = changes_by_row.agg(
        F.expr("bit_or(shiftleft(1, cell.position))").alias("mask")
    )
    names = (
        F.when(F.bit_get("mask", F.lit(position)) == 1, name)
        for position, name in enumerate(RIDE_DETAIL_COLUMNS)
    )
    return corrections_df.join(bitmasks_df, "row", "left").select(
        "load_month",
        "ride_id",
        "started_at",
        "stored_rows",
        F.concat_ws(",", *names).alias("changed_columns"),
    )


def late_rides_by_month(staged_df: DataFrame) -> DataFrame:
    """Count staged rows by load month and start month to show how far back late-arriving data goes."""
    daily_df = staged_df.groupBy(
        "load_month", utc_date("started_at").alias("day")
    ).count()
    monthly_df = daily_df.groupBy(
        "load_month", F.trunc("day", "month").alias("month")
    ).agg(F.sum("count").alias("staged_rows"), F.count("day").alias("start_days"))
    return monthly_df.select(
        "load_month",
        month_label("month").alias("start_month"),
        "staged_rows",
        "start_days",
        (month_number(month_date("load_month")) - month_number("month")).alias(
            "months_late"
        ),
        (
            F.col("staged_rows")
            / F.sum("staged_rows").over(Window.partitionBy("load_month"))
        ).alias("share"),
    )


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count, top value frequency and max string length per month and column."""
    counts_df = (
        unpivot_trips(staged_df, TRIP_COLUMNS, "load_month")
        .groupBy("load_month", *CELL_COLUMNS)
        .count()
    )
    row_count = F.col("count")
    profiles_df = counts_df.groupBy(
        "load_month", F.col("position").alias("column_name")
    ).agg(
        F.sum(row_count).alias("staged_rows"),
        F.sum(F.when(has_value(), 0).otherwise(row_count)).alias("null_rows"),
        F.count_if(has_value()).alias("distinct_values"),
        F.max(F.when(has_value(), row_count).otherwise(0)).alias("top_count"),
        F.max(F.length("text")).alias("max_length"),
    )
    return profiles_df.withColumn(
        "column_name", F.get(F.lit(TRIP_COLUMNS), "column_name")
    )


def _sum_distinct_rows(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("distinct_rows")).otherwise(0))
