"""Running totals and balances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.functions.time import time_slot
from tripflow.operators.skew import estimate_hot_keys, is_hot_key


def cumulative_window(
    keys: Sequence[Column | str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window from the first row of each partition to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the inclusive `running` sum and the group `total` of `value_col`. Intended for pre-aggregated rows."""
    window = cumulative_window(keys, order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running": F.sum(value_col).over(window),
            "total": F.sum(value_col).over(full_window),
        }
    )


def balance_extremes(
    events: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Summarise each group's running balance over events with a timestamp `at` and a `change`.

    The balance starts at 0 and events with the same timestamp apply together. Returns the keys, the `net` change,
    the `lowest` and `highest` balance after any timestamp, the earliest timestamp `highest_at` of the latter, and the
    totals of the columns in `sums`.

    A window sorts each group in a single task. So hot keys are pre-aggregated by timestamp and split into one-minute
    buckets that are aggregated in parallel, leaving only one row per minute for the window over the whole group.
    """
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    hot_keys = estimate_hot_keys(events, keys)
    if not hot_keys:
        return _aggregate_running_balance(events, keys, sum_aggs)

    per_timestamp = events.groupBy(*keys, "at").agg(
        F.sum("change").alias("change"), *sum_aggs
    )
    time_bucket = F.when(is_hot_key(keys, hot_keys), time_slot("at", 60)).otherwise(0)
    partials = _aggregate_running_balance(
        per_timestamp.withColumn("band", time_bucket), [*keys, "band"], sum_aggs
    )
    opening_balance = F.sum("net").over(cumulative_window(keys, "band")) - F.col("net")
    adjusted = partials.withColumns(
        {
            "lowest": opening_balance + F.col("lowest"),
            "highest": opening_balance + F.col("highest"),
        }
    )
    return _merge_partial_aggregates(adjusted, keys, sum_aggs)


def _aggregate_running_balance(
    events: DataFrame, keys: Sequence[str], sum_aggs: Sequence[Column]
) -> DataFrame:
    balances = events.withColumn(
        "lowest", F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
    )
    partials = balances.withColumns(
        {"highest": F.col("lowest"), "highest_at": F.col("at"), "net": F.col("change")}
    )
    return _merge_partial_aggregates(partials, keys, sum_aggs)


def _merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], sum_aggs: Sequence[Column]
) -> DataFrame:
    return partials.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.min(F.struct((-F.col("highest")).alias("depth"), "highest_at"))[
            "highest_at"
        ].alias("highest_at"),
        *sum_aggs,
    )
