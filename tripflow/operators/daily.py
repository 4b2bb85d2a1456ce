"""Daily time series. A series has one row per date, so window sizes are bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import utc_date


def start_date_range(trips: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest start dates as scalar subqueries."""
    first, last = (
        trips.agg(agg_func("started_at")).scalar() for agg_func in (F.min, F.max)
    )
    return utc_date(first), utc_date(last)


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    count_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row with `count_col` set to 0 for every `day` a group is missing from `first` to `last`.

    An omitted bound defaults to the group's own first or last day. Each row is exploded over the gap that follows it,
    which avoids joining a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    day = F.col("day")
    span_start = (
        day
        if first is None
        else F.when(F.lag(day).over(window).isNull(), first).otherwise(day)
    )
    span_end = F.coalesce(
        F.date_sub(F.lead(day).over(window), 1), day if last is None else last
    )
    spans = daily.withColumns(
        {"_since": F.datediff(span_start, day), "_until": F.datediff(span_end, day)}
    )
    offsets = spans.withColumn("_offset", F.explode(F.sequence("_since", "_until")))
    filled_count = F.when(F.col("_offset") == 0, F.col(count_col)).otherwise(0)
    return offsets.select(
        *keys, F.date_add(day, "_offset").alias("day"), filled_count.alias(count_col)
    )
