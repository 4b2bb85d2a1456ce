"""Sessionisation: group consecutive events that are no further apart than an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import MICROS_PER_SECOND, duration_micros, time_slot
from tripflow.operators.running import cumulative_window


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into partial sessions with `first` and `last` timestamps and an `events` count.

    Events in the same gap-sized time bucket always share a session. Even a hot key yields only one row per
    bucket, and partial aggregation runs before the shuffle.
    """
    buckets = events.groupBy(*keys, time_slot(time_col, gap_seconds).alias("_slot"))
    return buckets.agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("events"),
    ).drop("_slot")


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge partial or previously merged sessions that overlap or are at most `gap_seconds` apart."""
    window = cumulative_window(keys, "first", "last")
    idle_micros = duration_micros(
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)), "first"
    )
    flagged = sessions.withColumn(
        "_opens", F.when(idle_micros <= gap_seconds * MICROS_PER_SECOND, 0).otherwise(1)
    )
    # Identical intervals are peers in a range frame, so they get the same id whichever of them started the session.
    session_id = F.sum("_opens").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grouped = flagged.withColumn("_spell", session_id).groupBy(*keys, "_spell")
    merged = grouped.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    return merged.drop("_spell")
