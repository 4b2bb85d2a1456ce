"""Exact percentiles that, unlike Spark's `percentile`, do not collect a group's values into a single buffer.

Percentile P of n values is the value at rank ceil(n * P / 100) in ascending order, so 50 is the lower median, 0
the minimum and 100 the maximum. Results contain the keys, `n` and one column for each named percentile.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.running import running_total, cumulative_window
from tripflow.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles of a discrete column, such as whole seconds, ignoring nulls.

    Equal values are counted before the shuffle, so a group's size depends on its distinct values, not its row count.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return _select_percentiles(
        running_total(histogram, keys, value_col, "count"), keys, value_col, percentiles
    )


def banded_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band: Column,
) -> DataFrame:
    """Compute percentiles of a continuous column whose frequencies are in `count`, for non-null keys.

    `band` must be non-decreasing in the value. Per-band counts identify the bands that contain a requested rank,
    and only those are sorted.
    """
    banded = materialize(histogram.withColumn("_band", band))
    bands = banded.groupBy(*keys, "_band").agg(F.sum("count").alias("_size"))
    cumulative = running_total(bands, keys, "_band", "_size").withColumn(
        "_before", F.col("running") - F.col("_size")
    )
    band_filters = (
        _reaches_percentile("running", p) & ~_reaches_percentile("_before", p)
        for p in percentiles.values()
    )
    candidates = banded.join(
        cumulative.filter(reduce(or_, band_filters)).drop("running"), [*keys, "_band"]
    )
    running_count = F.col("_before") + F.sum("count").over(
        cumulative_window([*keys, "_band"], value_col)
    )
    return _select_percentiles(
        candidates.withColumn("running", running_count), keys, value_col, percentiles
    )


def _reaches_percentile(rank_col: str, percentile: int) -> Column:
    return F.col(rank_col) * 100 >= F.greatest(F.col("total") * percentile, F.lit(1))


def _select_percentiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    candidates = {
        name: F.when(_reaches_percentile("running", p), F.col(value_col))
        for name, p in percentiles.items()
    }
    percentile_aggs = (F.min(values).alias(name) for name, values in candidates.items())
    return ranked.groupBy(*keys).agg(F.max("total").alias("n"), *percentile_aggs)
