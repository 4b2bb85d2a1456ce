"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.running import running_total
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

# Rows are identified by two 64-bit hashes, so only the sampled rows are shuffled in full.
_FINGERPRINT_COLUMNS = ["_high", "_low"]
# The top bits of a sampling key give its band. Only bands needed to fill a stratum's quota are sorted, independently.
_BAND_BITS = 10
_COPIES_PER_CHUNK = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / one_in) rows from each stratum of n rows, adding a `weight` of n / sample size.

    Every row, including each duplicate, gets a sampling key hashed from its contents, and the lowest keys are
    selected. The sample is therefore uniform and independent of row order and partitioning.
    """
    scratch = ScratchDir(df.sparkSession)
    hash_inputs = [*df.columns, *(F.col(name).isNull() for name in df.columns)]
    hashed = df.withColumns(
        {name: F.xxhash64(F.lit(name), *hash_inputs) for name in _FINGERPRINT_COLUMNS}
    )
    fingerprint_counts = scratch.keep(
        hashed.groupBy(*strata, *_FINGERPRINT_COLUMNS).count()
    )
    keyed = _assign_sampling_keys(fingerprint_counts, seed).withColumn(
        "_stratum", F.struct(*strata)
    )

    bands = running_total(
        keyed.groupBy("_stratum", "_band").count(), ["_stratum"], "_band", "count"
    )
    quota = F.call_function("div", F.col("total") + (one_in - 1), F.lit(one_in))
    remaining = quota - (F.col("running") - F.col("count"))
    quotas = bands.select(
        "_stratum",
        "_band",
        remaining.alias("_left"),
        (F.col("total") / quota).alias("weight"),
    )
    candidates = keyed.join(
        scratch.keep(quotas.filter(F.col("_left") > 0)), ["_stratum", "_band"]
    )
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy(
            "_ticket", *_FINGERPRINT_COLUMNS
        )
    )
    within_quota = candidates.withColumn("_place", rank).filter(
        F.col("_place") <= F.col("_left")
    )
    selected = scratch.keep(within_quota.select(*_FINGERPRINT_COLUMNS, "weight"))

    sampled = skew_join(
        hashed, selected.select(*_FINGERPRINT_COLUMNS).distinct(), _FINGERPRINT_COLUMNS
    ).distinct()
    return skew_join(selected, sampled, _FINGERPRINT_COLUMNS).select(
        *df.columns, "weight"
    )


def _assign_sampling_keys(fingerprint_counts: DataFrame, seed: int) -> DataFrame:
    """Assign each row copy a sampling key (`_ticket`) and `_band`. Large counts are exploded in parallel chunks."""
    copies = F.col("count")
    small_groups = fingerprint_counts.filter(copies <= _COPIES_PER_CHUNK).withColumn(
        "_from", F.lit(1)
    )
    chunks = fingerprint_counts.filter(copies > _COPIES_PER_CHUNK).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK)))
    )
    large_groups = chunks.repartition(
        fingerprint_counts.sparkSession.sparkContext.defaultParallelism, "_from"
    )
    copy_index = F.explode(
        F.sequence("_from", F.least(copies, F.col("_from") + (_COPIES_PER_CHUNK - 1)))
    )
    numbered = (
        small_groups.unionByName(large_groups)
        .withColumn("_copy", copy_index)
        .drop("count", "_from")
    )
    keyed = numbered.withColumn(
        "_ticket", F.xxhash64(F.lit(seed), "_copy", *_FINGERPRINT_COLUMNS)
    )
    return keyed.withColumn("_band", F.shiftright("_ticket", 64 - _BAND_BITS))
