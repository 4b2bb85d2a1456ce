"""Hot key detection and salted joins for skewed data.

Hot keys are common in trip data: a hub station, the null ride id, an id that a spreadsheet mangled to 4.52E+15.
Adaptive query execution also splits skewed joins, but not when one side comes directly from an aggregation, which is
the usual case here.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import materialize

# A key is hot if it has at least this many rows and would fill this share of an average shuffle partition.
HEAVY_ROWS = 50_000
PARTITION_SHARE = 0.5
SAMPLE_FRACTION = 0.002
MAX_SALTS = 4_096


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's `xxhash64` to its estimated row count.

    A hot key fills a minimum share of a partition, so the partition count bounds the result size for any input. The
    estimate comes from a sample of the key columns. It only affects how work is distributed, never query results.
    """
    sampled = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
    )
    estimates = sampled.rollup("key").agg(
        (F.count("*") / SAMPLE_FRACTION).cast("long").alias("rows")
    )
    return _select_hot_keys(estimates)


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], total: int
) -> dict[int, int]:
    """Return exact hot key counts by `xxhash64`, given precomputed `rows` per key and their `total`."""
    return _select_hot_keys(
        counts.select(F.xxhash64(*keys).alias("key"), "rows"), total
    )


def is_hot_key(keys: Sequence[str], heavy: Collection[int]) -> Column:
    """Return a predicate for rows whose key hash is in `heavy`, as returned by `estimate_hot_keys`."""
    return F.xxhash64(*keys).isin(*heavy)


def skew_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: Collection[int] | None = None,
) -> DataFrame:
    """Equi-join `rows` with `facts`, which has few rows per key, salting hot keys to spread them across tasks.

    `how` is "inner", "left", "left_semi" or "left_anti". Without hot keys this is a plain join. Otherwise only
    hot keys are salted in `rows` and replicated in `facts`. The salt includes the input partition id, so even
    identical rows are spread out and task retries produce the same salts. Detecting hot keys takes an extra pass
    over `rows`; if that is expensive, pass the hot keys of its source scan as `heavy`.
    """
    if rows.select(*keys).dtypes != facts.select(*keys).dtypes:
        raise TypeError(
            f"both sides need the same types for {keys}, or equal keys would hash differently"
        )
    heavy = estimate_hot_keys(rows, keys) if heavy is None else heavy
    if not heavy:
        return _select_left_columns_first(rows.join(facts, list(keys), how), rows)
    num_salts = min(MAX_SALTS, 8 * rows.sparkSession.sparkContext.defaultParallelism)
    is_hot = is_hot_key(keys, heavy)
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns), F.lit(num_salts)
    ).cast("int")
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = facts.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return _select_left_columns_first(
        salted.join(replicated, [*keys, "_salt"], how).drop("_salt"), rows
    )


def filter_duplicate_key_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key may be duplicated, aggregating only 8-byte key hashes.

    Every row with a duplicate key is returned. A hash collision can also include a unique row, so callers must
    still group by the actual key.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    return skew_join(hashed, duplicate_hashes, ["_hash"], "left_semi").drop("_hash")


def _select_hot_keys(counts: DataFrame, total: int = 0) -> dict[int, int]:
    """Collect the hot keys from (`key`, `rows`) counts. The row with a null key, if present, holds the total."""
    max_keys = math.ceil(
        int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / PARTITION_SHARE
    )
    key_counts = dict(
        counts.filter(F.col("rows") >= HEAVY_ROWS)
        .orderBy(F.desc("rows"))
        .limit(max_keys + 1)
        .collect()
    )
    total = key_counts.pop(None, total)
    return {
        key: count for key, count in key_counts.items() if count * max_keys >= total
    }


def _select_left_columns_first(joined: DataFrame, rows: DataFrame) -> DataFrame:
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )
