"""Select the rows of a delivery to insert into the trip table.

The merge is insert-only and matches on ride_id alone, across all days, because a correction may move a ride to
another day. It does not deduplicate by id: distinct rows that share a new id are all inserted, later corrections
are ignored, and a null id never matches anything.

A delivery is read twice: once to count rows per id, and once for the rows themselves. The counts are materialized,
and the lazy result reads them. They are deleted with the caller's `scratch` directory, or remain in the shared
directory if none is passed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.sieve import split_by_bloom_filter
from tripflow.operators.skew import find_hot_keys_from_counts, skew_join
from tripflow.schema import TRIP_COLUMNS, project_trips
from tripflow.scratch import ScratchDir

# A delivery whose ids take no more memory than this is matched against the table without shuffling the table.
SMALL_DELIVERY_BYTES = 32 << 20
_BYTES_PER_ENTRY = 48


class IdIndex(Protocol):
    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return the subset of the given distinct ride ids that already exist in the table."""

    def probe(self, ids: DataFrame, count: int) -> DataFrame | None:
        """Look up at most `count` ids, or return None if that would require scanning most of the stored ids."""


@dataclass(frozen=True)
class IdCounts:
    """A delivery's row counts per ride id, including null. Used to derive its ids, their size and its hot keys."""

    per_id: DataFrame
    ids: int
    size_bytes: int
    rows: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= SMALL_DELIVERY_BYTES

    def known(self, target: DataFrame, index: IdIndex | None) -> DataFrame:
        """Return the delivery's ids that already exist in `target`; see `find_existing_ids`."""
        ids = self.per_id.select("ride_id").dropna()
        if self.is_small:
            if index and (existing_ids := index.probe(ids, self.ids)) is not None:
                return existing_ids
            return ride_ids(target.join(F.broadcast(ids), "ride_id", "left_semi"))
        return (
            index.look_up(ids)
            if index
            else ids.join(ride_ids(target), "ride_id", "left_semi")
        )

    def join(self, delivery: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join the delivery to a narrow lookup table with at most one row for each of the delivery's ids."""
        if self.is_small:
            return delivery.join(F.broadcast(lookup), "ride_id", how)
        return skew_join(
            delivery,
            lookup,
            ["ride_id"],
            how,
            find_hot_keys_from_counts(self.per_id, ["ride_id"], self.rows),
        )


def count_rows_per_id(
    delivery: DataFrame, scratch: ScratchDir | None, *extra_aggs: Column
) -> IdCounts:
    """Compute the row count and any `extra_aggs` per ride id in one pass over the delivery."""
    counts = delivery.groupBy("ride_id").agg(F.count("*").alias("rows"), *extra_aggs)
    per_id = (scratch or ScratchDir(delivery.sparkSession)).keep(counts)
    totals = per_id.agg(
        F.count("ride_id"),
        F.sum(F.octet_length("ride_id") + _BYTES_PER_ENTRY),
        F.sum("rows"),
    ).first()
    return IdCounts(per_id, *(total or 0 for total in totals))


def ride_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null ride ids."""
    return trips.select("ride_id").filter(F.col("ride_id").isNotNull()).distinct()


def find_existing_ids(
    source: DataFrame, target: DataFrame, index: IdIndex | None = None
) -> DataFrame:
    """Return the distinct ride ids in `source` that already exist in `target`.

    The table is much larger than a micro-batch or a small monthly delivery. After a size check, their ids are looked
    up in `index`, or else broadcast to a scan of the target ids. The ids of a larger delivery are shuffled to the
    index; without one, only the id columns of both sides are shuffled, once each.
    """
    return count_rows_per_id(source, None).known(target, index)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on all 13 trip columns, treating nulls as equal."""
    return project_trips(trips).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's number of occurrences as `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def unseen_rides(
    source: DataFrame,
    target: DataFrame,
    index: IdIndex | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return the source rows, unchanged, whose ride id is null or absent from `target`."""
    id_counts = count_rows_per_id(source, scratch)
    return id_counts.join(source, id_counts.known(target, index), "left_anti").select(
        *source.columns
    )


def find_new_rides(
    source: DataFrame,
    target: DataFrame,
    index: IdIndex | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return the rows to insert for one delivery. Deduplicating after the join reuses the join's shuffle, if any."""
    return deduplicate_trips(
        unseen_rides(project_trips(source), target, index, scratch)
    )


def find_new_rides_in_order(
    deliveries: DataFrame,
    target: DataFrame,
    order_col: str,
    index: IdIndex | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Find, in one pass, the rows that merging several deliveries sequentially would insert.

    `order_col` identifies and orders the deliveries, and is kept in the result. Each id keeps the distinct rows
    of its first delivery, and a row with a null id is inserted once per delivery that contains it.
    """
    trips = deliveries.select(*TRIP_COLUMNS, order_col)
    id_counts = count_rows_per_id(trips, scratch, F.min(order_col).alias("_first"))
    new_ids = id_counts.per_id.select("ride_id", "_first").join(
        id_counts.known(target, index), "ride_id", "left_anti"
    )
    joined = id_counts.join(trips, new_ids, "left")
    return (
        joined.filter(F.col("ride_id").isNull() | (F.col(order_col) == F.col("_first")))
        .drop("_first")
        .distinct()
    )


def get_latest_versions(
    deliveries: DataFrame, order_col: str, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return the distinct rows from the latest delivery of each non-null ride id.

    A row with a unique id is already the latest version. So id hashes are counted first, and only the rows
    whose id may be duplicated are shuffled and compared.
    """
    trips = deliveries.filter(
        F.col("ride_id").isNotNull() & F.col(order_col).isNotNull()
    ).select(*TRIP_COLUMNS, order_col)
    id_hash = F.xxhash64("ride_id")
    duplicate_hashes = (
        trips.groupBy(id_hash.alias("hash"))
        .count()
        .filter(F.col("count") > 1)
        .select("hash")
    )
    candidates, unique_trips = split_by_bloom_filter(
        trips,
        [id_hash],
        duplicate_hashes,
        scratch or ScratchDir(deliveries.sparkSession),
    )
    last_delivery = candidates.groupBy("ride_id").agg(F.max(order_col).alias("_last"))
    latest = skew_join(candidates, last_delivery, ["ride_id"]).filter(
        F.col(order_col) >= F.col("_last")
    )
    return deduplicate_trips(latest).unionByName(project_trips(unique_trips))


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return the rows of `left` with no null-safe match in `right` on `columns`. Deduplicate both sides first."""
    renamed = right.select(*(F.col(name).alias(f"_other_{name}") for name in columns))
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in columns)
    )
    return left.join(renamed, join_condition, "left_anti")
