"""A hash-bucketed, sorted index of stored ride IDs, for matching an incoming batch without a full table scan.

A large batch is shuffled to match the buckets, so the index needs no shuffle. A small batch uses point lookups:
Spark prunes to the buckets of its IDs, and Parquet's page index narrows each ID to one candidate page per file.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.merge import ride_ids
from tripflow.scratch import materialize
from tripflow.session import default_settings
from tripflow.sources.dated_table import sql_string_literal
from tripflow.sources.folder import JournaledFolder

# Tables of at least this size are indexed even if all incoming batches are small.
INDEXED_FROM_BYTES = 1 << 30
# Maximum number of IDs for point lookups. They become literals in the query plan; larger batches use a join.
MAX_PROBE_IDS = 50_000
IDS_PER_PAGE = 512

_INDEX_FOLDER_PREFIX = "_ride_ids_in_"
_PAGE_BYTES = 16 * IDS_PER_PAGE
# Parquet checks pages against each IN value only if the list is pushed down as an OR chain, which must not be too deep.
_IDS_PER_LIST, _LISTS_PER_SCAN = 200, 64


class RideIndex:
    """A bucketed table inside a journaled folder, updated in the same commits as the rows it indexes.

    It is built lazily, so a small table with small batches avoids the cost. The bucket count is the number of
    shuffle partitions at build time, and is encoded in the folder name. An ID may appear in several files until
    the index is compacted.
    """

    def __init__(
        self, folder: JournaledFolder, name: str, trips: Callable[[], DataFrame]
    ):
        self._folder = folder
        self._name = name
        self._trips = trips
        self._spark = folder.spark

    def folders(self) -> list[str]:
        """Return a list containing the index folder's name, or an empty list if the index has not been built."""
        return [
            name
            for name in self._folder.files.names(self._folder.path)
            if name.startswith(_INDEX_FOLDER_PREFIX)
        ]

    def look_up(self, ids: DataFrame) -> DataFrame:
        """Return the subset of the distinct `ids` that is already stored. The join shuffles only `ids`."""
        index_df = self._table()
        # The incoming batch is smaller, so make it the build side of the hash join and stream the index.
        bucketed_df = ids.repartition(self._buckets(), "ride_id").hint("shuffle_hash")
        return (
            index_df.select("ride_id")
            .join(bucketed_df, "ride_id", "left_semi")
            .distinct()
        )

    def probe(self, ids: DataFrame, count: int) -> DataFrame | None:
        """Find which of at most `count` distinct IDs are stored, using point lookups.

        Return None if there are too many IDs, the table is small and unindexed, or page skipping would not
        halve the scan.
        """
        fs = self._folder.files
        if count > MAX_PROBE_IDS or not (
            self.folders()
            or fs.size(self._folder.path).size_bytes >= INDEXED_FROM_BYTES
        ):
            return None
        index_df = self._table()
        if 2 * count * _PAGE_BYTES > fs.size(self._location()).size_bytes:
            return None

        # Hex-encode the IDs so arbitrary bytes can be embedded safely as SQL literals.
        ids_by_bucket = (
            ids.groupBy(_bucket_id(self._buckets()))
            .agg(F.collect_list(F.hex("ride_id")))
            .collect()
        )
        predicates = [
            _build_bucket_predicate(bucket, chunk)
            for bucket, hex_ids in ids_by_bucket
            for chunk in _chunk_items(hex_ids, _IDS_PER_LIST)
        ]
        scans = [
            index_df.filter(" OR ".join(chunk))
            for chunk in _chunk_items(predicates, _LISTS_PER_SCAN)
        ]
        with default_settings(
            self._spark,
            {"spark.sql.parquet.pushdown.inFilterThreshold": str(_IDS_PER_LIST)},
        ):
            return materialize(
                ride_ids(reduce(DataFrame.union, scans, index_df.limit(0)))
            )

    def draft_additions(self, trips: DataFrame, draft_path: str) -> None:
        """Stage the trips' ride IDs in a draft of the index folder, without reading the index."""
        self._write(ride_ids(trips), draft_path, self._buckets())

    def compact(self) -> bool:
        """Compact a fragmented index to one file per bucket. Return whether compaction ran."""
        is_fragmented = (
            bool(self.folders())
            and self._folder.files.size(self._location()).files > self._buckets() + 1
        )
        if is_fragmented:
            self._replace(ride_ids(self._table()), self._buckets())
        return is_fragmented

    def unregister(self) -> None:
        """Drop the index from the catalog without deleting its files."""
        if self.folders():
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}_{self._buckets()}")

    def _table(self) -> DataFrame:
        if not self.folders():
            self._replace(
                ride_ids(self._trips()),
                int(self._spark.conf.get("spark.sql.shuffle.partitions")),
            )
        num_buckets = self._buckets()
        table_name = f"{self._name}_{num_buckets}"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} (ride_id STRING, bucket INT) USING parquet CLUSTERED BY (ride_id) "
            f"INTO {num_buckets} BUCKETS LOCATION {sql_string_literal(self._location())}"
        )
        self._spark.catalog.refreshTable(table_name)
        return self._spark.table(table_name)

    def _location(self) -> str:
        return f"{self._folder.path}/{self.folders()[0]}"

    def _buckets(self) -> int:
        return int(self.folders()[0].removeprefix(_INDEX_FOLDER_PREFIX))

    def _replace(self, ids: DataFrame, num_buckets: int) -> None:
        with self._folder.draft() as draft:
            self._write(ids, draft.path, num_buckets)
            self._folder.publish(draft.path, replace=self.folders())

    def _write(self, ids: DataFrame, draft_path: str, num_buckets: int) -> None:
        """Write the IDs via a temporary external table, as bucketing needs `saveAsTable`. Dropping it keeps the files."""
        temp_table = f"{self._name}_{uuid4().hex}"
        parquet_options = {
            "parquet.page.row.count.limit": str(IDS_PER_PAGE),
            "parquet.enable.dictionary#ride_id": "false",
        }
        bucketed_df = ids.repartition(num_buckets, "ride_id").withColumn(
            "bucket", _bucket_id(num_buckets)
        )
        writer = (
            bucketed_df.write.options(**parquet_options)
            .bucketBy(num_buckets, "ride_id")
            .sortBy("ride_id")
        )
        writer.saveAsTable(
            temp_table,
            "parquet",
            path=f"{draft_path}/{_INDEX_FOLDER_PREFIX}{num_buckets}",
        )
        self._spark.sql(f"DROP TABLE {temp_table}")


def _bucket_id(num_buckets: int) -> Column:
    """Compute Spark's bucket for a ride ID. Stored as a column, it lets a lookup skip other buckets' pages."""
    return F.pmod(F.hash("ride_id"), F.lit(num_buckets))


def _build_bucket_predicate(bucket: int, hex_ids: Sequence[str]) -> str:
    literals = ", ".join(f"string(X'{hex_id}')" for hex_id in hex_ids)
    return f"(bucket = {bucket} AND ride_id IN ({literals}))"


def _chunk_items(items: Sequence[str], size: int) -> list[Sequence[str]]:
    return [items[start : start + size] for start in range(0, len(items), size)]
