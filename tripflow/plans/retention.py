"""Clean up obsolete files left by loads, corrections and compactions.

Three kinds of data become obsolete: replaced partitions, uncommitted output from failed jobs, and change feed entries
that every reader has consumed. None is read again, so expiry is safe to interrupt or rerun.

The library only deletes data written by the current process. Anything older is reported with its size, to be removed
by a storage lifecycle policy or an operator.
"""

import logging
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.change_feed import ChangeFeed
from tripflow.sources.folder import DRAFTS, RETIRED, JournaledFolder
from tripflow.sources.trip_table import DAY_COLUMN, TripTable
from tripflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("kind", pa.string()),
        ("size_bytes", pa.int64()),
        ("freed", pa.bool_()),
    ]
)


class Backlog(NamedTuple):
    """A reader's last consumed version, and the number and size of its pending changes."""

    reader: str
    version: int
    changes: int
    size_bytes: int


def expire_history(warehouse: Warehouse, keep: timedelta = timedelta(0)) -> DataFrame:
    """Expire obsolete directories older than `keep`, reporting each one's size and whether it was deleted (`freed`).

    Each table's write lease is acquired first, which completes any interrupted commit and excludes in-progress writes.
    """
    files, entries = warehouse.files, []
    for location in warehouse.journaled_locations():
        folder = JournaledFolder(warehouse.spark, location)
        with folder.writing():
            for kind, path in _find_obsolete_paths(folder):
                if not keep or files.age(path) >= keep.total_seconds():
                    entry = {
                        "path": path,
                        "kind": kind,
                        "size_bytes": files.size(path).size_bytes,
                    }
                    entries.append({**entry, "freed": files.remove_if_made_here(path)})
    freed_bytes, remaining_bytes = (
        sum(row["size_bytes"] for row in entries if row["freed"] == freed)
        for freed in (True, False)
    )
    logger.info(
        "freed %d bytes; %d bytes that earlier runs wrote can be deleted too",
        freed_bytes,
        remaining_bytes,
    )
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(entries, _REPORT_SCHEMA)
    )


def trim_feed(warehouse: Warehouse) -> None:
    """Delete change feed entries written by this process and consumed by every reader. Safe to run during a load."""
    for path in warehouse.change_feed.taken():
        warehouse.files.remove_if_made_here(path)


def get_reader_backlogs(warehouse: Warehouse) -> list[Backlog]:
    """Return each trip table reader's backlog of unconsumed changes, slowest first. Safe to run during a load."""
    feed = warehouse.change_feed
    sizes, backlogs = feed.sizes(), []
    for reader, consumed_version in feed.readers().items():
        pending_sizes = [
            size for version, size in sizes.items() if version > consumed_version
        ]
        backlogs.append(
            Backlog(reader, consumed_version, len(pending_sizes), sum(pending_sizes))
        )
    return sorted(backlogs, key=lambda backlog: (backlog.version, backlog.reader))


def unregister_reader(warehouse: Warehouse, reader: str) -> None:
    """Unregister a reader so that its backlog can expire. If it runs again, it restarts from a full table scan."""
    folder = JournaledFolder(warehouse.spark, warehouse.trip_location)
    with folder.writing():
        warehouse.change_feed.release(reader, folder.version)


def storage_by_day(table: TripTable) -> DataFrame:
    """Return daily trip counts, along with the total size of the table's live files and of its whole directory."""
    live_bytes = sum(size.size_bytes for size in table.sizes().values())
    sizes = {
        "live_bytes": live_bytes,
        "kept_bytes": table.folder.files.size(table.folder.path).size_bytes,
    }
    daily_counts = table.stored().groupBy(DAY_COLUMN).agg(F.count("*").alias("trips"))
    return daily_counts.withColumns(
        {name: F.lit(size).cast("long") for name, size in sizes.items()}
    )


def _find_obsolete_paths(folder: JournaledFolder) -> Iterator[tuple[str, str]]:
    for kind, parent in (
        ("replaced", f"{folder.path}/{RETIRED}"),
        ("abandoned_draft", f"{folder.path}/{DRAFTS}"),
    ):
        yield from ((kind, f"{parent}/{name}") for name in folder.files.names(parent))
    yield from (
        ("taken_changes", path)
        for path in ChangeFeed(folder.spark, folder.path, folder.files).taken()
    )
