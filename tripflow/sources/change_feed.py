"""Change data feed for the trip table, retained for its downstream readers.

    <table>/_changes/<version>-<id>/       rows inserted (`sign` 1) and deleted (`sign` -1) by the commit
    <table>/_readers/<name>/<version>/     each reader's offset; a `released` marker means it was deregistered

An update is a delete of the old row plus an insert of the new one, so any sum over the table can be maintained
incrementally from the signed rows. Compaction changes no rows and writes no entry. Nothing is retained when there are
no readers, and a new reader bootstraps from the table itself, so the feed only holds unconsumed changes.
"""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import FileSystem, glob_literal
from tripflow.schema import TRIP_SCHEMA, project_trips
from tripflow.scratch import write_and_read
from tripflow.sources.journal import Journal

SIGN_COLUMN = "sign"

_CHANGES, _READERS = "_changes", "_readers"


class UnknownReaderError(LookupError):
    """Raised when no reader with the given name is registered on the table."""


def to_change_rows(
    added_df: DataFrame, removed_df: DataFrame | None = None
) -> DataFrame:
    """Convert added and removed trips to signed change feed rows."""
    inserts = project_trips(added_df).withColumn(SIGN_COLUMN, F.lit(1))
    return (
        inserts
        if removed_df is None
        else inserts.unionByName(
            project_trips(removed_df).withColumn(SIGN_COLUMN, F.lit(-1))
        )
    )


class ChangeFeed:
    """A table's change feed. Reads and acknowledgements need no lease, so they can run concurrently with a load."""

    def __init__(
        self, spark: SparkSession, location: str, fs: FileSystem | None = None
    ):
        self._spark = spark
        self._files = fs or FileSystem(spark, location)
        self._location = self._files.qualify(location)

    def readers(self) -> dict[str, int]:
        """Return the last acknowledged version of each reader that has not been released."""
        folder = f"{self._location}/{_READERS}"
        offsets = (
            (name, self._files.highest_number(f"{folder}/{name}"))
            for name in self._files.names(folder)
        )
        return {
            name: offset
            for name, offset in offsets
            if not self._files.exists(f"{folder}/{name}/{offset}/released")
        }

    def release(self, reader: str, version: int) -> None:
        """Stop retaining changes for a reader. The caller must hold the table's lease and pass its current `version`.

        The marker is written at that version, so a late acknowledgement of an earlier one cannot reactivate the reader.
        """
        if (offset := self.readers().get(reader)) is None:
            raise UnknownReaderError(
                f"{self._location} keeps no changes for a reader named {reader!r}"
            )
        self._files.make_folder(
            f"{self._location}/{_READERS}/{reader}/{max(version, offset)}/released"
        )

    def sizes(self) -> dict[int, int]:
        """Return the number of bytes retained for each version."""
        return {
            version: self._files.size(path).size_bytes
            for version, path in self._entries()
        }

    def record(self, changes_df: DataFrame, staging_path: str, version: int) -> None:
        """Write signed rows to a commit's staging folder, so the data and its feed entry are published together."""
        entry = f"{_CHANGES}/{version}-{uuid4().hex}"
        write_and_read(changes_df, f"{staging_path}/{entry}")
        self._files.note_as_made(f"{self._location}/{entry}")

    def read(self, after: int) -> tuple[DataFrame | None, int]:
        """Return the signed rows committed after the given version (None if there are none) and the new offset."""
        latest_version = Journal(self._files, self._location).latest_finished()
        unread_paths = {
            version: path
            for version, path in self._entries()
            if after < version <= latest_version
        }
        if not unread_paths:
            return None, after
        reader = self._spark.read.schema(
            f"{TRIP_SCHEMA.toDDL()}, {SIGN_COLUMN} INT"
        ).option("ignoreMissingFiles", False)
        return reader.parquet(*map(glob_literal, unread_paths.values())), max(
            unread_paths
        )

    def acknowledge(self, reader: str, version: int) -> None:
        """Record that a reader has durably processed all changes up to `version`."""
        self._files.make_folder(f"{self._location}/{_READERS}/{reader}/{version}")

    def taken(self) -> list[str]:
        """Return the folders of the changes that every active reader has consumed."""
        entries = list(self._entries())
        offsets = self.readers().values()
        return [
            path
            for version, path in entries
            if all(version <= offset for offset in offsets)
        ]

    def _entries(self) -> Iterator[tuple[int, str]]:
        folder = f"{self._location}/{_CHANGES}"
        return (
            (int(name.partition("-")[0]), f"{folder}/{name}")
            for name in self._files.names(folder)
        )
