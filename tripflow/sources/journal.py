"""A versioned commit log for a folder. Writers use it to detect conflicts, and readers to avoid partial changes.

    <folder>/_journal/changes/<version>/note        the commit's renames and change IDs
    <folder>/_journal/changes/<version>/finished    marker created once all renames are applied

The journal does not track which files belong to a table. Any engine can find those by listing the folder.
"""

import json
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripflow.filesystem import FileSystem

# Backoff delays, in seconds, between attempts to read a folder that is being changed.
READER_PAUSES = (0.1, 0.2, 0.5, 1, 2, 4, 8, 15)


class ChangeInProgressError(RuntimeError):
    """Raised when a change is partially applied, so neither the old nor the new snapshot can be read."""


class JournalEntry(NamedTuple):
    """A commit record: the source draft, the ordered renames, and the change IDs to mark as applied.

    Paths are relative to the folder, so a writer that accesses it through a different URI can complete the change.
    """

    draft: str
    renames: list[tuple[str, str]]
    changes: list[str]


class Journal:
    def __init__(self, fs: FileSystem, folder: str):
        self._files, self._folder = fs, folder
        self._entries = f"{folder}/_journal/changes"

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none. Only this version can be unfinished."""
        return self._files.highest_number(self._entries)

    def latest_finished(self) -> int:
        version = self.latest()
        return version if self.is_finished(version) else version - 1

    def is_finished(self, version: int) -> bool:
        return version == 0 or self._files.exists(f"{self._entries}/{version}/finished")

    def note(self, version: int) -> JournalEntry:
        return JournalEntry(
            **json.loads(self._files.read_text(f"{self._entries}/{version}/note"))
        )

    def commit(self, version: int, entry: JournalEntry) -> bool:
        """Commit an entry, or return False if the version is taken. A committed change is guaranteed to complete."""
        return self._files.claim(
            f"{self._entries}/{version}", json.dumps(entry._asdict())
        )

    def finish(self, version: int) -> None:
        self._files.make_folder(f"{self._entries}/{version}/finished")

    def on_display(self) -> int | None:
        """Return the version currently visible in the folder, or None if a change may be partially applied."""
        version = self.latest()
        if self.is_finished(version) or not (renames := self.note(version).renames):
            return version
        (_, first_target), (last_source, _) = renames[0], renames[-1]
        first_rename_done = self._files.exists(f"{self._folder}/{first_target}")
        last_rename_done = not self._files.exists(f"{self._folder}/{last_source}")
        if self.is_finished(version) or first_rename_done != last_rename_done:
            return None
        return version if last_rename_done else version - 1


def read_consistent_snapshot(
    spark: SparkSession, path: str, read: Callable[[], DataFrame]
) -> DataFrame:
    """Retry `read` until it lists the folder without a concurrent rename. Acquires no lease and writes nothing.

    The result is the snapshot from either before or after a change. If a later change replaces a listed file, the scan
    fails on the missing file. Raises `ChangeInProgressError` if no attempt sees a consistent snapshot.
    """
    fs = FileSystem(spark, path)
    if not fs.is_folder(path):
        return read()
    journal = Journal(fs, path)
    for delay in (0, *READER_PAUSES):
        time.sleep(delay)
        if (version := journal.on_display()) is None:
            continue
        try:
            df = read()
        except Exception:
            if journal.on_display() == version:
                raise
        else:
            if journal.on_display() == version:
                return df
    raise ChangeInProgressError(
        f"{path} is in the middle of change {journal.latest()}; if that has stopped, the next writer will complete it"
    )
