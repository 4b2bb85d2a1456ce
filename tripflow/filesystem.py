"""File system utilities for shared storage (HDFS, object stores, mounted disks). Does not read or write trip data."""

import re
import time
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created and populated by this process. The library never deletes any others.
_made_here: set[str] = set()


class FolderSize(NamedTuple):
    files: int
    size_bytes: int


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        apache = spark._jvm.org.apache
        self._path = apache.hadoop.fs.Path
        self._paths_of = apache.hadoop.fs.FileUtil.stat2Paths
        self._printed = apache.commons.lang3.ArrayUtils.toString
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the path as a fully qualified URI, which is unambiguous across machines."""
        return self._fs.makeQualified(self._path(path)).toString()

    def resolve(self, path: str) -> str:
        """Resolve mounts and symlinks in a path, or in its nearest existing ancestor if it does not exist yet."""
        current = self._fs.makeQualified(self._path(path))
        while not self._fs.exists(current) and not current.isRoot():
            current = current.getParent()
        return self._fs.resolvePath(current).toString()

    def offers(self, path: str, capability: str) -> bool:
        return self._fs.hasPathCapability(self._path(path), capability)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def age(self, path: str) -> float:
        """Return the number of seconds since the path was last modified."""
        return (
            time.time()
            - self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        return (
            self._relative(self._fs.listStatus(self._path(folder)), folder)
            if self.exists(folder)
            else []
        )

    def highest_number(self, folder: str) -> int:
        """Return the largest numeric entry name in a folder, or 0 if there is none."""
        return max(
            (int(name) for name in self.names(folder) if name.isdigit()), default=0
        )

    def nested_names(self, folder: str) -> list[tuple[str, str]]:
        """Return (subfolder name, entry name) pairs for the contents of each direct subfolder."""
        statuses = self._fs.globStatus(self._path(f"{glob_literal(folder)}/*/*"))
        return [tuple(path.split("/")) for path in self._relative(statuses, folder)]

    def empty_files(self, folder: str, pattern: str) -> list[tuple[str, int]]:
        """Return the path and modification time (epoch milliseconds) of each matching zero-byte file in a folder."""
        statuses = (
            self._fs.globStatus(self._path(f"{glob_literal(folder)}/{pattern}")) or ()
        )
        # Inspecting each status takes several Py4J calls, so first check whether any has zero length.
        if not statuses or "length=0;" not in self._printed(statuses):
            return []
        empty_statuses = (
            status for status in statuses if not status.getLen() and status.isFile()
        )
        return [
            (status.getPath().toString(), status.getModificationTime())
            for status in empty_statuses
        ]

    def size(self, folder: str) -> FolderSize:
        summary = self._fs.getContentSummary(self._path(folder))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"cannot create {folder}")

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def claim(self, folder: str, token: str) -> bool:
        """Atomically create a folder, if absent, with `token` in its `note` file. Only one concurrent run succeeds.

        Uses a rename because not every file system supports exclusive file creation, while none lets a rename
        overwrite a non-empty folder. The token must be unique to this run.
        """
        temp_folder = f"{folder.rpartition('/')[0]}/_{uuid4().hex}"
        self.write_text(f"{temp_folder}/note", token)
        try:
            self.rename(temp_folder, folder)
        except OSError:
            if not self.exists(folder):
                raise
        return self.read_text(f"{folder}/note") == token

    def note_as_made(self, folder: str) -> None:
        """Mark a folder and all its current and future contents as owned by this process."""
        _made_here.add(folder)

    def was_made_here(self, folder: str) -> bool:
        return folder in _made_here

    def remove_if_made_here(self, folder: str) -> bool:
        return self.was_made_here(folder) and self._fs.delete(self._path(folder), True)

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _relative(self, statuses, folder: str) -> list[str]:
        """Return sorted paths relative to `folder`. Parses the JVM's {a,b} string to avoid six Py4J calls per entry."""
        joined_paths = self._printed(self._paths_of(statuses))[1:-1]
        paths = f",{joined_paths}".split(f",{self.qualify(folder)}/")[1:]
        if len(paths) != len(statuses):
            raise OSError(f"cannot make sense of the listing of {folder}")
        return sorted(paths)


class WorkFolder(FileSystem):
    """A temporary folder with a unique random name.

    When used as a context manager, it is removed on success and kept for recovery on failure.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = self.qualify(f"{parent}/{uuid4().hex}")
        self.note_as_made(self.path)

    def remove(self) -> None:
        self.remove_if_made_here(self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.remove()
