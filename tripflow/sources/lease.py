"""A write lease on a folder, coordinating writers through shared storage alone.

    <folder>/_journal/writers/<epoch>/note        identifies the lease holder
    <folder>/_journal/writers/<epoch>/alive       heartbeat, rewritten while the lease is held
    <folder>/_journal/writers/<epoch>/released    marker created on release

The lease keeps a concurrent writer from doing work it could not commit. Correctness depends on neither the lease nor
any clock: the journal rejects changes prepared from stale state.
"""

import logging
import threading
import time
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tripflow.filesystem import FileSystem

logger = logging.getLogger(__name__)

# How long a lease lasts without a heartbeat, and how long a writer waits to acquire one.
LEASE_SECONDS_KEY = "spark.tripflow.lease.seconds"
WAIT_SECONDS_KEY = "spark.tripflow.lease.waitSeconds"

_DEFAULT_LEASE_SECONDS = "120"
_RENEWALS_PER_LEASE = 4
_POLL_SECONDS = 0.5


class WriteConflictError(RuntimeError):
    """Another writer is modifying the folder, or has modified it since it was read. This writer changed nothing."""


class Lease:
    """A reentrant context manager that holds a folder's write lease and renews it in the background."""

    def __init__(self, spark: SparkSession, fs: FileSystem, folder: str):
        self._spark = spark
        self._files = fs
        self._folder = folder
        self._turns = f"{folder}/_journal/writers"
        self._turn = self._depth = 0
        self._released = threading.Event()

    @property
    def is_held(self) -> bool:
        return self._depth > 0

    def confirm(self) -> None:
        """Raise `WriteConflictError` if the lease expired and another writer acquired it."""
        if self._files.exists(f"{self._turns}/{self._turn + 1}"):
            raise WriteConflictError(
                f"{self._folder} was taken over by {self._holder(self._turn + 1)}"
            )

    def __enter__(self) -> Self:
        if not self.is_held:
            lease_seconds = float(
                self._spark.conf.get(LEASE_SECONDS_KEY, _DEFAULT_LEASE_SECONDS)
            )
            self._turn, self._released = (
                self._take_turn(lease_seconds),
                threading.Event(),
            )
            renew_args = (
                self._turn,
                self._released,
                lease_seconds / _RENEWALS_PER_LEASE,
            )
            threading.Thread(target=self._renew, args=renew_args, daemon=True).start()
        self._depth += 1
        return self

    def __exit__(self, *_) -> None:
        self._depth -= 1
        if not self.is_held:
            self._released.set()
            self._files.make_folder(f"{self._turns}/{self._turn}/released")

    def _take_turn(self, lease_seconds: float) -> int:
        deadline = time.monotonic() + float(self._spark.conf.get(WAIT_SECONDS_KEY, "0"))
        writer_id = f"run {uuid4().hex} of {self._spark.sparkContext.applicationId}"
        while True:
            last_epoch = self._files.highest_number(self._turns)
            if not last_epoch or self._has_ended(last_epoch, lease_seconds):
                if self._files.claim(
                    f"{self._turns}/{last_epoch + 1}",
                    f"{writer_id} since {datetime.now(UTC):%F %T} UTC",
                ):
                    return last_epoch + 1
            elif time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS)
            else:
                raise WriteConflictError(
                    f"{self._folder} is being changed by {self._holder(last_epoch)}; "
                    f"try again when that has finished, or has been dead for {lease_seconds:g} seconds"
                )

    def _has_ended(self, epoch: int, lease_seconds: float) -> bool:
        markers = self._files.names(f"{self._turns}/{epoch}")
        heartbeat_file = "alive" if "alive" in markers else "note"
        return (
            "released" in markers
            or self._files.age(f"{self._turns}/{epoch}/{heartbeat_file}")
            > lease_seconds
        )

    def _holder(self, epoch: int) -> str:
        return self._files.read_text(f"{self._turns}/{epoch}/note")

    def _renew(self, epoch: int, released: threading.Event, interval: float) -> None:
        while not released.wait(interval):
            try:
                self._files.write_text(
                    f"{self._turns}/{epoch}/alive", "", overwrite=True
                )
            except Exception:
                logger.warning(
                    "could not renew the lease on %s; trying again",
                    self._folder,
                    exc_info=True,
                )
