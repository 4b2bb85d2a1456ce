"""Shuffle set members in packed binary rows that stay large regardless of the bucket count.

Partitioning directly into millions of buckets would make a task send a single entry to each. Instead, the bucket id
is split into digits and each shuffle stage sets one of them, as in a butterfly network. A task then writes at most
`FAN_OUT` packed rows at a time, and entries stay evenly distributed across the intermediate buckets.

Each stage shuffles 8 bytes per entry, plus 16 bytes for each set referenced in a packed row.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import run_starts

FAN_OUT = 512
FINGERPRINT_DTYPE = np.dtype([("head", "<u8"), ("tail", "<u4"), ("size", "<u4")])
PACKED_ENTRIES_SCHEMA = "bucket long, fingerprints binary, members binary"

# Marks the first member of each set within a packed row. Member values must leave this bit unset.
_SET_START_FLAG = np.uint64(1 << 62)


class SetEntries(NamedTuple):
    """Set membership entries. `owners` holds the index of each member's set in the distinct `fingerprints`."""

    fingerprints: np.ndarray
    owners: np.ndarray
    members: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return self._replace(owners=self.owners[indexer], members=self.members[indexer])

    def distinct(self) -> Self:
        """Return the deduplicated entries, sorted by set index and then by member."""
        sorted_entries = self.take(np.lexsort((self.members, self.owners)))
        return sorted_entries.take(
            run_starts(sorted_entries.owners) | run_starts(sorted_entries.members)
        )


class ShuffleStage(NamedTuple):
    """A shuffle stage that sets the bucket id digit with place value `stride`, leaving the other digits unchanged."""

    fan_out: int
    stride: int
    buckets: int

    def send(
        self, entries: SetEntries, origin: int, targets: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into rows routed from bucket `origin` one digit closer to `targets`, both modulo `buckets`.

        A set's fingerprint is written once per packed row if its entries are contiguous.
        """
        digits = (targets // self.stride % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(digits, kind="stable")
        digits, (fingerprints, set_indices, members) = digits[order], entries.take(
            order
        )
        is_row_start = run_starts(digits)
        set_starts = np.flatnonzero(is_row_start | run_starts(set_indices))
        members[set_starts] |= _SET_START_FLAG

        bounds = np.append(np.flatnonzero(is_row_start), len(members))
        base_bucket = (
            origin % self.buckets - origin // self.stride % self.fan_out * self.stride
        )
        return pa.record_batch(
            {
                "bucket": base_bucket
                + digits[is_row_start].astype(np.int64) * self.stride,
                "fingerprints": _slice_to_binary_array(
                    fingerprints[set_indices[set_starts]],
                    np.searchsorted(set_starts, bounds),
                ),
                "members": _slice_to_binary_array(members, bounds),
            }
        )


def plan_shuffle_stages(min_buckets: int) -> list[ShuffleStage]:
    """Plan the fewest stages needed to route between any two of at least `min_buckets` buckets."""
    n_stages = 1
    while FAN_OUT**n_stages < min_buckets:
        n_stages += 1
    fan_out = min(FAN_OUT, math.ceil(min_buckets ** (1 / n_stages)))
    return [
        ShuffleStage(fan_out, fan_out**digit, fan_out**n_stages)
        for digit in range(n_stages)
    ]


def unpack_entries(packed_rows: pa.Table) -> tuple[SetEntries, int]:
    """Decode one bucket's packed rows and return the entries and the bucket id."""
    fingerprint_bytes, member_bytes = (
        b"".join(packed_rows[column].to_pylist())
        for column in ("fingerprints", "members")
    )
    encoded = pa.Array.from_buffers(
        pa.binary(16),
        len(fingerprint_bytes) // 16,
        [None, pa.py_buffer(fingerprint_bytes)],
    ).dictionary_encode()
    fingerprints = np.frombuffer(
        encoded.dictionary.buffers()[1], FINGERPRINT_DTYPE, len(encoded.dictionary)
    )
    members = np.frombuffer(member_bytes, np.uint64)
    counts = np.diff(np.flatnonzero(members & _SET_START_FLAG), append=len(members))
    entries = SetEntries(
        fingerprints,
        np.repeat(encoded.indices.to_numpy(), counts),
        members & ~_SET_START_FLAG,
    )
    return entries, packed_rows["bucket"][0].as_py()


def _slice_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per slice of `values` between consecutive `bounds`."""
    byte_bounds = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, byte_bounds, pa.py_buffer(values.view(np.uint8))],
    )
