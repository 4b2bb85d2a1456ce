"""Build word shingle sets and find the shingles that each set shares with other sets.

Shingles are 62-bit hashes. A set is identified by a 16-byte `fingerprint`, a content hash followed by the set size,
so exact duplicates of a text map to a single set up front.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripflow.llm.arrays import (
    offsets,
    run_starts,
    splitmix64_hash,
    text_bytes,
    slice_text_batches,
)
from tripflow.llm.columns import row_key, sanitize_text
from tripflow.llm.parcels import (
    FAN_OUT,
    FINGERPRINT_DTYPE,
    PACKED_ENTRIES_SCHEMA,
    SetEntries,
    ShuffleStage,
    plan_shuffle_stages,
    unpack_entries,
)
from tripflow.llm.tables import get_shuffle_partitions

# Approximate number of shingles that a task packs per batch, and that each shuffle bucket holds.
PACKED_SHINGLES = 800_000
BUCKET_SHINGLES = 2_500_000

# The high bit of a packed shingle flags it as already known to be shared.
_SHARED_FLAG = np.uint64(1 << 63)
# Words up to this length are hashed in vectorised 8-byte chunks; the rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint_documents(documents: DataFrame, width: int) -> DataFrame:
    """Return each document's `key` (see `row_key`) with the `fingerprint` and `n_shingles` of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            fingerprints = pa.array(map(_fingerprint, sets), pa.binary())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": fingerprints,
                    "n_shingles": list(map(len, sets)),
                }
            )

    keyed_df = documents.select(row_key().alias("key"), sanitize_text().alias("text"))
    key_type = keyed_df.schema["key"].dataType.simpleString()
    return keyed_df.mapInArrow(
        fingerprint_batches, f"key {key_type}, fingerprint binary, n_shingles long"
    )


def find_shared_shingles(
    documents: DataFrame, width: int, total_shingles: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return `fingerprint`, `size` and `shared` for distinct sets with at least `min_shared_ratio` in other sets.

    Packed shingles are shuffled by value, and the shared ones are then shuffled by set. To avoid skew, each batch and
    each intermediate bucket routes only one entry per shingle by value, however frequent it is. The other entries are
    already known to be shared, and are salted across all buckets.
    """
    min_buckets = min(get_shuffle_partitions(documents.sparkSession), FAN_OUT)
    first_hop, *remaining_hops = plan_shuffle_stages(
        max(min_buckets, -(-total_shingles // BUCKET_SHINGLES))
    )
    texts = documents.select(sanitize_text().alias("text"))
    batch_size = PACKED_SHINGLES
    packed_df = texts.mapInArrow(
        lambda batches: _pack_texts(batches, width, batch_size, first_hop),
        PACKED_ENTRIES_SCHEMA,
    )
    for hop in remaining_hops:
        packed_df = _run_shuffle_stage(
            packed_df, SetEntries.distinct, _partition_by_shingle, hop
        )
    packed_df = _run_shuffle_stage(
        packed_df, _drop_unshared_shingles, _partition_by_set, first_hop
    )
    for hop in remaining_hops:
        packed_df = _run_shuffle_stage(
            packed_df, SetEntries.distinct, _partition_by_set, hop
        )
    return packed_df.groupBy("bucket").applyInArrow(
        lambda bucket_table: _aggregate_shared_sets(bucket_table, min_shared_ratio),
        "fingerprint binary, size long, shared array<long>",
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's sorted distinct shingles. Fewer than `width` words form one shingle."""
    hashes, bounds = _hash_words(pc.ascii_lower(texts))
    padded_hashes = np.insert(hashes, np.repeat(bounds[1:], width), 0)
    shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles += padded_hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    shingles >>= 2
    starts = bounds[:-1] + width * np.arange(len(texts))
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [members[run_starts(members)] for members in sorted_shingles]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word hashes, plus each text's start offset and the final end offset."""
    data, bounds = text_bytes(texts)
    data = np.concatenate(
        [np.insert(data, bounds, ord(" ")), np.full(8, ord(" "), np.uint8)]
    )
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[0::2]
    lengths = word_bounds[1::2] - word_bounds[0::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending_idx = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        chunks = (
            uint64_windows[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending_idx] - offset, 8)]
        )
        hashes[pending_idx] = splitmix64_hash(hashes[pending_idx] ^ chunks)
        pending_idx = np.flatnonzero(lengths > offset + 8)
    for word_idx in pending_idx.tolist():
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.searchsorted(starts, bounds + np.arange(len(bounds)))


def _fingerprint(members: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(members.tobytes())[:12] + len(members).to_bytes(
        4, "little"
    )


def _pack_texts(
    batches: Iterator[pa.RecordBatch], width: int, batch_size: int, hop: ShuffleStage
) -> Iterator[pa.RecordBatch]:
    buffered_sets: dict[bytes, np.ndarray] = {}
    for batch in slice_text_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        buffered_sets.update(
            (_fingerprint(members), members) for members in sets if len(members)
        )
        if sum(map(len, buffered_sets.values())) >= batch_size:
            yield _pack_sets(buffered_sets, hop)
            buffered_sets = {}
    if buffered_sets:
        yield _pack_sets(buffered_sets, hop)


def _pack_sets(sets: dict[bytes, np.ndarray], hop: ShuffleStage) -> pa.RecordBatch:
    """Pack a batch of shingle sets for the first shuffle stage.

    The origin bucket is a hash of the content and partition id. This spreads batches across buckets, including
    identical batches from different tasks, and is deterministic across task retries.
    """
    fingerprint_bytes = b"".join(sets)
    fingerprints = np.frombuffer(fingerprint_bytes, FINGERPRINT_DTYPE)
    set_idx = np.repeat(np.arange(len(sets), dtype=np.int32), fingerprints["size"])
    origin = xxhash.xxh3_64_intdigest(
        fingerprint_bytes, seed=TaskContext.get().partitionId()
    )
    return _partition_by_shingle(
        SetEntries(fingerprints, set_idx, np.concatenate(list(sets.values()))),
        origin,
        hop,
    )


def _run_shuffle_stage(
    packed_df: DataFrame,
    filter_fn: Callable[[SetEntries], SetEntries],
    partition_fn: Callable[[SetEntries, int, ShuffleStage], pa.RecordBatch],
    hop: ShuffleStage,
) -> DataFrame:
    """Group packed entries by bucket, apply `filter_fn`, and assign their next buckets with `partition_fn`."""

    def process_bucket(bucket_table: pa.Table) -> pa.Table:
        entries, bucket = unpack_entries(bucket_table)
        return pa.table(partition_fn(filter_fn(entries), bucket, hop))

    return packed_df.groupBy("bucket").applyInArrow(
        process_bucket, PACKED_ENTRIES_SCHEMA
    )


def _partition_by_shingle(
    entries: SetEntries, origin: int, hop: ShuffleStage
) -> pa.RecordBatch:
    """Partition entries by shingle. Entries are distinct, so repeated shingles are shared and are flagged in place."""
    partition_keys = entries.members & ~_SHARED_FLAG
    dup_idx, prev_idx = _find_duplicate_indices(partition_keys)
    partition_keys[dup_idx] = splitmix64_hash(
        partition_keys[dup_idx] ^ entries.fingerprints["head"][entries.owners[dup_idx]]
    )
    entries.members[dup_idx] |= _SHARED_FLAG
    entries.members[prev_idx] |= _SHARED_FLAG
    return hop.send(entries, origin, partition_keys)


def _partition_by_set(
    entries: SetEntries, origin: int, hop: ShuffleStage
) -> pa.RecordBatch:
    return hop.send(entries, origin, entries.fingerprints["head"][entries.owners])


def _drop_unshared_shingles(entries: SetEntries) -> SetEntries:
    """Keep only shingles that occur in at least two distinct sets."""
    shingles = entries.members & ~_SHARED_FLAG
    is_shared = entries.members >= _SHARED_FLAG
    dup_idx, prev_idx = _find_duplicate_indices(shingles)
    # The same set can arrive from several batches, so a repeated shingle is shared only if its sets differ.
    group_ids = np.cumsum(run_starts(shingles[dup_idx]))
    in_multiple_sets = (
        np.bincount(group_ids, entries.owners[dup_idx] != entries.owners[prev_idx])[
            group_ids
        ]
        > 0
    )
    is_shared[dup_idx[in_multiple_sets]] = is_shared[prev_idx[in_multiple_sets]] = True
    return entries._replace(members=shingles).take(is_shared).distinct()


def _find_duplicate_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all but one occurrence of each value, and of their predecessors, in value order."""
    order = np.argsort(values)
    dup_positions = np.flatnonzero(~run_starts(values[order]))
    return order[dup_positions], order[dup_positions - 1]


def _aggregate_shared_sets(
    bucket_table: pa.Table, min_shared_ratio: Fraction
) -> pa.Table:
    fingerprints, set_idx, shingles = unpack_entries(bucket_table)[0].distinct()
    shared_counts = np.bincount(set_idx)
    set_sizes = fingerprints["size"].astype(np.int64)
    shared_lists = pa.ListArray.from_arrays(
        offsets(shared_counts).astype(np.int32), shingles.astype(np.int64)
    )
    fingerprint_bytes = pa.array(
        [fingerprint.tobytes() for fingerprint in fingerprints], pa.binary()
    )
    sets = pa.table(
        {"fingerprint": fingerprint_bytes, "size": set_sizes, "shared": shared_lists}
    )
    return sets.filter(
        shared_counts * min_shared_ratio.denominator
        >= set_sizes * min_shared_ratio.numerator
    )
