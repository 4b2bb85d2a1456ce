"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions. The corpus is
range-sorted by that point's Hilbert index, concatenated and split into fixed-length sequences. Only the last sequence
can be short. The sort shuffles a few numbers per document; token ids are shuffled once, to join with their positions.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import offsets, release_memory, run_starts, slice_text_batches
from tripflow.llm.columns import sanitize_text
from tripflow.llm.hilbert import hilbert_keys
from tripflow.llm.tables import stored
from tripflow.llm.tokenizer import Vocabulary, get_worker_tokenizer
from tripflow.scratch import ScratchDir

SEQUENCE_LENGTH = 2048
# Hilbert curve dimensions, bits per dimension, and the number of hashed token features.
DIMENSIONS = 4
BITS = 15
FEATURES = 1 << 14

_SORT_COLUMNS = ("curve_key", "doc_id", "doc_tokens", "ids_hash", "row")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and split them into chunks assigned to numbered sequences.

    Each chunk has `doc_id`, its `start` and `length` in the document, the document's `doc_tokens`, its `sequence_id`
    and `offset` in that sequence, and its `ids` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just `eos_id`, and long text spans several sequences. Ties on the Hilbert key are
    broken by `doc_id`, nulls first. Duplicate rows are all packed. Empty input returns no chunks. Columns other than
    `doc_id` and `text` are ignored.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = np.dtype(
        "<u2" if max(Vocabulary(definition).size - 1, eos_id) < 1 << 16 else "<u4"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from (
            _encode(batch, tokenizer_broadcast.value, eos_id, id_type)
            for batch in slice_text_batches(batches)
        )
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    encoded = texts.mapInArrow(
        encode, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    encoded = stored(
        encoded.withColumns(
            {"ids_hash": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    tokenizer_broadcast.unpersist()

    with_positions = encoded.join(
        _compute_token_offsets(encoded.select(*_SORT_COLUMNS)), "row"
    )
    return with_positions.select("doc_id", "position", "ids").mapInArrow(
        lambda batches: _split_into_pieces(batches, sequence_length, id_type),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, ordered `doc_ids`, and `ids` encoded as in the chunks.

    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded = F.rpad(ids, (4 * length).cast("int"), F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        padded.alias("ids"),
    )


def compute_hilbert_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from concatenated token ids and offsets. Documents must be non-empty."""
    n_docs = len(bounds) - 1
    features = (ids.astype(np.uint32) * np.uint32(2654435761) >> 16) % FEATURES
    doc_feature_keys = np.sort(
        np.repeat(np.arange(n_docs) * FEATURES, np.diff(bounds)) + features
    )
    key_starts = np.flatnonzero(run_starts(doc_feature_keys))
    weights = np.sqrt(np.diff(key_starts, append=len(doc_feature_keys)))
    doc_index, feature_index = np.divmod(doc_feature_keys[key_starts], FEATURES)
    projection = np.random.default_rng(0).standard_normal((DIMENSIONS, FEATURES))
    projected = np.stack(
        [
            np.bincount(doc_index, weights * axis[feature_index], n_docs)
            for axis in projection
        ],
        axis=1,
    )
    # A unit vector's projection is normally distributed, so this sigmoid makes it roughly uniform between 0 and 1.
    coordinates = 1 / (1 + np.exp(-1.7 * projected / np.sqrt(np.diff(bounds))[:, None]))
    return hilbert_keys((coordinates * ((1 << BITS) - 1)).astype(np.int64), BITS)


def _encode(
    batch: pa.RecordBatch, tokenizer_state: dict, eos_id: int, id_type: np.dtype
) -> pa.RecordBatch:
    vocabulary, cache = get_worker_tokenizer(
        tokenizer_state, lambda ids: np.array(ids, id_type).tobytes(), pa.large_binary()
    )
    pretokens, pretoken_bounds = vocabulary.cut(batch["text"])
    encoded_pretokens = cache.look_up(pretokens.dictionary).take(pretokens.indices)
    byte_bounds = np.frombuffer(encoded_pretokens.buffers()[1], np.int64)[
        pretoken_bounds
    ]
    doc_ends = byte_bounds[1:] // id_type.itemsize
    ids = np.insert(
        np.frombuffer(encoded_pretokens.buffers()[2], id_type, doc_ends[-1]),
        doc_ends,
        eos_id,
    )
    bounds = offsets(np.diff(doc_ends, prepend=0) + 1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "curve_key": compute_hilbert_keys(ids, bounds),
            "doc_tokens": np.diff(bounds),
            "ids": pa.array(
                [ids[start:end].tobytes() for start, end in pairwise(bounds.tolist())],
                pa.binary(),
            ),
        }
    )


def _compute_token_offsets(documents: DataFrame) -> DataFrame:
    """Compute the `position` of each `row`'s first token in the sorted corpus, using a range-partitioned prefix sum."""
    with ScratchDir(documents.sparkSession) as scratch:
        partitioned = stored(
            documents.repartitionByRange(*_SORT_COLUMNS).withColumn(
                "range", F.spark_partition_id()
            ),
            scratch,
        )
        sizes = partitioned.groupBy("range").agg(F.sum("doc_tokens").alias("size"))
        base_offsets = sizes.select(
            "range",
            (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("base"),
        )
        local_offset = F.sum("doc_tokens").over(
            Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
        ) - F.col("doc_tokens")
        # The base offsets are small enough to broadcast: one row per range partition.
        with_offsets = partitioned.withColumn("within", local_offset).join(
            F.broadcast(base_offsets), "range"
        )
        return stored(
            with_offsets.select(
                "row", (F.col("base") + F.col("within")).alias("position")
            )
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], sequence_length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset in range(0, len(batch), 500):
            chunks = []
            for doc_id, position, encoded in zip(
                *batch.slice(row_offset, 500).to_pydict().values()
            ):
                ids = np.frombuffer(encoded, id_type).astype("<u4")
                split_points = range(
                    sequence_length - position % sequence_length,
                    len(ids),
                    sequence_length,
                )
                for start, end in pairwise([0, *split_points, len(ids)]):
                    sequence_and_offset = divmod(position + start, sequence_length)
                    chunks.append(
                        (
                            doc_id,
                            start,
                            end - start,
                            len(ids),
                            *sequence_and_offset,
                            ids[start:end].tobytes(),
                        )
                    )
            *int_columns, ids = zip(*chunks)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _PIECES_SCHEMA.split(", ")]
            )
