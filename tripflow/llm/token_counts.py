"""Compute exact token counts with a two-tier map-side lookup.

A small set of frequent pre-tokens makes up most of a corpus. Their token counts are broadcast as a lookup table; the
rest are encoded on demand and cached on each worker. Pre-tokens are never shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import offsets, slice_text_batches
from tripflow.llm.columns import sanitize_text
from tripflow.llm.tokenizer import (
    MAX_CACHED_PIECE_BYTES,
    Vocabulary,
    get_worker_tokenizer,
)

# Maximum number of pieces in the broadcast lookup table, each at most MAX_CACHED_PIECE_BYTES long.
MAX_LOOKUP_ENTRIES = 100_000
# Approximate cap on the text sampled to build the table. Sampling affects only speed: every text is counted in full.
SAMPLE_BYTES = 32 << 20
SAMPLE_FRACTION = 0.1


def count_tokens(
    documents_df: DataFrame, tokenizer_path: str, max_entries: int = MAX_LOOKUP_ENTRIES
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` using a `tokenizers` file, without adding special tokens.

    Null or empty text counts as 0. A special token's string within a text is encoded as that token. Rows are counted
    independently, so null ids, duplicate rows and empty tables need no special handling. An existing `n_tokens` column
    is replaced; all other columns pass through. The tokenizer file is read on the driver and broadcast to executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    lookup_table = build_token_length_lookup(documents_df, definition, max_entries)
    broadcast_state = documents_df.sparkSession.sparkContext.broadcast(
        {"definition": definition, "frequent": lookup_table}
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = [
            _count_batch_tokens(batch["text"], broadcast_state.value)
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return documents_df.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


def build_token_length_lookup(
    documents_df: DataFrame, definition: str, max_entries: int
) -> pa.Table:
    """Return the most frequent pre-tokens in a sample (`piece`) with their token counts (`length`)."""
    texts_df = documents_df.select(sanitize_text().alias("text"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample_df = texts_df.sample(
        min(SAMPLE_FRACTION, SAMPLE_BYTES / total_bytes), seed=0
    )

    def build_lookup_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        if not (
            batch_counts := [
                _count_pieces(vocabulary, batch["text"])
                for batch in slice_text_batches(batches)
            ]
        ):
            return
        totals = (
            pa.concat_tables(batch_counts)
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        repeated = totals.filter(pc.field("count_sum") > 1).sort_by(
            [("count_sum", "descending")]
        )
        pieces = repeated["piece"][:max_entries].to_pylist()
        lengths = [len(vocabulary.encode(piece)) for piece in pieces]
        yield pa.record_batch(
            {
                "piece": pa.array(pieces, pa.string()),
                "length": pa.array(lengths, pa.int16()),
            }
        )

    return (
        sample_df.repartition(1)
        .mapInArrow(build_lookup_batch, "piece string, length short")
        .toArrow()
        .combine_chunks()
    )


def _count_pieces(vocabulary: Vocabulary, texts: pa.Array) -> pa.Table:
    pieces, _ = vocabulary.cut(texts)
    counts = pa.table(
        {"piece": pieces.dictionary, "count": np.bincount(pieces.indices.to_numpy())}
    )
    return counts.filter(pc.binary_length(pc.field("piece")) <= MAX_CACHED_PIECE_BYTES)


def _count_batch_tokens(texts: pa.Array, shared: dict) -> np.ndarray:
    vocabulary, cache = get_worker_tokenizer(shared, len, pa.int32())
    pieces, text_offsets = vocabulary.cut(texts)
    lookup_table = shared["frequent"]
    distinct_pieces = pieces.dictionary
    lookup_lengths = lookup_table["length"].take(
        pc.index_in(distinct_pieces, lookup_table["piece"].cast(distinct_pieces.type))
    )
    lengths = lookup_lengths.fill_null(-1).to_numpy().astype(np.int64)
    is_missing = lengths < 0
    lengths[is_missing] = cache.look_up(distinct_pieces.filter(is_missing)).to_numpy()
    return np.diff(offsets(lengths[pieces.indices.to_numpy()])[text_offsets])
