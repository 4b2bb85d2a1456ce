"""Detect and collapse periodic word repetitions, which are common in generated and scraped text.

A run is a maximal span of words that repeats at least twice with some minimal period: neither neighbouring word
extends it. Within a run of period q, at least q consecutive words equal the word q positions later. It is therefore
enough to test each period at every q-th word, which gives a harmonic grid of n log n candidates. Each candidate is
extended in both directions by two exact longest-common-extension queries on the text's grammar.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import offsets, run_starts, runs, slice_text_batches
from tripflow.llm.columns import sanitize_text
from tripflow.llm.recompression import BACKWARD, FORWARD, RunLengthGrammar

MIN_RUN_WORDS = 12
# Candidates are processed in batches of about this size, so task memory does not depend on the size of the grid.
GRID_POINTS = 1 << 17

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add each text's `runs` of at least `min_words` words, and the text `collapsed` to one period per run.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, `length` and
    `period`, in words. Runs may overlap or nest, and are sorted by start, then period. `collapsed` drops every word
    that falls after the first period of any run and joins the rest with single spaces.

    Rows are processed independently without a shuffle, so duplicates are preserved and ids are ignored. A null or
    blank text has no runs and collapses to "". Long texts are searched in full, using memory linear in their length.
    Existing `runs` or `collapsed` columns are overwritten, and empty input returns no rows.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [search_texts(batch["text"], min_words) for batch in batches]
        )

    result = find_runs_udf(sanitize_text())
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})


def search_texts(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return each text's runs and collapsed form. The texts share one grammar, delimited by unique sentinels."""
    words, bounds = _split_words(texts)
    sentinels = np.arange(len(bounds))
    symbols = np.insert(
        pc.dictionary_encode(words).indices.to_numpy(), bounds, len(words) + sentinels
    )
    text_starts = (bounds + sentinels + 1)[:-1]
    start, end, period = _find_runs(symbols, text_starts, np.diff(bounds), min_words)

    text_idx = np.searchsorted(text_starts, start, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [start - text_starts[text_idx], end - start, period], _RUN_FIELDS
    )
    runs_per_text = pa.ListArray.from_arrays(
        offsets(np.bincount(text_idx, minlength=len(texts))), run_structs
    )
    collapsed = _join_words_excluding_ranges(
        words, bounds, start + period - text_idx - 1, end - text_idx - 1
    )
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and each text's start offset followed by the final end offset."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(is_word), offsets(is_word)[tokens.offsets.to_numpy()]


def _find_runs(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return the starts, ends and periods of all runs as three rows, sorted by start, then period."""
    grammar = RunLengthGrammar(symbols)
    run_batches = [np.zeros((3, 0), np.int64)]
    for position, period in _generate_candidates(text_starts, word_counts, min_words):
        match_idx = np.flatnonzero(symbols[position] == symbols[position + period])
        position = position[match_idx]
        period = period[match_idx]
        start = position + 1 - grammar.extensions(position, position + period, BACKWARD)
        end = (
            position + period + grammar.extensions(position, position + period, FORWARD)
        )
        is_long_enough = end - start >= np.maximum(min_words, 2 * period)
        run_batches.append(
            _deduplicate_runs(np.stack([start, end, period])[:, is_long_enough])
        )
    unique_runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    return unique_runs[:, np.lexsort((unique_runs[2], unique_runs[0]))]


def _generate_candidates(
    text_starts: np.ndarray, word_counts: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods), spaced by the minimum count of consecutive matches in such a run."""
    text_idx, period = _expand_counts(
        np.where(word_counts >= min_words, word_counts // 2, 0)
    )
    period += 1
    stride = np.maximum(period, min_words - period)
    candidate_counts = (word_counts[text_idx] - period) // stride
    first_position = text_starts[text_idx] + stride - 1
    for batch_start, batch_end in runs(np.cumsum(candidate_counts) // GRID_POINTS):
        grid_row, grid_col = _expand_counts(candidate_counts[batch_start:batch_end])
        grid_row += batch_start
        yield first_position[grid_row] + grid_col * stride[grid_row], period[grid_row]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair (i, k) with 0 <= k < counts[i], as two parallel arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - offsets(counts)[group_idx]


def _deduplicate_runs(stretches: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each (start, end), since multiples of a run's period yield the same span."""
    sorted_runs = stretches[:, np.lexsort(stretches[::-1])]
    return sorted_runs[:, run_starts(sorted_runs[0]) | run_starts(sorted_runs[1])]


def _join_words_excluding_ranges(
    words: pa.Array, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join each text's words with spaces, skipping those in any [start, end) range."""
    size = len(words) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets(keep_mask)[bounds], words.filter(keep_mask)),
        " ",
    )
