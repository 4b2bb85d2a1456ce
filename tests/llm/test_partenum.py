import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_words, min_component_ids, random_text
from tests.support import assert_same_rows
from tripflow.llm import candidate_cells, parcels, shingles
from tripflow.llm.partenum import (
    near_duplicate_classes,
    remove_near_duplicates,
    generate_signatures,
)
from tripflow.scratch import ScratchDir

CONFLICTING_COLUMNS = (
    "key",
    "fingerprint",
    "node",
    "class",
    "n_shingles",
    "document",
    "count",
)


def extract_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width=5, percent=75):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    return list(zip(doc_ids, map(len, shingle_sets), min_component_ids(doc_ids, edges)))


def classes(spark, rows, **options):
    classes_df = near_duplicate_classes(
        documents(spark, rows, CONFLICTING_COLUMNS), **options
    )
    return classes_df.select("doc_id", "n_shingles", "component_id")


def apply_random_edits(
    words: list[str], n_edits: int, rng: random.Random, replacements: list[str]
) -> str:
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = rng.sample(
            replacements, rng.randint(0, 1)
        )
    return " ".join(edited)


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(1)
    passage = random_text("passage", 60)
    long_words = random_words("long", 30_000)
    base_docs = [
        random_words(seed, rng.choice([6, 9, 20, 36, 68, 130, 260]))
        for seed in range(25)
    ]
    texts = [
        apply_random_edits(words, rng.randint(0, 1 + len(words) // 30), rng, ["x", "y"])
        for words in base_docs * 6
    ]
    texts += [
        f"{random_text(('own', prefix_length), prefix_length)} {passage}"
        for prefix_length in range(0, 40, 2)
    ]
    texts += [
        " ".join(random_words("chain", 200)[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[:23_000]),
        " ".join(long_words[:15_000] + random_words("tail", 15_000)),
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 5/7 is just below it.
    texts += [
        random_text("tie", 7),
        random_text("tie", 8),
        random_text("under", 9),
        random_text("under", 11),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\n",
        "one two",
        "É a",
        "é a",
        "a\u00a0b",
        "a b",
        "a " * 7,
        "a " * 5,
    ]
    texts += [
        "x" * 40,
        "x" * 41,
        "X" * 40,
        "x" * 39 + "y",
        "abcdefgh",
        "abcdefgh\0",
        "abcdefghi",
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    rows += [
        (None, random_text("tie", 7)),
        (None, "alone"),
        (None, None),
        rows[0],
        (rows[1][0], "an id used twice"),
    ]
    assert_same_rows(classes(spark, rows), brute_force_components(rows))


def test_cluster_spanning_many_blocks_and_hops_loses_no_edges(spark, monkeypatch):
    monkeypatch.setattr(candidate_cells, "BLOCK_SETS", 8)
    monkeypatch.setattr(candidate_cells, "BLOCK_SKETCHES", 8)
    monkeypatch.setattr(candidate_cells, "_COMPARISONS_PER_MOVE", 0)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(shingles, "PACKED_SHINGLES", 1)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 100)
    rng = random.Random(2)
    words = random_words("family", 24)
    rows = [
        (
            doc_id,
            apply_random_edits(words, rng.randint(1, 9), rng, random_words("spare", 9)),
        )
        for doc_id in range(160)
    ]
    expected = brute_force_components(rows, width=2, percent=60)
    assert 5 < len({component for *_, component in expected}) < 120
    assert_same_rows(
        classes(spark, rows, min_similarity=0.6, shingle_words=2), expected
    )


def test_sketches_prune_boilerplate_candidates_before_sets_are_shuffled(
    spark, monkeypatch
):
    rng = random.Random(3)
    boilerplate = [random_text(("stock", i), 30) for i in range(24)]
    pages = [
        " ".join([random_text("frame", 60), *sorted(rng.sample(boilerplate, 6))])
        for _ in range(500)
    ]
    original_narrow = candidate_cells._narrow
    input_counts = []

    def narrow_spy(cells, *args):
        input_counts.append(cells.count())
        return original_narrow(cells, *args)

    monkeypatch.setattr(candidate_cells, "_narrow", narrow_spy)
    assert_same_rows(
        classes(spark, list(enumerate(pages))),
        brute_force_components(list(enumerate(pages))),
    )
    n_shuffled_sketches, n_shuffled_sets = input_counts
    assert 0 < n_shuffled_sets < len(pages) < n_shuffled_sketches / 10


def test_only_large_sparse_cells_are_split_by_signature(spark):
    sparse_cell = [(1, 1 + node % 50, node) for node in range(100, 1_100)]
    dense_cell = [
        (2, signature, node) for node in range(100, 1_100) for signature in (60, 61, 62)
    ]
    small_cell = [(3, 70 + node, node) for node in range(100, 110)]
    signatures_df = spark.createDataFrame(
        sparse_cell + dense_cell + small_cell, "cell long, signature long, node long"
    )
    unsplit_rows = {(cell, 0, node) for cell, _, node in dense_cell + small_cell}
    split_df = candidate_cells.split_sparse_cells(signatures_df, ScratchDir(spark))
    assert_same_rows(
        split_df.select("cell", "part", "node"), [*sparse_cell, *unsplit_rows]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 400), st.integers(0, 400), st.integers(0, 400), st.integers(0, 2**32)
)
def test_sketch_hamming_distance_never_exceeds_symmetric_difference(
    n_common, n_left_only, n_right_only, seed
):
    hashes = (
        np.random.default_rng(seed)
        .integers(1, 1 << 62, n_left_only + n_common + n_right_only)
        .astype(np.uint64)
    )
    shingle_sets = hashes[: n_left_only + n_common], hashes[n_left_only:]
    sketches = [
        candidate_cells.sketch(shingle_set, len(shingle_set), Fraction(3, 4)).view(
            np.int64
        )
        for shingle_set in shingle_sets
    ]
    left, right = candidate_cells._fold_sketches(pa.array(sketches))
    assert np.bitwise_count(left ^ right).sum() <= n_left_only + n_right_only


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 300), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_similarity_threshold_share_a_signature(n_common, left_fraction, seed):
    n_different = n_common // 3
    hashes = (
        np.random.default_rng(seed)
        .integers(1, 1 << 62, n_common + n_different)
        .astype(np.uint64)
    )
    n_left_only = round(left_fraction * n_different)
    left_signatures, right_signatures = (
        {
            signature
            for *_, signatures, _ in generate_signatures(
                shingle_set, len(shingle_set), Fraction(3, 4)
            )
            for signature in signatures.flat
        }
        for shingle_set in (hashes[: n_common + n_left_only], hashes[n_left_only:])
    )
    assert left_signatures & right_signatures


def test_deduplication_keeps_one_row_per_class_with_all_columns(spark):
    text = random_text(1, 80)
    other_text = random_text(2, 80)
    rows = [
        (7, text),
        *[(3, f"{text} more")] * 2,
        (None, text),
        (9, other_text),
        (9, text),
        (1, None),
        (2, ""),
    ]
    deduplicated_df = remove_near_duplicates(
        documents(spark, rows, CONFLICTING_COLUMNS)
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(3, f"{text} more"), (9, other_text), (1, None), (2, "")]
        ],
    )


def test_empty_input_returns_no_classes(spark):
    assert_same_rows(classes(spark, []), [])


def test_rejects_min_similarity_too_low_for_banding(spark):
    with pytest.raises(ValueError, match="min_similarity"):
        classes(spark, [], min_similarity=0.2)
