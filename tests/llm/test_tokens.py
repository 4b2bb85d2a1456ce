import json
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, random_words, random_text
from tests.support import assert_same_rows, read_rows
from tripflow.llm import jobs, tokenizer
from tripflow.llm.hilbert import hilbert_keys
from tripflow.llm.packing import assemble_sequences, pack_documents
from tripflow.llm.token_counts import count_tokens, build_token_length_lookup
from tripflow.llm.tokenizer import PieceCache, Vocabulary, resolve_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r.,!'-/<|×÷éÉßİΣ日😀7", *"\u0301\u0085\u00a0\u2003\u3000\x1c\x00"]
FRAGMENTS += ["  ", "word", "It", "'s", "<|endoftext|>"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, "It's <|endoftext|> déjà vu,  twice.\n\n日本語!"),
    (5, random_text("long", 9_000)),
    (6, "x" * 5_000),
    (None, "no id"),
    (7, "twice over"),
    (7, "twice over"),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def expected_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
        ).map("".join)
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    pieces, offsets = vocabulary(name).cut(
        pa.array(["before", *texts], pa.string())[1:]
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        encoded = [
            vocabulary(name).encode(piece) for piece in pieces[start:end].to_pylist()
        ]
        assert [token for ids in encoded for token in ids] == expected_token_ids(
            name, text
        )


def test_unrecognized_tokenizer_config_skips_pre_tokenization():
    config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert Vocabulary(json.dumps(config)).cut(pa.array(["a b, c"]))[0].to_pylist() == [
        "a b, c"
    ]


def test_cache_retains_hot_entries_and_evicts_cold_entries(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_ENTRIES", 4)
    cache_misses = []
    piece_cache = PieceCache(
        lambda piece: cache_misses.append(piece) or len(piece), pa.int32()
    )
    for batch in (
        ["hot", "a", "b"],
        ["hot", "c", "d"],
        ["hot", "e", "f"],
        ["hot", "a"],
    ):
        assert piece_cache.look_up(
            pa.array(batch, pa.large_string())
        ).to_pylist() == list(map(len, batch))
    assert cache_misses == ["hot", *"abcdef", "a"]


@pytest.mark.parametrize("entries", [0, 1_000])
def test_token_counts_match_reference_tokenizer(spark, entries):
    rows = EDGE_CASE_ROWS + [
        (100 + i, f"the same words, the same. {random_text(i, 5)}") for i in range(60)
    ]
    counts_df = count_tokens(
        documents(spark, rows, ["n_tokens", "piece"]),
        resolve_tokenizer_path(BYTES),
        entries,
    )
    assert_same_rows(
        counts_df,
        [(*row, len(expected_token_ids(BYTES, row[1])), "piece") for row in rows],
    )


def test_broadcast_lookup_contains_most_frequent_pre_tokens(spark):
    docs_df = documents(
        spark,
        [(doc_id, f"a zebra zebra zebra of of {doc_id}") for doc_id in range(100)],
    )
    lookup = build_token_length_lookup(
        docs_df, Path(resolve_tokenizer_path(BYTES)).read_text(encoding="utf-8"), 2
    )
    assert lookup.to_pydict() == {
        "piece": [" zebra", " of"],
        "length": [len(expected_token_ids(BYTES, " zebra")), 1],
    }


def test_token_counts_report_on_sample_corpus(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    counts = {
        doc_id: len(expected_token_ids(BYTES, text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(jobs.token_counts(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTES)), []
    )
    assert_same_rows(
        pack_documents(documents(spark, []), resolve_tokenizer_path(WORDS), 1), []
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_packed_sequences_are_contiguous_and_round_trip(spark, end_id):
    docs_df = documents(spark, EDGE_CASE_ROWS, ["row", "position", "ids", "range"])
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(WORDS), end_id, sequence_length=100
    ).orderBy("sequence_id", "offset")
    unpacked, position = [], 0
    for piece in packed_df.collect():
        assert (
            divmod(position, 100) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 100
        )
        if piece.start == 0:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(unpacked[-1][2])
        unpacked[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    encoded = [
        (doc_id, [*expected_token_ids(WORDS, text), end_id])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(unpacked, key=str) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in encoded), key=str
    )


def test_packing_groups_documents_by_topic(spark):
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, " ".join(rng.choice(random_words(doc_id % 8, 20), 600)))
        for doc_id in range(160)
    ]
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(WORDS), 1
    ).filter("start = 0")
    topics = [
        piece.doc_id % 8
        for piece in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean(np.diff(topics) == 0) > 0.7


@pytest.mark.parametrize(("words", "padded_length"), [(11, 4), (12, 8)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, words, padded_length
):
    packed_df = pack_documents(
        documents(spark, [(5, "cat " * words)]),
        resolve_tokenizer_path(WORDS),
        1,
        sequence_length=8,
    )
    last_sequence = (
        assemble_sequences(packed_df, pad_id=9, sequence_length=8)
        .filter("sequence_id = 1")
        .first()
    )
    expected = [*expected_token_ids(WORDS, "cat " * (words - 8)), 1, 9, 9, 9][
        :padded_length
    ]
    assert (
        last_sequence.n_tokens,
        last_sequence.doc_ids,
        np.frombuffer(last_sequence.ids, "<u4").tolist(),
    ) == (words - 7, [5], expected)


def test_packing_report_on_sample_corpus(spark, sample_dir):
    encoded = {
        row["doc_id"]: [*expected_token_ids(WORDS, row["text"]), 1]
        for row in read_rows(sample_dir, "documents")
    }
    packed_token_counts = defaultdict(int)
    for piece in jobs.packed_pieces(spark, sample_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(encoded[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in encoded.items()}
