"""Tokenize text by pre-token, so each distinct word is encoded once rather than at every occurrence.

A BPE tokenizer first splits text into pre-tokens and never merges across their boundaries. This module splits a whole
batch at once at a subset of those boundaries, so most pieces are a single pre-token and the rest span a few complete
pre-tokens. Token ids always come from the `tokenizers` library.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripflow.llm.arrays import text_bytes

# Per-worker cache limits: the approximate number of pieces and the maximum size of each.
CACHE_ENTRIES = 700_000
MAX_CACHED_PIECE_BYTES = 48

# Split pattern of the lowercasing word tokenizers that `Vocabulary` recognizes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = re.compile("[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


def _byte_mask(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SEPARATOR = _byte_mask(b" \n")
_PUNCTUATION = _byte_mask(b'!"#$%&()*+,-./:;?')
_ASCII_LETTER = _byte_mask([*range(0x41, 0x5B), *range(0x61, 0x7B)])
# Final UTF-8 bytes of all Unicode whitespace. A byte after C3 ends a Latin-1 letter instead, except in U+00D7 and U+00F7.
_WHITESPACE_LAST_BYTE = _byte_mask(
    [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)
_LATIN_LEAD, _TIMES, _DIVIDE = 0xC3, 0x97, 0xB7


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Vocabulary:
    """Wrapper around a `tokenizers` definition that encodes without added special tokens, truncation or padding.

    Pre-token splitting is supported for byte-level and lowercasing word tokenizers. For other tokenizers, each text
    is treated as a single piece, which is slower but still exact.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merge = self._tokenizer.model.tokenize
        self._family = _family(json.loads(definition))
        self.size = self._tokenizer.get_vocab_size()

    def cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split non-null texts. Return the pieces in order and each text's first-piece offset, plus the end offset."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._family and len(data) > 2:
            prev_bytes, current_bytes = data[1:-1], data[2:]
            is_latin = (
                (data[:-2] == _LATIN_LEAD)
                & (prev_bytes != _TIMES)
                & (prev_bytes != _DIVIDE)
            )
            is_boundary[2:-1] = _SEPARATOR[current_bytes] & (
                is_latin | ~_WHITESPACE_LAST_BYTE[prev_bytes]
            )
            is_boundary[2:-1] |= _PUNCTUATION[current_bytes] & (
                is_latin | _ASCII_LETTER[prev_bytes]
            )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        return pieces.dictionary_encode(), np.searchsorted(piece_offsets, text_offsets)

    def encode(self, piece: str) -> list[int]:
        """Return a piece's token ids. Plain words are passed directly to the BPE model, at a third of the cost."""
        if self._family and _PLAIN_WORD.fullmatch(piece):
            if self._family == "words":
                return self._merged(piece.lstrip().lower())
            if piece[0] != "\n":
                return self._merged(piece)
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _merged(self, pre_token: str) -> list[int]:
        return [
            token.id
            for token in self._merge(
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        ]


class PieceCache:
    """Arrow-backed cache of per-piece values, about 30 bytes each. Evicts the least frequently used half when full."""

    def __init__(self, compute: Callable[[str], object], value_type: pa.DataType):
        self._compute = compute
        self._pieces = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)
        self._uses = np.zeros(0, np.int32)

    def look_up(self, pieces: pa.LargeStringArray) -> pa.Array:
        """Return the value of each piece, computing it on a cache miss. `pieces` must be distinct."""
        # Hash the smaller input and probe it with the cached entries to avoid maintaining a persistent hash table.
        input_indices = pc.index_in(self._pieces, pieces)
        hits = pc.indices_nonzero(input_indices.is_valid()).to_numpy()
        self._uses[hits] += 1
        value_indices = np.full(len(pieces), -1)
        value_indices[input_indices.drop_null().to_numpy()] = np.arange(len(hits))
        misses = pieces.filter(value_indices < 0)
        value_indices[value_indices < 0] = len(hits) + np.arange(len(misses))
        computed = pa.array(
            [self._compute(piece) for piece in misses.to_pylist()], self._values.type
        )
        values = pa.concat_arrays([self._values.take(hits), computed]).take(
            value_indices
        )
        self._remember(misses, computed)
        return values

    def _remember(self, pieces: pa.Array, values: pa.Array) -> None:
        if len(self._uses) > CACHE_ENTRIES:
            retained_indices = np.flatnonzero(self._uses > np.median(self._uses))
            self._pieces, self._values = self._pieces.take(
                retained_indices
            ), self._values.take(retained_indices)
            self._uses = self._uses[retained_indices] // 2
        is_cacheable = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_BYTES)
        self._pieces = pa.concat_arrays([self._pieces, pieces.filter(is_cacheable)])
        self._values = pa.concat_arrays([self._values, values.filter(is_cacheable)])
        self._uses = np.pad(self._uses, (0, len(self._pieces) - len(self._uses)))


def get_worker_tokenizer(
    shared: dict, transform_ids: Callable[[list[int]], object], value_type: pa.DataType
) -> tuple[Vocabulary, PieceCache]:
    """Return the vocabulary for the broadcast `definition` and a per-piece cache of `transform_ids` results.

    Both are stored on the broadcast value, which a Python worker reuses across tasks.
    """
    if "cache" not in shared:
        vocabulary = shared["vocabulary"] = Vocabulary(shared["definition"])
        shared["cache"] = PieceCache(
            lambda piece: transform_ids(vocabulary.encode(piece)), value_type
        )
    return shared["vocabulary"], shared["cache"]


def _family(definition: dict) -> str | None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizer = definition["normalizer"]
    for token in definition["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<\|\w+\|>", token["content"]):
            return None
    if (
        not normalizer
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    ):
        return "bytes"
    normalizer_types = [
        step["type"] for step in (normalizer or {}).get("normalizers", ())
    ]
    patterns = [step.get("pattern") for step in pre_tokenizer.get("pretokenizers", ())]
    is_word_tokenizer = normalizer_types == [
        "NFC",
        "Replace",
        "Lowercase",
    ] and patterns == [{"Regex": _WORD_PATTERN}, None]
    return "words" if is_word_tokenizer else None
