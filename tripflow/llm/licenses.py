"""Detect license notices by name and by an exact set-similarity join against their standard wording.

Text is split into blocks at blank lines and at lines that end a sentence, so a hard-wrapped notice stays in one
block. Blocks and templates are sets of tokens, where each token is a word bigram. A block matches a template if it
contains enough of the template's tokens. With tokens sorted by ascending corpus frequency, the prefix, length and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), prune most
candidate pairs with no false negatives. Only built-in Spark functions are used.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.columns import with_computed
from tripflow.llm.tables import stored

MIN_CONTAINMENT = 0.8
# In a multi-block template, a block with fewer tokens than this is skipped as a heading, unless no block is longer.
HEADING_TOKENS = 5

# Maps identifying license names to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Sentences from the standard texts and notices of common licenses, by label.
TEMPLATES = {
    "agpl": [
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by": ["Creative Commons Attribution 4.0 International", "CC BY 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "cc-by-nc-nd": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC-ND",
    ],
    "cc-by-nc-sa": [
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA",
    ],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "cc0": ["CC0 1.0 Universal"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "proprietary": ["All rights reserved"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan for licenses and return one row per document: `doc_id`, `n_words`, `mentions` and `matches`.

    `mentions` lists exact phrase occurrences as `word` (zero-based) and `label`. `matches` lists the blocks that
    contain at least `containment` of a template as `block` (zero-based), `label` and `containment`. Both are sorted
    and include every hit, including ties. A-Z is lowercased, and non-alphanumeric ASCII characters delimit words.
    Templates are split into blocks like documents. A label such as cc-by-nc is dropped if the same block also matches
    a more specific one such as cc-by-nc-sa.

    Null or empty text has no words and no findings, and long text is never truncated. Rows with null or duplicate ids
    each get their own result, empty input returns no rows, and other columns are ignored. Broadcast size is bounded
    by the templates, which are passed in memory.
    """
    template_sets = _build_template_sets(templates, containment)
    vocabulary = sorted(
        {token for template in template_sets for token in template["tokens"]}
    )
    scanned = stored(_scan_documents(documents, phrases, vocabulary))
    blocks = scanned.select("row", F.inline("blocks"))
    block_matches = _containment_join(
        blocks, template_sets, _rank_tokens_by_frequency(blocks, vocabulary)
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("block", "label", "containment"))
    )
    matches_by_row = block_matches.groupBy("row").agg(sorted_matches.alias("found"))
    matches = F.coalesce(F.filter("found", _is_most_specific), F.array()).alias(
        "matches"
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id", "n_words", "mentions", matches
    )


def _is_most_specific(match: Column) -> Column:
    prefix = F.concat(match["label"], F.lit("-"))
    return ~F.exists(
        "found",
        lambda other: (other["block"] == match["block"])
        & other["label"].startswith(prefix),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_ASCII))


def _build_template_sets(
    templates: Mapping[str, Sequence[str]], containment: float
) -> list[dict]:
    """Return each template's distinct `tokens` and the minimum overlap `needed` for a match."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_sets = []
    for label, sentences in templates.items():
        for sentence in sentences:
            blocks = [
                set(map(" ".join, pairwise(_tokenize(block))))
                for block in re.split(_BLOCK_END, sentence)
            ]
            if not (max_block_size := max(map(len, blocks))):
                raise ValueError(f"a template needs two words or more: {sentence!r}")
            for tokens in (
                block
                for block in blocks
                if len(block) >= min(max_block_size, HEADING_TOKENS)
            ):
                min_overlap = math.ceil(Fraction(str(containment)) * len(tokens))
                template_sets.append(
                    {"label": label, "tokens": tokens, "needed": min_overlap}
                )
    return template_sets


def _scan_documents(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str]
) -> DataFrame:
    """Extract mentions and block tokens in a single pass. Tokens outside the templates cannot match and are dropped."""
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = F.transform(
        F.split(lowered, _BLOCK_END),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD), 0),
    )
    parsed = with_computed(
        documents.select("doc_id", "text"), block_words=tokenized
    ).drop("text")
    parsed = with_computed(parsed, words=F.flatten("block_words"))

    first_words = sorted({token.split()[0] for token in vocabulary})

    def extract_tokens(words: Column, block_index: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return F.when(
                word.isin(first_words),
                F.concat(word, F.lit(" "), F.get(words, index + 1)),
            )

        known_bigrams = F.filter(
            F.transform(words, build_bigram), lambda bigram: bigram.isin(vocabulary)
        )
        return F.struct(
            block_index.alias("block"), F.array_distinct(known_bigrams).alias("tokens")
        )

    no_mentions = F.array().cast("array<struct<word: int, label: string>>")
    mentions = F.concat(
        no_mentions,
        *(
            _find_mentions(_tokenize(phrase), label)
            for phrase, label in phrases.items()
        ),
    )
    return parsed.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(mentions).alias("mentions"),
        F.filter(
            F.transform("block_words", extract_tokens),
            lambda block: F.size(block["tokens"]) > 0,
        ).alias("blocks"),
    )


def _find_mentions(phrase: list[str], label: str) -> Column:
    def match_phrase_at(word: Column, index: Column) -> Column:
        return F.when(
            (word == phrase[0])
            & (F.slice("words", index + 1, len(phrase)) == F.lit(phrase)),
            index,
        )

    match_starts = F.array_compact(F.transform("words", match_phrase_at))
    positions = F.when(F.array_contains("words", phrase[-1]), match_starts).otherwise(
        F.array()
    )
    return F.transform(
        positions,
        lambda index: F.struct(index.alias("word"), F.lit(label).alias("label")),
    )


def _rank_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank template tokens by the number of corpus blocks that contain them, rarest first."""
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda token: frequency.get(token, 0))
        )
    }


def _containment_join(
    blocks: DataFrame, template_sets: list[dict], token_ranks: dict[str, int]
) -> DataFrame:
    """Return the (block, template) pairs whose token overlap meets the template's `needed` threshold."""
    ranked = [
        {**template, "tokens": sorted(map(token_ranks.get, template["tokens"]))}
        for template in template_sets
    ]
    template_array = F.from_json(
        F.lit(json.dumps(ranked)),
        "array<struct<label: string, tokens: array<int>, needed: int>>",
    )
    templates = (
        blocks.sparkSession.range(1)
        .select(F.inline(template_array))
        .withColumnRenamed("tokens", "wanted")
    )
    # Prefix filter: a block with none of a template's rarest tokens cannot reach the required overlap.
    template_prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index = templates.select(
        "*", F.posexplode(template_prefix).alias("template_place", "token")
    )

    rank_map = F.from_json(F.lit(json.dumps(token_ranks)), "map<string, int>")
    min_overlap = min((template["needed"] for template in ranked), default=1)
    eligible_blocks = blocks.filter(F.size("tokens") >= min_overlap)
    ordered = with_computed(
        eligible_blocks,
        held=F.sort_array(F.transform("tokens", lambda token: rank_map[token])),
    )
    block_prefix = F.slice("held", 1, F.size("held") - min_overlap + 1)
    probes = ordered.select(
        "row", "block", "held", F.posexplode(block_prefix).alias("block_place", "token")
    )

    # Positional filter: both sides need enough tokens left from their first common one. This implies the length filter.
    max_overlap = F.least(
        F.size("held") - F.col("block_place"),
        F.size("wanted") - F.col("template_place"),
    )
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        F.size("held") >= F.col("needed")
    )
    overlap = F.size(F.array_intersect("held", "wanted"))
    verified = candidates.filter(
        (max_overlap >= F.col("needed")) & (overlap >= F.col("needed"))
    )
    return verified.select(
        "row", "block", "label", (overlap / F.size("wanted")).alias("containment")
    )
