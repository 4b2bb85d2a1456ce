"""Detect benchmark items in training text, including copies with different numbers, names or units.

Documents and items are tokenised into two variants. The literal variant is the lowercased words. The template variant
replaces each number, name, unit and pronoun, including multi-word ones, with a typed placeholder. Sliding windows of
both variants are joined by hash to find seed matches. Each seed aligns a document with an item; the full variant is
then compared and its slots are validated, since a re-parameterised question substitutes values consistently and a
chance match does not.

Text shared by many items, such as an instruction, is excluded from seeding and scoring, so boilerplate neither flags a
document nor aligns it with every item. Only built-in Spark functions are used, and only documents with a seed match
are compared.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.columns import row_key, with_computed
from tripflow.llm.question_templates import (
    NAME,
    PRONOUN,
    is_placeholder,
    with_template_columns,
    with_sparse_spans,
)
from tripflow.llm.tables import look_up, stored
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

logger = logging.getLogger(__name__)

WINDOW_SIZE = 8
# A document is contaminated if it matches this many item-specific words, or all of them if the item has fewer.
MIN_WORDS = 13
# Shorter items, such as "Yes", are too generic to match on.
MIN_ITEM_WORDS = 4
# A window is common if it occurs in at least this many template families.
COMMON_THRESHOLD = 3
# A single unchanged word, such as the "of" in a heading, is not enough for a sequence of placeholders to match.
MIN_KEPT_WORDS = 2

# Sentinel `width` for variable-length seeds, which extend until they contain enough plain words.
_STRETCH_MARKER = 0
_ITEM_KEY = ["item_hash", "item_words"]
_VARIANT_KEY = ["reading", "is_literal", "size"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_words: int = MIN_WORDS,
    shortest_item: int = MIN_ITEM_WORDS,
    common_from: int = COMMON_THRESHOLD,
) -> DataFrame:
    """Return materialised matches: `key` (see `row_key`), `item_id`, `matched_words`, `item_words`, `reparameterised`.

    Matching ignores case, punctuation and whitespace. Names are detected by capitalisation, so items are also
    tokenised with names as plain (non-placeholder) words to catch modified copies in all upper or all lower case.
    A modified passage counts in full, placeholders included, if it contains at least half a window of plain words,
    however far apart. Items with fewer plain words must match in full, and items with none must match literally.
    If an alignment has inconsistent substitutions, only its literally matching windows count.

    Item-specific words are those outside the item's common windows. Items with fewer than `window` of them must match
    in full. Items shorter than `shortest_item` words are skipped with a warning; use `skipped_items` to list them.
    """
    if skipped_count := skipped_items(benchmark, shortest_item).count():
        logger.warning(
            "%d benchmark items have under %d words and are not searched for",
            skipped_count,
            shortest_item,
        )
    with ScratchDir(documents.sparkSession) as scratch:
        variants = stored(
            _build_item_variants(benchmark, window, shortest_item), scratch
        )
        windows = stored(
            _with_family_counts(stored(_item_windows(variants, window), scratch)),
            scratch,
        )
        texts = documents.select(row_key().alias("key"), "text")
        alignments = stored(
            _find_alignments(
                texts, stored(_select_seeds(windows, common_from), scratch), window
            ),
            scratch,
        )
        candidates = look_up(
            texts,
            stored(alignments.select("key").distinct(), scratch),
            ["key"],
            "left_semi",
        )
        items = stored(
            _with_common_words(
                variants, windows.filter(F.col("holders") >= common_from)
            ),
            scratch,
        )
        return stored(
            _select_matched_items(
                _match_passages(
                    _extract_passages(candidates, alignments).join(items, _VARIANT_KEY),
                    window,
                ),
                window,
                min_words,
            )
        )


def skipped_items(
    benchmark: DataFrame, shortest_item: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Return `item_id` and `item_words` for items that are null or too short to search for."""
    word_counts = with_template_columns(benchmark.select("item_id", "text")).select(
        "item_id", F.size("words").alias("item_words")
    )
    return word_counts.filter(F.col("item_words") < max(shortest_item, 1))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id`, `matched_words` and `reparameterised` of the longest match.

    Ties are broken by the smallest `item_id`. Null or empty text is never flagged, and long text is not truncated.
    Rows with null or duplicate ids are evaluated independently on their own text. An empty benchmark flags nothing,
    and empty input returns no rows. Existing columns with these five names are replaced; all others pass through.
    """
    matches = find_contamination(documents, benchmark, **settings)
    best_match = F.min(
        F.struct(-F.col("matched_words"), "item_id", "matched_words", "reparameterised")
    ).alias("best")
    match_summary = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match
    )
    keyed_documents = documents.select(
        F.struct("*").alias("document"), row_key().alias("key")
    )
    joined = look_up(keyed_documents, stored(match_summary), ["key"], "left")
    flag_cols = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        **{
            name: F.col("best")[name]
            for name in ("item_id", "matched_words", "reparameterised")
        },
    }
    passthrough_cols = (
        F.col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in flag_cols
    )
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in flag_cols.items())
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, preserving all columns."""
    contaminated_keys = find_contamination(documents, benchmark, **settings).select(
        "key"
    )
    keyed_documents = documents.select(
        F.struct("*").alias("document"), row_key().alias("key")
    )
    return look_up(keyed_documents, contaminated_keys, ["key"], "left_anti").select(
        "document.*"
    )


def _build_item_variants(
    benchmark: DataFrame, window: int, shortest_item: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Build the literal and template variants of each item from its original, lowercase and uppercase text.

    Each variant has `tokens`, their original values (`fillers`), each token's word offsets (`bounds`), and a window
    `width`. Items whose original text yields the same template share a `family`.
    """
    case_variants = F.posexplode(
        F.array("text", F.lower("text"), F.upper("text"))
    ).alias("spelling", "text")
    items = with_template_columns(
        benchmark.select(
            "item_id", F.xxhash64("text").alias("item_hash"), case_variants
        )
    )
    items = items.withColumn("item_words", F.size("words")).filter(
        F.col("item_words") >= max(shortest_item, 1)
    )
    families = items.filter(F.col("spelling") == 0).select(
        "item_hash", F.xxhash64("template").alias("family")
    )
    exploded = items.withColumn("is_literal", F.explode(F.lit([True, False])))
    literal = F.when(F.col("is_literal"), F.col("words"))
    token_cols = (
        literal.otherwise(F.col("template")).alias("tokens"),
        literal.otherwise(F.col("fillers")).alias("fillers"),
    )
    variants = exploded.select(
        "item_id", *_ITEM_KEY, "is_literal", *token_cols
    ).distinct()

    def mark_first_word(filler: Column) -> Column:
        return F.transform(F.split(filler, " "), lambda _, index: index == 0)

    token_start_flags = F.array_append(
        F.flatten(F.transform("fillers", mark_first_word)), True
    )
    return variants.join(families.distinct(), "item_hash").withColumns(
        {
            "reading": F.xxhash64("tokens"),
            "size": F.size("tokens"),
            "width": F.least(F.size("tokens"), F.lit(window)),
            "bounds": F.array_compact(
                F.transform(
                    token_start_flags, lambda is_start, index: F.when(is_start, index)
                )
            ),
        }
    )


def _item_windows(variants: DataFrame, window: int) -> DataFrame:
    """Generate candidate seeds: windows of at least half plain words, plus variable-length template spans.

    All literal windows qualify. Windows of mostly placeholders are excluded because they would match any numeric
    table. A template with too few plain words for a span gets a single window at its first plain word. Each candidate
    starts at token `item_start` and covers the word positions in `word_range`.
    """
    variants = with_sparse_spans(variants, "tokens", window)
    start = F.col("start")
    last_start = F.col("size") - F.col("width")
    windows = variants.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    placeholders = F.filter(F.slice("tokens", start + 1, "width"), is_placeholder)
    is_sparse = (F.size("plain") > 0) & (2 * F.size("plain") < F.col("width"))
    is_first = start == F.least(F.get("plain", 0), last_start)
    eligible_windows = windows.filter(
        (2 * F.size(placeholders) <= F.col("width")) | (is_sparse & is_first)
    )

    def select_seed_columns(
        df: DataFrame, tokens: list[Column], width: Column, length: Column
    ) -> DataFrame:
        word_range = F.sequence(
            F.get("bounds", start), F.get("bounds", start + length) - 1
        ).alias("word_range")
        join_key = (
            F.xxhash64("is_literal", *tokens).alias("hash"),
            width.alias("width"),
        )
        return df.select(
            *join_key,
            *_ITEM_KEY,
            *_VARIANT_KEY,
            "family",
            start.alias("item_start"),
            word_range,
        )

    # xxhash64 skips nulls, so a short item hashes the same as a window of its own width.
    tokens = [F.get("tokens", start + i) for i in range(window)]
    spans = variants.select("*", F.inline("stretches"))
    return select_seed_columns(
        eligible_windows, tokens, F.col("width"), F.col("width")
    ).union(
        select_seed_columns(
            spans, [F.col("token")], F.lit(_STRETCH_MARKER), F.col("length")
        )
    )


def _with_family_counts(windows: DataFrame) -> DataFrame:
    """Add `holders`, the number of distinct template families that contain each window."""
    return skew_join(
        windows,
        windows.groupBy("hash").agg(F.count_distinct("family").alias("holders")),
        ["hash"],
    )


def _select_seeds(windows: DataFrame, common_from: int) -> DataFrame:
    """Select uncommon windows as seeds. A variant with none can only match in full, so its rarest window suffices."""
    distinct_windows = windows.select(
        "hash", "width", *_VARIANT_KEY, "item_start", "holders"
    ).distinct()
    rarity_rank = F.row_number().over(
        Window.partitionBy(*_VARIANT_KEY).orderBy("holders", "item_start", "width")
    )
    seeds = distinct_windows.withColumn("rarity", rarity_rank).filter(
        (F.col("holders") < common_from) | (F.col("rarity") == 1)
    )
    return seeds.drop("holders", "rarity")


def _with_common_words(variants: DataFrame, common_windows: DataFrame) -> DataFrame:
    positions = common_windows.groupBy(*_ITEM_KEY).agg(
        _merged(F.col("word_range")).alias("common_words")
    )
    return variants.join(positions, _ITEM_KEY, "left").withColumn(
        "common_words", F.coalesce("common_words", F.array())
    )


def _find_alignments(texts: DataFrame, seeds: DataFrame, window: int) -> DataFrame:
    """Find each `offset` at which a document shares a seed with an item variant."""

    def build_token_sequence(is_literal: bool, width: int) -> Column:
        tokens = (
            "stretches.token"
            if width == _STRETCH_MARKER
            else "words" if is_literal else "template"
        )
        starts = (
            F.col("stretches.start")
            if width == _STRETCH_MARKER
            else F.lit(None).cast("array<int>")
        )
        fields = {
            "literally": F.lit(is_literal),
            "tokens": F.col(tokens),
            "width": F.lit(width),
            "starts": starts,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    seed_types = sorted(
        map(tuple, seeds.select("is_literal", "width").distinct().collect())
    ) or [(True, window)]
    tokenised = with_template_columns(texts)
    if (False, _STRETCH_MARKER) in seed_types:
        tokenised = with_sparse_spans(tokenised, "template", window)
    size = F.greatest("width", F.lit(1))
    sequences = tokenised.select(
        "key",
        F.inline(
            F.array([build_token_sequence(*seed_type) for seed_type in seed_types])
        ),
    )
    eligible_sequences = sequences.filter(F.size("tokens") >= size)
    windows = eligible_sequences.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("tokens") - size))
    )
    tokens = (
        F.when(size > i, F.get("tokens", F.col("place") + i)) for i in range(window)
    )
    start = F.coalesce(F.get("starts", "place"), "place").alias("start")
    probes = windows.select(
        "key", F.xxhash64("literally", *tokens).alias("hash"), "width", start
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    return (
        look_up(probes, seeds, ["hash", "width"], "inner")
        .select("key", *_VARIANT_KEY, offset)
        .distinct()
    )


def _extract_passages(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    """Extract the document tokens and fillers for each alignment, padding out-of-range positions with empty strings."""

    def slice_aligned(template_col: str) -> Column:
        def get_token(position: Column) -> Column:
            token = F.when(F.col("is_literal"), F.get("words", position)).otherwise(
                F.get(template_col, position)
            )
            return F.coalesce(token, F.lit(""))

        return F.transform(
            F.sequence("offset", F.col("offset") + F.col("size") - 1), get_token
        )

    aligned = look_up(with_template_columns(texts), alignments, ["key"], "inner")
    passages = with_computed(
        aligned,
        found_tokens=slice_aligned("template"),
        found_fillers=slice_aligned("fillers"),
    )
    return passages.select("key", *_VARIANT_KEY, "found_tokens", "found_fillers")


def _match_passages(passages: DataFrame, window: int) -> DataFrame:
    """Filter alignments to verified matches and add `covered`, the item's word positions within matching windows."""

    def is_window_match(start: Column) -> Column:
        return F.slice("tokens", start + 1, "width") == F.slice(
            "found_tokens", start + 1, "width"
        )

    def build_slot(position: Column) -> Column:
        source_cols = {
            "kind": "tokens",
            "expected": "fillers",
            "found": "found_fillers",
        }
        return F.struct(
            *(
                F.get(source_col, position).alias(name)
                for name, source_col in source_cols.items()
            )
        )

    def get_word_positions(position: Column) -> Column:
        return F.sequence(F.get("bounds", position), F.get("bounds", position + 1) - 1)

    starts = F.filter(
        F.sequence(F.lit(0), F.col("size") - F.col("width")), is_window_match
    )
    positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + F.col("width") - 1))
    )
    matched = with_computed(passages, places=F.array_distinct(positions))
    matched = with_computed(matched, slots=F.transform("places", build_slot))
    # Variants that treat the item's names as plain words only apply to passages with no detected names.
    is_applicable = (F.col("reading") == F.col("family")) | ~F.array_contains(
        "found_tokens", NAME
    )
    verified = matched.filter(
        F.col("is_literal")
        | (
            is_applicable
            & _is_significant_match(window)
            & _has_consistent_substitutions()
        )
    )
    return verified.withColumn(
        "covered", F.flatten(F.transform("places", get_word_positions))
    )


def _is_significant_match(window: int) -> Column:
    """Check that an alignment matches its item more closely than an arbitrary list of numbers or names would.

    Requires either half a window of plain words, or a full match with at least `MIN_KEPT_WORDS` words unchanged.
    For items shorter than a window, both thresholds are half the item's word count.
    """
    n_plain = F.size(F.filter("slots", lambda slot: ~is_placeholder(slot["kind"])))
    n_unchanged = F.size(
        F.filter("slots", lambda slot: slot["expected"] == slot["found"])
    )
    half_window = F.least("item_words", F.lit(window)) / 2
    is_full_match = (F.size("places") == F.col("size")) & (n_plain > 0)
    return (n_plain >= half_window) | (
        is_full_match
        & (
            n_unchanged
            >= F.when(F.col("item_words") < window, half_window).otherwise(
                MIN_KEPT_WORDS
            )
        )
    )


def _has_consistent_substitutions() -> Column:
    """Check that each item value maps to a single replacement and that distinct names remain distinct.

    Names are identified by their last word, since the first word of a sentence may have been parsed as part of the
    name. Pronouns are not checked because "her" can map to both "him" and "his".
    """

    def normalise_value(slot: Column, field: str) -> Column:
        return F.when(
            slot["kind"] == NAME, F.substring_index(slot[field], " ", -1)
        ).otherwise(slot[field])

    def has_one_value_per_key(pairs: Column) -> Column:
        return F.size(
            F.array_distinct(F.transform(pairs, lambda pair: pair[0]))
        ) == F.size(F.array_distinct(pairs))

    value_slots = F.filter(
        "slots", lambda slot: is_placeholder(slot["kind"]) & (slot["kind"] != PRONOUN)
    )
    name_slots = F.filter("slots", lambda slot: slot["kind"] == NAME)
    forward_pairs = F.transform(
        value_slots,
        lambda slot: F.array(
            normalise_value(slot, "expected"), normalise_value(slot, "found")
        ),
    )
    reverse_pairs = F.transform(
        name_slots,
        lambda slot: F.array(slot["found"], normalise_value(slot, "expected")),
    )
    return has_one_value_per_key(forward_pairs) & has_one_value_per_key(reverse_pairs)


def _select_matched_items(matches: DataFrame, window: int, min_words: int) -> DataFrame:
    """Aggregate literal and template matches by document and item, keeping pairs with enough matched words."""
    literal_coverage = _merged(F.when(F.col("is_literal"), F.col("covered"))).alias(
        "literal"
    )
    per_item = matches.groupBy("key", "item_id", *_ITEM_KEY, "common_words")
    coverage = per_item.agg(_merged(F.col("covered")).alias("all"), literal_coverage)
    n_specific_words = F.col("item_words") - F.size("common_words")
    has_enough_words = F.size(F.array_except("all", "common_words")) >= F.least(
        n_specific_words, F.lit(min_words)
    )
    is_contaminated = F.when(n_specific_words >= window, has_enough_words).otherwise(
        F.size("all") == F.col("item_words")
    )
    result_cols = (
        F.size("all").alias("matched_words"),
        (F.size("all") > F.size("literal")).alias("reparameterised"),
    )
    return coverage.filter(is_contaminated).select(
        "key", "item_id", "item_words", *result_cols
    )


def _merged(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. They come from one item, so its length caps the size."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
