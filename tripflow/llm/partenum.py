"""Detect near-duplicate documents with an exact Jaccard self-join on word shingles, using PartEnum signatures.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Similar sets have similar sizes, and within
a size band they differ in a bounded number of shingles. The shingle domain is partitioned into groups of three parts,
and each pair of parts in a group is hashed into a signature. There are enough groups that two similar sets differ
in at most one part of some group, and so share the signature of its other two parts.

Three optimizations prune candidates without introducing false negatives:

* A shingle unique to one set is a known difference. It is counted rather than hashed into signatures, which
  eliminates most sets.
* Signatures are selected rarest first, stopping once any similar set must share at least one. Boilerplate sorts
  last, so it rarely generates candidates.
* Candidates are compared in bounded blocks, first by small sketches, and only while they are not yet known to be
  connected; see `candidate_cells`.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import offsets, splitmix64_hash
from tripflow.llm.candidate_cells import link_candidates
from tripflow.llm.columns import row_key
from tripflow.llm.shingles import fingerprint_documents, find_shared_shingles
from tripflow.llm.tables import look_up, stored
from tripflow.operators.components import connected_components
from tripflow.operators.running import cumulative_window
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
# Multiplier on the number of groups needed for an exact join. The extra groups allow frequent signatures to be skipped.
SPARE_GROUPS = 1.75

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))
_SIGNATURES_SCHEMA = (
    "node long, band int, spare int, group int, blank boolean, signature long"
)


def near_duplicate_classes(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id`, `kept` and `key` (see `row_key`).

    Documents are linked if the Jaccard similarity of their shingle sets is at least `min_similarity` (inclusive).
    `component_id` is the smallest id in the connected component, and `kept` marks the document with that id. Words are
    split on ASCII whitespace, with A-Z lowercased; a text of fewer than `shingle_words` words is a single shingle.

    Null text or text with no words is never linked and is always kept. Long text is never truncated. Null ids sort
    last, and rows that share an id are linked only by text similarity. Duplicate rows get identical results, empty
    input returns no rows, and other columns are ignored.
    """
    threshold = Fraction(str(min_similarity))
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError("min_similarity must be between 0.5 and 1")
    with ScratchDir(documents.sparkSession) as scratch:
        fingerprinted = stored(fingerprint_documents(documents, shingle_words), scratch)
        total_shingles = fingerprinted.agg(F.sum("n_shingles")).first()[0] or 0
        sets = stored(
            _assign_node_ids(
                find_shared_shingles(
                    documents, shingle_words, total_shingles, threshold
                )
            ),
            scratch,
        )
        edges = link_candidates(
            _build_candidate_cells(sets, threshold, scratch), sets, threshold, scratch
        )
        clusters = sets.join(connected_components(edges), "node", "left")
        # A set that was never a candidate is its own cluster, keyed by fingerprint. Node ids are shorter, so the two
        # kinds of key cannot collide.
        clusters = clusters.select(
            "fingerprint",
            F.unhex(F.hex(F.coalesce("component", "node"))).alias("class"),
        )
        clustered = skew_join(fingerprinted, clusters, ["fingerprint"], "left")
        clustered = stored(
            clustered.select(
                "key", "n_shingles", F.coalesce("class", "fingerprint").alias("class")
            )
        )

    canonical_keys = clustered.groupBy("class").agg(
        F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias("first")
    )
    canonical_key = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("key")
    )
    return skew_join(clustered, canonical_keys, ["class"]).select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
        "key",
    )


def remove_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Keep one document per `near_duplicate_classes` cluster, with all its columns. Duplicate rows collapse to one."""
    clusters = near_duplicate_classes(documents, **settings).filter(
        F.col("n_shingles") > 0
    )
    key_counts = clusters.groupBy("key", "kept").count()
    duplicates = stored(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    keyed = documents.select(F.struct("*").alias("document"), row_key().alias("key"))
    deduplicated = look_up(keyed, duplicates.select("key"), ["key"], "left_anti")
    if not (repeated_keys := duplicates.filter("kept").select("key")).isEmpty():
        deduplicated = deduplicated.unionByName(
            look_up(keyed, repeated_keys, ["key"], "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def generate_signatures(
    shared_shingles: np.ndarray, size: int, threshold: Fraction
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (band, difference budget, signatures, empty-signature mask) for each size band a set is compared in.

    Band b covers sizes up to 2 ** b, and a pair is compared in the band of its larger set. The difference budget is
    the number of differences a similar set may have among the shared shingles. Signatures have one row per group.
    """
    tolerance = (1 - threshold) / (1 + threshold)
    max_match_size = math.floor(size / threshold)
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        diff_budget = math.floor(
            tolerance * (size + min(max_match_size, 1 << band))
        ) - (size - len(shared_shingles))
        if diff_budget < 0:
            continue
        n_groups = 1 + math.ceil(
            SPARE_GROUPS * (math.floor(tolerance * (2 << band)) + 1) / 2
        )
        part_hashes = np.zeros(n_groups * _PARTS, np.uint64)
        np.add.at(
            part_hashes,
            shared_shingles % np.uint64(len(part_hashes)),
            splitmix64_hash(shared_shingles),
        )
        subset_hashes = part_hashes.reshape(n_groups, _PARTS)[:, _SUBSETS].sum(axis=2)
        salts = np.arange(subset_hashes.size, dtype=np.uint64).reshape(
            subset_hashes.shape
        ) + np.uint64(band << 40)
        yield band, diff_budget, (subset_hashes + splitmix64_hash(salts)).view(
            np.int64
        ), subset_hashes == 0


def _assign_node_ids(sets: DataFrame) -> DataFrame:
    """Assign `node` ids by ascending fraction of unique shingles, so a cluster's lowest id is its most typical set."""
    uniqueness = F.floor(127 * (1 - F.size("shared") / F.col("size")))
    node = F.shiftleft(uniqueness, 56) + F.monotonically_increasing_id()
    return sets.withColumns({"node": node, "n_shared": F.size("shared")})


def _generate_signature_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, n_rows = [], 0
        for node, size, shared in zip(
            batch["node"].to_pylist(), batch["size"].to_pylist(), batch["shared"]
        ):
            shingles = shared.values.to_numpy().view(np.uint64)
            for band, diff_budget, signatures, is_empty in generate_signatures(
                shingles, size, threshold
            ):
                # Empty signatures are not selective. Emit them only if a similar set could miss all the others.
                can_skip_empty = ((~is_empty).sum(axis=1) - 1).clip(
                    0
                ).sum() > diff_budget
                emit_mask = ~is_empty if can_skip_empty else np.ones_like(is_empty)
                group_ids = np.nonzero(emit_mask)[0].astype(np.int32)
                constants = (
                    np.full(len(group_ids), value)
                    for value in (node, np.int32(band), np.int32(diff_budget))
                )
                buffer.append(
                    (*constants, group_ids, is_empty[emit_mask], signatures[emit_mask])
                )
                n_rows += len(group_ids)
            if n_rows > 200_000:
                yield _build_signature_batch(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield _build_signature_batch(buffer)


def _build_signature_batch(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SIGNATURES_SCHEMA.split(", ")]
    return pa.record_batch([np.concatenate(column) for column in zip(*buffer)], names)


def _build_candidate_cells(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return rows of `cell`, `signature` and `node` such that any two similar sets share a cell.

    A signature's cell is the lowest node id with that signature, so a cluster's many signatures map to few cells.
    """
    signature_rows = sets.select("node", "size", "shared").mapInArrow(
        lambda batches: _generate_signature_batches(batches, threshold),
        _SIGNATURES_SCHEMA,
    )
    signatures = stored(signature_rows, scratch)
    frequencies = signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("cell")
    )
    with_frequency = skew_join(
        signatures, frequencies.filter("holders > 1"), ["signature"], "left"
    ).repartition("node")

    # One difference changes two signatures in a group, so only the first and third count against the difference budget.
    order = ("blank", F.col("holders").asc_nulls_first(), "signature")
    cost = (
        F.row_number().over(Window.partitionBy("node", "band", "group").orderBy(*order))
        % 2
    )
    preceding_cost = F.sum("cost").over(
        cumulative_window(["node", "band"], *order)
    ) - F.col("cost")
    ranked = with_frequency.withColumn("cost", cost).withColumn("spent", preceding_cost)
    candidates = ranked.filter(
        (F.col("spent") <= F.col("spare")) & (F.col("cell") != F.col("node"))
    )
    return stored(candidates.select("cell", "signature", "node"), scratch)
