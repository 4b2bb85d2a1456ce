"""Synthetic text and small DataFrame builders for the corpus tests."""

import hashlib
import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def random_words(seed: object, length: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(length)
    ]


def random_text(seed: object, length: int) -> str:
    return " ".join(random_words(seed, length))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Create a (doc_id, text) DataFrame in up to three partitions, with `clashing` columns to test name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in clashing)]
    )
    return spark.createDataFrame([(*row, *clashing) for row in rows], schema).coalesce(
        3
    )


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def create_turns_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: Sequence[str] = ()
) -> DataFrame:
    """Create a (conv_id, turn, role, text) DataFrame, with `clashing` columns to test name collisions."""
    schema = ", ".join(
        [
            "conv_id long, turn long, role string, text string",
            *(f"{name} string" for name in clashing),
        ]
    )
    return spark.createDataFrame([(*row, *clashing) for row in rows], schema).coalesce(
        3
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
