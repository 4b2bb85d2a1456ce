import math
from itertools import combinations

import numpy as np

from tests.llm.support import min_component_ids
from tests.support import assert_same_rows
from tripflow.llm import grid_join
from tripflow.llm.grid_join import find_candidate_leaf_pairs, link_embeddings


def run_link_embeddings(spark, rows, min_cosine=0.93):
    schema = "vec_id long, embedding array<double>, label int, node string, space string, kept string"
    return link_embeddings(
        spark.createDataFrame([(*row, "a", "b", "c") for row in rows], schema),
        min_cosine,
    )


def brute_force_components(rows, min_cosine=0.93):
    def normalize(vector):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    normalized = [
        (index, label, normalize(vector))
        for index, (_, vector, label) in enumerate(rows)
    ]
    valid = [
        (index, (label, len(vector)), vector)
        for index, label, vector in normalized
        if vector is not None
    ]
    pairs = combinations((entry for entry in valid if entry[1][0] is not None), 2)
    edges = [
        (i, j)
        for (i, key_i, vec_i), (j, key_j, vec_j) in pairs
        if key_i == key_j and vec_i @ vec_j >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    components = min_component_ids(ids, edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, components)
    ]


def test_degrees_and_components_match_brute_force(spark, monkeypatch):
    for name, value in {"BLOCK_ROWS": 12, "LEAF_ROWS": 4, "FAN_OUT": 3}.items():
        monkeypatch.setattr(grid_join, name, value)
    rng = np.random.default_rng(0)
    scales = np.geomspace(1, 0.02, 12)
    vectors = [(vector * scales).tolist() for vector in rng.normal(size=(300, 12))]
    rows = [(index, vector, index % 3 // 2) for index, vector in enumerate(vectors)]
    rows += [
        (400 + step, [math.cos(step / 3), math.sin(step / 3)], 0) for step in range(12)
    ]
    rows += [(500 + index, vectors[0], 0) for index in range(30)]
    rows += [
        rows[1],
        (None, vectors[3], 0),
        (None, [1.0], 5),
        (600, vectors[0], None),
        (601, vectors[0], None),
    ]
    rows += [
        (610, [1e200, 2e200], 7),
        (611, [1e-200, 2e-200], 7),
        (612, [1.0, 2.0, 0.0], 7),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [
        (700 + index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)
    ]
    expected = brute_force_components(rows)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 280
    assert_same_rows(run_link_embeddings(spark, rows), expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 0),
        (2, [1.0, 1.0, 1.0, 1.0], 0),
        (3, [-1.0, 0.0, 0.0, 0.0], 0),
    ]
    assert_same_rows(
        run_link_embeddings(spark, rows, 0.5),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_shuffle_bounds_vector_replication_and_keeps_source_precision(
    spark, monkeypatch
):
    def record_shuffle_bytes(*args):
        shuffle_bytes.append(
            (tiles_df := original_tiles(*args))
            .selectExpr("sum(length(vectors))")
            .first()[0]
        )
        return tiles_df

    shuffle_bytes = []
    original_tiles = grid_join._tiles
    monkeypatch.setattr(grid_join, "BLOCK_ROWS", 10)
    monkeypatch.setattr(grid_join, "_tiles", record_shuffle_bytes)
    vectors = np.random.default_rng(1).normal(size=(1_000, 16)).astype(np.float32)
    rows = [(index, vector, 0) for index, vector in enumerate(vectors.tolist())]
    assert_same_rows(
        run_link_embeddings(spark, rows, 0.75), brute_force_components(rows, 0.75)
    )
    assert (
        shuffle_bytes[0]
        <= (math.sqrt(2 * spark.sparkContext.defaultParallelism) + 1) * vectors.nbytes
    )


def test_prunes_distant_leaf_pairs():
    grid = np.linspace(-1, 1, 8_192)[:, None]
    all_indices = range(8_192)
    leaf_pairs = list(find_candidate_leaf_pairs(grid, all_indices, all_indices, 0.01))
    assert len(leaf_pairs) == 2 * 8_192 // grid_join.LEAF_ROWS - 1


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(run_link_embeddings(spark, []), [])
