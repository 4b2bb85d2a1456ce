"""Find near-duplicate embeddings with an epsilon grid order similarity join.

Based on Böhm et al., "Epsilon Grid Order" (2001). For unit vectors, a cosine similarity threshold is equivalent to
a maximum Euclidean distance, epsilon (`reach`). Vectors are sorted by their cell in an epsilon-wide grid over the
leading principal components, so a contiguous interval has a small bounding box. Pairs of intervals are split and
joined recursively, and pruned when their bounding boxes are more than epsilon apart. Spark drives the recursion down
to runs of blocks sized to fit in a task, and each task finishes it locally. A vector is shuffled once per neighbouring
run, so longer runs reduce shuffle volume.

The join is exact. Pruning works well when variance is concentrated in a few dimensions and poorly when it is uniform.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import union_components, runs
from tripflow.llm.tables import stored
from tripflow.operators.components import connected_components
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

MIN_COSINE = 0.93
GRID_DIMENSIONS = 8
# Branching factor above the block level; below it, intervals are bisected. Each leaf pair is one matrix multiplication.
FAN_OUT = 8
BLOCK_ROWS = 2048
LEAF_ROWS = 256
# Target run size. Smaller runs are used when a label has too few vectors to keep the cluster busy.
RUN_BYTES = 16 << 20
# Added to epsilon when pruning so that floating-point error never drops a link.
_TOLERANCE = 1e-6

_BLOCK_SCHEMA = (
    "space string, low array<double>, high array<double>, size long, nodes binary, copies binary, vectors binary, "
    "number_type string"
)
_TILE_RESULT_SCHEMA = "node long, links long, root long"


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Rows with the same `label` are linked if the double-precision cosine similarity of their `embedding` is at least
    `min_cosine`. `component_id` is the smallest id in the connected component, and `kept` marks rows with that id.

    Rows with a null label, or a vector that is null, empty, zero or contains a null or non-finite value, have no
    links. Vectors of different lengths are never linked. Identical vectors, including duplicate rows, always are.
    Null ids sort last. Empty input returns no rows, and other columns are ignored.
    """
    reach = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    space = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(seed), space, vector).alias(f"hash_{seed}")
            for seed in (0, 1)
        )
    )
    fingerprinted = embeddings.select(
        "vec_id",
        space.alias("space"),
        vector.alias("vector"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )

    with ScratchDir(embeddings.sparkSession) as scratch:
        by_vector = fingerprinted.filter(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint", "space", "vector"
        )
        points = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        points = stored(
            points.withColumn("node", F.monotonically_increasing_id()), scratch
        )
        axes = _principal_axes(points)
        tiles = _tiles(
            stored(_build_blocks(points, axes, reach), scratch), reach, scratch
        ).groupBy("tile")
        tile_results = stored(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, axes, min_cosine, reach),
                _TILE_RESULT_SCHEMA,
            ),
            scratch,
        )

        link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(tile_results.select("node", "root"))
        clustered = points.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        cluster_key = F.coalesce("component", "node").alias("class")
        clustered = stored(
            clustered.select("fingerprint", "first_id", n_links, cluster_key)
        )

    component_ids = clustered.groupBy("class").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_join(clustered, component_ids, ["class"]).select(
        "fingerprint", "n_links", "component_id"
    )
    joined = skew_join(
        fingerprinted.select("vec_id", "fingerprint"),
        assignments,
        ["fingerprint"],
        "left",
    )
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _to_unit_vectors(vectors: pa.ListArray, length: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad them to `length`. Resizing never increases pairwise distances."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(length, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return _normalise_rows(matrix)[:, :length]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(points: DataFrame) -> np.ndarray:
    """Return the leading eigenvectors of the covariance matrix as columns, using the most common vector length."""
    length = points.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if not length:
        return np.ones((1, GRID_DIMENSIONS))

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length + 1, length + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_unit_vectors(batch["vector"], length), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    summed = (
        points.select("vector")
        .mapInArrow(accumulate_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    moments = summed.toArrow().sort_by("entry")[1].to_numpy().reshape(length + 1, -1)
    mean = moments[-1, :-1] / moments[-1, -1]
    axes = np.linalg.eigh(
        moments[:-1, :-1] / moments[-1, -1] - np.outer(mean, mean)
    ).eigenvectors[:, ::-1]
    return np.pad(axes, ((0, 0), (0, GRID_DIMENSIONS)))[:, :GRID_DIMENSIONS]


def _build_blocks(points: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Sort points by grid cell within each `space` and pack them into one row per block, with ascending `block` ids."""

    @F.arrow_udf("array<int>")
    def compute_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(
                np.floor(_to_unit_vectors(vectors, len(axes)) @ axes / reach).astype(
                    np.int32
                )
            )
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for start, end in runs(
                batch["space"].dictionary_encode().indices.to_numpy()
            ):
                for offset in range(start, end, BLOCK_ROWS):
                    blocks.append(
                        _pack_block(
                            batch.slice(offset, min(BLOCK_ROWS, end - offset)), axes
                        )
                    )
            yield pa.RecordBatch.from_pylist(blocks)

    sort_keys = ("space", "cell", "node")
    with_cells = points.select(
        "space", "node", "copies", "vector", compute_cell("vector").alias("cell")
    )
    sorted_points = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_points.mapInArrow(pack_batches, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _pack_block(block: pa.RecordBatch, axes: np.ndarray) -> dict:
    """Serialise a block's bounding box and points, downcasting vectors to float32 when that is lossless."""
    projected = _to_unit_vectors(block["vector"], len(axes)) @ axes
    values = block["vector"].flatten().to_numpy()
    with np.errstate(over="ignore"):
        values = (
            downcast
            if np.array_equal(downcast := values.astype(np.float32), values)
            else values
        )
    arrays = {
        "nodes": block["node"].to_numpy(),
        "copies": block["copies"].to_numpy(),
        "vectors": values,
    }
    metadata = {
        "space": block["space"][0].as_py(),
        "low": projected.min(axis=0),
        "high": projected.max(axis=0),
        "size": values.nbytes,
    }
    return (
        metadata
        | {name: array.tobytes() for name, array in arrays.items()}
        | {"number_type": values.dtype.name}
    )


def _tiles(blocks: DataFrame, reach: float, scratch: ScratchDir) -> DataFrame:
    """Assign blocks to tiles. Each `tile` is a single `run` or a pair of runs that may be linked."""
    space_window = Window.partitionBy("space")
    ordered_window = space_window.orderBy("block")
    min_runs = math.sqrt(2 * blocks.sparkSession.sparkContext.defaultParallelism)
    run_bytes = F.least(F.sum("size").over(space_window) / min_runs, F.lit(RUN_BYTES))
    bucket = F.floor(
        (F.sum("size").over(ordered_window) - F.col("size")) / run_bytes
    ).alias("stretch")
    run_index = F.dense_rank().over(space_window.orderBy("stretch")).cast("long") - 1
    run_id = F.min("block").over(Window.partitionBy("space", "stretch"))
    boxes = blocks.select("space", "block", "low", "high", bucket).withColumns(
        {"place": run_index, "run": run_id}
    )
    boxes = stored(boxes, scratch)
    return (
        _find_candidate_run_pairs(boxes, reach)
        .join(boxes.select("run", "block"), "run")
        .join(blocks, "block")
    )


def _find_candidate_run_pairs(boxes: DataFrame, reach: float) -> DataFrame:
    """Return each candidate run pair as a `tile` with one row per `run`. Boxes in the same run share a `place`."""
    max_run_index = boxes.agg(F.max("place")).first()[0] or 0
    pairs = boxes.select(
        "space", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    spans = [
        FAN_OUT**level for level in range(64) if FAN_OUT**level <= max_run_index
    ] or [1]
    for span in reversed(spans):
        intervals = boxes.groupBy(
            "space", F.floor(F.col("place") / span).alias("interval")
        ).agg(
            F.struct(
                _bounding_box_corner(F.min, "low"),
                _bounding_box_corner(F.max, "high"),
                F.min("run").alias("run"),
            ).alias("box")
        )
        for side in ("left", "right"):
            first_child = F.col(side).cast("long") * FAN_OUT
            child_pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))
            )
            pairs = child_pairs.drop(f"{side}_box").join(
                intervals.toDF("space", side, f"{side}_box"), ["space", side]
            )
        pairs = pairs.filter(
            (F.col("left") <= F.col("right"))
            & (_squared_box_distance("left_box", "right_box") <= reach**2)
        )
    tile = F.array_distinct(F.array("left_box.run", "right_box.run"))
    return pairs.select(tile.alias("tile"), F.explode(tile).alias("run"))


def _bounding_box_corner(agg_func: Callable[[Column], Column], name: str) -> Column:
    return F.array(
        *(agg_func(F.col(name)[axis]) for axis in range(GRID_DIMENSIONS))
    ).alias(name)


def _squared_box_distance(left: str, right: str) -> Column:
    def compute_gap(axis: int) -> Column:
        below, above = (
            F.col(f"{a}.low")[axis] - F.col(f"{b}.high")[axis]
            for a, b in ((left, right), (right, left))
        )
        return F.greatest(below, above, F.lit(0.0))

    return sum(compute_gap(axis) ** 2 for axis in range(GRID_DIMENSIONS))


def _join_tile(
    tile: pa.Table, axes: np.ndarray, min_cosine: float, reach: float
) -> pa.Table:
    """Self-join one run or join two, returning the link count (`links`) and component `root` of each linked `node`."""
    blocks = tile.sort_by("block").to_pylist()
    nodes, row_counts = (
        np.frombuffer(b"".join(block[name] for block in blocks), np.int64)
        for name in ("nodes", "copies")
    )
    sizes = [len(block["nodes"]) // nodes.itemsize for block in blocks]
    vectors = (
        np.frombuffer(block["vectors"], block["number_type"]) for block in blocks
    )
    unit_vectors = np.concatenate(
        [
            _normalise_rows(values.reshape(size, -1))
            for values, size in zip(vectors, sizes)
        ]
    )
    projected = unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    first_run = range(
        sum(
            size
            for block, size in zip(blocks, sizes)
            if block["run"] == blocks[0]["run"]
        )
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    # Merging components scans every point, so buffer links until they outnumber the points.
    link_buffer = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    for left, right in find_candidate_leaf_pairs(
        projected, first_run, range(len(first_run), len(nodes)) or first_run, reach
    ):
        is_link = (
            unit_vectors[left.start : left.stop]
            @ unit_vectors[right.start : right.stop].T
            >= min_cosine
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_link, 1) if left == right else is_link
        )
        left_indices = left_indices + left.start
        right_indices = right_indices + right.start
        np.add.at(link_counts, left_indices, row_counts[right_indices])
        np.add.at(link_counts, right_indices, row_counts[left_indices])
        link_buffer.append(np.stack([left_indices, right_indices]))
        if (n_buffered := n_buffered + len(left_indices)) > len(nodes):
            union_components(roots, *np.concatenate(link_buffer, axis=1))
            link_buffer, n_buffered = link_buffer[:1], 0
    union_components(roots, *np.concatenate(link_buffer, axis=1))
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": min_node_ids[roots]}
    ).filter(link_counts > 0)


def find_candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, reach: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two equal or disjoint intervals, yielding leaf pairs with bounding boxes within `reach`."""
    left_points = points[left.start : left.stop]
    right_points = points[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    ).clip(0)
    if gaps @ gaps > reach**2:
        return
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= LEAF_ROWS:
        yield left, right
        return
    head = longer[: len(longer) // 2]
    tail = longer[len(longer) // 2 :]
    for pair in (
        ((head, head), (head, tail), (tail, tail))
        if left == right
        else ((shorter, head), (shorter, tail))
    ):
        yield from find_candidate_leaf_pairs(points, *pair, reach)
