"""Filter and verify groups of candidate similar sets to produce edges, without materializing all pairs.

A cell is a group of candidate sets identified by its lowest `node`, the representative. The other sets, its members,
are given as (`cell`, `node`) rows. Every stage preserves one invariant: similar sets that shared a cell still do.

1. Split each large cell whose members share few signatures into one part per signature.
2. Filter cells using sketches of about one byte per shingle, which give a lower bound on the set difference (Sandes,
   Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
3. Verify the remaining candidates against the full sets, which are shuffled only at this stage. Each resulting cell
   is connected by verified edges.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import union_components, offsets, splitmix64_hash
from tripflow.llm.tables import stored
from tripflow.operators.skew import estimate_hot_keys, skew_join
from tripflow.scratch import ScratchDir

# Approximate block size in sets, sketches, or 64-bit words of either, whichever limit is reached first.
BLOCK_SETS = 256
BLOCK_SKETCHES = 2_048
BLOCK_WORDS = 500_000
# Minimum sketch bits per shingle of the largest set it is compared with. Must be a power of two.
SKETCH_BITS = 4

# Approximate cost of shuffling one sketch to a task, measured in comparisons.
_COMPARISONS_PER_MOVE = 100
_WORDS_PER_STEP = 1 << 18
_PARTITION_KEY = ["cell", "part"]
_UNSPLIT_PART = 0


def link_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return (`cell`, `node`) edges with the same connected components as all similar pairs within the cells.

    `candidates` has one row for each `signature` that assigned a `node` to a `cell`. `sets` has each `node`'s `size`,
    its potentially `shared` shingles, and their count, `n_shared`. Both inputs must be materialized.
    """
    sketches = sets.select("node", "size", "n_shared", "shared").mapInArrow(
        lambda batches: _sketch_batches(batches, similarity),
        "node long, size long, n_shared int, content array<long>",
    )
    sketches = stored(sketches.withColumn("words", F.size("content")), scratch)
    filtered_cells = _narrow(
        split_sparse_cells(candidates, scratch),
        sketches,
        _fold_sketches,
        BLOCK_SKETCHES,
        similarity,
        scratch,
    )
    full_sets = sets.withColumns(
        {"content": F.col("shared"), "words": F.col("n_shared")}
    )
    return _narrow(
        filtered_cells.withColumn("part", F.lit(_UNSPLIT_PART)),
        full_sets,
        _build_shingle_bitsets,
        BLOCK_SETS,
        similarity,
        scratch,
    )


def split_sparse_cells(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (`cell`, `part`, `node`) rows, splitting a cell by signature only if that lowers its estimated cost.

    Near-duplicates share many signatures and stay in one part. Pages assembled from boilerplate have only a few
    signatures each, and mostly overlap only with the representative.
    """
    cost = F.col("count").cast("double") * (F.col("count") + _COMPARISONS_PER_MOVE)
    members = stored(candidates.select("cell", "node").distinct(), scratch).withColumn(
        "part", F.lit(_UNSPLIT_PART).cast("long")
    )
    large_cells = members.groupBy("cell").count().filter(F.col("count") > BLOCK_SETS)
    large_cells = stored(large_cells.select("cell", cost.alias("as_one")), scratch)
    if large_cells.isEmpty():
        return members

    hot_keys = estimate_hot_keys(candidates, ["cell"])
    part_sizes = (
        skew_join(candidates, large_cells, ["cell"], "left_semi", hot_keys)
        .groupBy("cell", "signature")
        .count()
    )
    cell_costs = (
        part_sizes.groupBy("cell")
        .agg(F.sum(cost).alias("in_parts"))
        .join(large_cells, "cell")
    )
    sparse_cells = stored(
        cell_costs.filter("in_parts < as_one").select("cell"), scratch
    )
    split_members = skew_join(
        candidates, sparse_cells, ["cell"], "left_semi", hot_keys
    ).withColumnRenamed("signature", "part")
    return skew_join(
        members, sparse_cells, ["cell"], "left_anti", hot_keys
    ).unionByName(split_members)


def sketch(shared: np.ndarray, size: int, similarity: Fraction) -> np.ndarray:
    """Build an XOR bitmap sketch in which each shingle flips one bit. Its length in words is a power of two.

    Common shingles flip the same bits, so the Hamming distance between two sketches is a lower bound on the size of
    their sets' symmetric difference. This still holds after XOR-folding the longer sketch to the shorter one's length.
    """
    num_bits = max(64, SKETCH_BITS << (math.floor(size / similarity) - 1).bit_length())
    flip_counts = np.bincount(
        (splitmix64_hash(shared) & np.uint64(num_bits - 1)).view(np.int64),
        minlength=num_bits,
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["shared"], batch["size"].to_pylist())
        sketches = [
            sketch(shared.values.to_numpy().view(np.uint64), size, similarity)
            for shared, size in rows
        ]
        content = pa.array(
            [words.view(np.int64) for words in sketches], pa.list_(pa.int64())
        )
        yield batch.drop_columns("shared").append_column("content", content)


def _narrow(
    cells: DataFrame,
    contents: DataFrame,
    as_bits: Callable[[pa.ListArray], np.ndarray],
    block_size: int,
    similarity: Fraction,
    scratch: ScratchDir,
) -> DataFrame:
    """Refine each cell part into its connected components, based on the similarity of `contents`.

    Each block of a part is first processed with the representative, which most near-duplicates match. Only members
    not connected to it are then compared with the other blocks, so a large group of near-duplicates costs about one
    comparison per member.
    """

    def find_components(tiles: DataFrame) -> DataFrame:
        tile_contents = tiles.join(
            contents.select("node", "size", "n_shared", "content"), "node"
        )
        roots = tile_contents.groupBy(*_PARTITION_KEY, "row", "column").applyInArrow(
            lambda tile: _find_tile_components(tile, as_bits, similarity),
            "cell long, part long, node long, root long",
        )
        return stored(roots, scratch)

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        return df.select(
            *_PARTITION_KEY,
            "node",
            row.alias("row"),
            column.alias("column"),
            F.lit(is_probe).alias("probes"),
        )

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        num_blocks = F.greatest(F.count("*") / block_size, F.sum("words") / BLOCK_WORDS)
        return stored(
            df.groupBy(*_PARTITION_KEY).agg(
                F.ceil(num_blocks).cast("int").alias(output_col)
            ),
            scratch,
        )

    member_sizes = cells.withColumn("part", F.col("part").cast("long")).join(
        contents.select("node", "words"), "node"
    )
    member_sizes = stored(member_sizes, scratch)
    hot_keys = estimate_hot_keys(member_sizes, _PARTITION_KEY)
    column_counts = count_blocks(member_sizes, "columns")
    members = skew_join(member_sizes, column_counts, _PARTITION_KEY, heavy=hot_keys)
    representatives = assign_tiles(
        column_counts.withColumn("node", F.col("cell")),
        F.lit(0),
        _explode_blocks("columns"),
        True,
    )
    components = find_components(
        assign_tiles(members, F.lit(0), _assign_block("columns"), True).unionByName(
            representatives
        )
    )

    unmatched = components.filter(F.col("root") != F.col("cell")).select(
        *_PARTITION_KEY, "node"
    )
    unmatched = stored(
        members.filter("columns > 1").join(
            unmatched, [*_PARTITION_KEY, "node"], "left_semi"
        ),
        scratch,
    )
    if not unmatched.isEmpty():
        row_counts = count_blocks(unmatched, "rows")
        probes = assign_tiles(
            skew_join(unmatched, row_counts, _PARTITION_KEY, heavy=hot_keys),
            _assign_block("rows"),
            _explode_blocks("columns"),
            True,
        )
        targets = assign_tiles(
            skew_join(members, row_counts, _PARTITION_KEY, heavy=hot_keys),
            _explode_blocks("rows"),
            _assign_block("columns"),
            False,
        )
        components = components.unionByName(
            find_components(probes.unionByName(targets))
        )
    return (
        components.filter(F.col("root") != F.col("node"))
        .select(F.col("root").alias("cell"), "node")
        .distinct()
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.hash("node"), F.col(block_count_col))


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(block_count_col) - 1))


def _find_tile_components(
    tile: pa.Table, as_bits: Callable[[pa.ListArray], np.ndarray], similarity: Fraction
) -> pa.Table:
    """Label each set with its `root`, the lowest node in its component, using only edges that involve a probe."""
    tile = tile.sort_by("node").combine_chunks()
    nodes, sizes, n_shared, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "n_shared", "probes")
    )
    bits = as_bits(tile["content"].chunk(0))
    # Two sets are similar if `scale` times their distance over shared shingles is at most the sum of their budgets.
    scale = similarity.denominator + similarity.numerator
    distance_budgets = (
        similarity.denominator - similarity.numerator
    ) * sizes - scale * (sizes - n_shared)

    indices = np.arange(len(nodes))
    probe_indices = np.flatnonzero(is_probe)
    roots = indices.copy()
    batch_size = max(1, _WORDS_PER_STEP // bits.size)
    for start in range(0, len(probe_indices), batch_size):
        probe_batch = probe_indices[start : start + batch_size, None]
        batch_indices, right = np.nonzero(
            (roots != roots[probe_batch]) & ((indices > probe_batch) | ~is_probe)
        )
        left = probe_batch[batch_indices, 0]
        hamming_distances = np.bitwise_count(bits[left] ^ bits[right]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (
            scale * hamming_distances
            <= distance_budgets[left] + distance_budgets[right]
        )
        union_components(roots, left[is_similar], right[is_similar])
    return pa.table(
        {
            "cell": tile["cell"],
            "part": tile["part"],
            "node": nodes,
            "root": nodes[roots],
        }
    )


def _fold_sketches(sketches: pa.ListArray) -> np.ndarray:
    """XOR-fold all sketches to the length of the shortest, returning one row of words per sketch."""
    lengths = sketches.value_lengths().to_numpy()
    chunks = sketches.flatten().to_numpy().view(np.uint64).reshape(-1, lengths.min())
    return np.bitwise_xor.reduceat(chunks, offsets(lengths // lengths.min())[:-1])


def _build_shingle_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a row of words, with one bit per distinct shingle across all sets."""
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    set_offsets = offsets(sets.value_lengths().to_numpy())
    bitsets = []
    mask = np.zeros(-(-len(encoded.dictionary) // 64) * 64, bool)
    for start, end in zip(set_offsets[:-1], set_offsets[1:]):
        mask[codes[start:end]] = True
        bitsets.append(np.packbits(mask).view(np.uint64))
        mask[codes[start:end]] = False
    return np.stack(bitsets)
