"""Pre-filter the input of a join or aggregation with a Bloom filter, so that only candidate rows are shuffled.

The filter is built from the target keys and broadcast as a table of 64-bit words. Its size is bounded regardless of
the number of keys. More keys only raise the false positive rate; there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.scratch import ScratchDir

# At this size, three million keys give a false positive rate of about 1 in 60.
FILTER_WORDS = 1 << 19
# Each key sets three bits in one word. The bit positions are the 6-bit slices of its hash at these offsets.
_HASH_BIT_OFFSETS = (58, 52, 46)


def split_by_bloom_filter(
    df: DataFrame,
    hashes: Sequence[Column],
    target_hashes: DataFrame,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into candidates (any of `hashes` may be in `target_hashes`) and other rows.

    `target_hashes` has a single column of `xxhash64` values. Candidates can include false positives, so callers must
    still compare the actual keys. Both results read `df` and the filter, which is materialized in `scratch`.
    """
    key_hash = F.col(target_hashes.columns[0])
    bloom_filter = scratch.keep(
        target_hashes.groupBy(_word_index(key_hash).alias("word")).agg(
            F.bit_or(_bit_mask(key_hash)).alias("bits")
        )
    )
    joined, is_candidate = df, F.lit(False)
    for i, value in enumerate(hashes):
        word_col, bits_col = f"_word_{i}", f"_bits_{i}"
        joined = joined.join(
            F.broadcast(bloom_filter.toDF(word_col, bits_col)),
            _word_index(value) == F.col(word_col),
            "left",
        )
        is_candidate |= (
            F.col(bits_col).bitwiseAND(_bit_mask(value)).eqNullSafe(_bit_mask(value))
        )
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)


def _word_index(value: Column) -> Column:
    return F.pmod(value, F.lit(FILTER_WORDS))


def _bit_mask(value: Column) -> Column:
    positions = (
        F.shiftrightunsigned(value, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
