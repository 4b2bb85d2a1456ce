"""Split large ZIP archives for parallel extraction.

A ZIP file ends with a central directory listing each member's offset. It is used to group adjacent members into
splits, and each split's task receives the directory and only the file chunks that contain its members. No task loads
a whole archive, or even a whole member, into memory.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.functions.months import archive_month
from tripflow.scratch import ScratchDir
from tripflow.sources import file_bytes, file_tasks

# Target split size in compressed bytes. A split starts at the first member in each byte range of this size.
SHARE_BYTES = 32 << 20
# Size of the archive tail first searched for the central directory. If it starts earlier, the tail gives its offset.
END_BYTES = 1 << 17


class ArchiveSplits:
    """Input splits for a set of large archives. File chunks are materialized in `scratch`."""

    def __init__(self, archives: DataFrame, scratch: ScratchDir):
        self._pieces = file_bytes.read_pieces(archives, scratch)
        file_sizes = self._pieces.select("file_name", "file_size").distinct()
        pending = archives.select("file_name", "modified_at").join(
            file_sizes, "file_name"
        )
        pending = pending.withColumns(
            {
                "directory": F.greatest(F.col("file_size") - END_BYTES, F.lit(0)),
                **dict.fromkeys(["share", "share_end"], F.lit(None).cast("long")),
            }
        )
        plan_splits = partial(file_tasks.plan_shares, share_bytes=SHARE_BYTES)
        results = []
        while not results or not pending.isEmpty():
            planned = self._with_pieces(pending).mapInArrow(
                plan_splits, from_arrow_schema(file_tasks.SHARE_SCHEMA)
            )
            results.append(scratch.keep(planned))
            pending = results[-1].where(F.col("share").isNull())
        self._shares = reduce(DataFrame.union, results).where(
            F.col("share").isNotNull()
        )

    def task_input(self, split_keys: DataFrame | None = None) -> DataFrame:
        """Return the extraction task input for all splits, or those matching `split_keys` on `file_name` and `share`."""
        splits = (
            self._shares
            if split_keys is None
            else self._shares.join(split_keys, ["file_name", "share"])
        )
        return self._with_pieces(
            splits.withColumn("load_month", archive_month("file_name"))
        )

    def _with_pieces(self, splits: DataFrame) -> DataFrame:
        """Join splits to their chunks, partitioned by split and sorted with the archive tail before the split's data."""
        byte_ranges = F.stack(
            F.lit(2), F.lit(0), "directory", "file_size", F.lit(1), "share", "share_end"
        )
        split_ranges = splits.select(
            "*", byte_ranges.alias("turn", "low", "high")
        ).where(F.col("low") < F.col("high"))
        # Binned range join. Chunks are binned by start offset, which may be up to one chunk before the range starts.
        bin_size = max(SHARE_BYTES, file_bytes.PIECE_BYTES)
        bins = F.sequence(
            F.floor((F.col("low") - file_bytes.PIECE_BYTES) / bin_size),
            F.floor(F.col("high") / bin_size),
        )
        chunks = self._pieces.drop("file_size").withColumn(
            "cell", F.floor(F.col("offset") / bin_size)
        )
        candidates = chunks.join(
            split_ranges.withColumn("cell", F.explode(bins)), ["file_name", "cell"]
        )
        overlapping = candidates.where(
            (F.col("offset") < F.col("high"))
            & (F.col("offset") + F.col("length") > F.col("low"))
        )
        return overlapping.repartition("file_name", "share").sortWithinPartitions(
            "file_name", "share", "turn", "offset"
        )
