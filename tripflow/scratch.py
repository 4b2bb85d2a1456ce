"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripflow.filesystem import WorkFolder
from tripflow.session import default_settings

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods larger than this; above it, Spark falls back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return sc.getCheckpointDir()


def write_and_read(
    df: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.options(**(options or {})).parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


class ScratchDir(WorkFolder):
    """A per-job scratch directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/tripflow")
        self._spark = spark

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage.

        Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size
        statistics, so it is broadcast only if it really is small.
        """
        return write_and_read(df, f"{self.path}/{uuid4().hex}", self._spark, options)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result depends on. Files remain until the checkpoint directory is cleared."""
    return ScratchDir(df.sparkSession).keep(df)


class IterationCheckpointer:
    """Checkpoints each iteration's state to shared storage, deleting the previous state once the new one is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: ScratchDir | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous_dir, self._latest = self._latest, ScratchDir(self._spark)
        checkpointed_state = self._latest.keep(state)
        if previous_dir is not None:
            previous_dir.remove()
        return checkpointed_state
