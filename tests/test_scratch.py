from pathlib import Path
from unittest.mock import Mock

import pytest

from tripflow.scratch import ScratchDir, IterationCheckpointer, get_checkpoint_dir
from tripflow.session import default_settings


def session_without_a_shared_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_results_are_written_to_configured_checkpoint_dir(spark):
    (file,) = ScratchDir(spark).keep(spark.range(0, 3, 1, 1)).inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_a_shared_folder(master))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    spark = session_without_a_shared_folder("local[2]")
    get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(0, 3, 1, 1))
    (first_file,) = first_df.inputFiles()
    assert checkpointer.advance(first_df.union(first_df)).count() == 6
    assert not Path(first_file.removeprefix("file://")).exists()


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    with default_settings(spark, {configured_key: "3", unset_key: "8000"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "8000",
        )
    assert spark.conf.get(unset_key, None) is None
