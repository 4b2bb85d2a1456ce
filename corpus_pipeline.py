"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. Secrets are masked after
deduplication and decontamination, which should operate on the original text.
"""

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import stages
from tripflow.llm.tables import read_corpus_table, stored
from tripflow.scratch import ScratchDir

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.mask_secrets),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared scratch directory and deleted once the next output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        scratch_dir = ScratchDir(spark)
        docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs
