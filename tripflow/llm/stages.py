"""Corpus pipeline stages that wrap the operators. Each takes documents and, except for packing, returns documents.

Every stage processes texts of any length without truncation, returns no rows for empty input, and passes extra
columns through regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, packing, partenum, quality, secrets
from tripflow.llm.tables import read_corpus_table
from tripflow.llm.tokenizer import resolve_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def is_held_out() -> Column:
    """Return true for the third of ids whose labels are held out from training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_ranker(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Ranker:
    return quality.fit_ranker(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents accepted by a ranker trained on `labels`, or all of them if there are no training labels.

    Null and empty texts are scored like any other. Ties with the threshold are kept, and rows are not deduplicated.
    """
    return docs.filter(train_ranker(spark, docs, data_dir).score() >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Null and blank texts never match and are kept."""
    return partenum.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every row whose text contains one or more items from `benchmark`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. No rows are dropped, and rows without detected secrets are unchanged."""
    masked_df = secrets.redact_secrets(
        docs.select(F.struct("*").alias("original"), "text")
    )
    n_chars = F.when(
        F.col("text") != F.col("original.text"), F.length("text")
    ).otherwise(F.col("original")["n_chars"])
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return masked_df.select(
        *(
            updated_cols.get(name, F.col("original")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into chunks of training sequences; see `pack_documents` for the schema and edge cases."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
