"""Jobs that run each corpus operator over a full table in a data directory. Each takes (spark, data_dir).

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding, label) and `pages` (page_id, url, html). Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    decontamination,
    grid_join,
    html_text,
    licenses,
    partenum,
    quality,
    secrets,
    stages,
    warc,
)
from tripflow.llm.tables import read_corpus_table
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.tokenizer import resolve_tokenizer_path
from tripflow.scratch import ScratchDir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.75."""
    return partenum.near_duplicate_classes(_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        _documents(spark, data_dir), benchmark
    ).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the fixed-pattern matches, plus all detected spans."""
    pattern_findings = F.filter(
        "secrets", lambda finding: finding["kind"].isin(*secrets.PATTERN_KINDS)
    )
    return secrets.scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_secrets(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS),
        F.sha2(secrets.list_spans(pattern_findings), 256).alias("base_sha256"),
        secrets.list_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out third."""
    documents = _documents(spark, data_dir)
    scored = quality.classify_quality(
        documents, stages.train_ranker(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", stages.is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents over the context limit."""
    counted = count_tokens(
        _documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine similarity threshold of 0.93."""
    return grid_join.link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score: 1 if a license is named, else the best template containment."""
    mention_labels = F.col("mentions.label")
    match_labels = F.col("matches.label")
    score = F.when(F.size("mentions") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    )
    return licenses.scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        _join_distinct_labels(mention_labels).alias("base_labels"),
        _join_distinct_labels(F.concat(mention_labels, match_labels)).alias("labels"),
        score.alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, then read back each record's metadata."""
    archive_dir = f"{ScratchDir(spark).path}/archives"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "problem",
    )
    return warc.read_warc(spark, archive_dir, with_payloads=False).select(*columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = stages.pack(spark, _documents(spark, data_dir), data_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count_secrets(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda finding: finding["kind"] == kind)).cast(
        "long"
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
