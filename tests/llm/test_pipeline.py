import pytest

import corpus_pipeline
from tests.llm.support import random_text
from tests.support import assert_same_rows
from tripflow.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, score string, original string"
QUESTION = random_text("question", 25)
# Fake credential, for testing only.
TEXT_WITH_SECRET = f'{random_text("leak", 80)} token = "0123456789abcdef"'
HIGH_QUALITY_TEXTS = {doc_id: random_text(doc_id, 50 + doc_id) for doc_id in range(40)}
LOW_QUALITY_TEXTS = {
    doc_id: random_text(doc_id, 80).upper().replace(" ", "!! ")
    for doc_id in range(40, 60)
}
INJECTED_TEXTS = {
    60: f"{HIGH_QUALITY_TEXTS[3]} more",
    61: HIGH_QUALITY_TEXTS[4],
    62: f"{random_text(62, 60)} {QUESTION}",
    63: TEXT_WITH_SECRET,
}


def rows(texts):
    return [
        (doc_id, text, None, "web", None if text is None else len(text), *"abc")
        for doc_id, text in texts
    ]


def write_tables(spark, folder, texts):
    labels = [(doc_id, int(doc_id in HIGH_QUALITY_TEXTS)) for doc_id in range(60)]
    spark.createDataFrame(rows(texts), SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = [
        *(HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
        (5, HIGH_QUALITY_TEXTS[5]),
        (None, random_text("no id", 70)),
    ]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = stored(stage(spark, docs_df, folder))
    return stage_outputs


@pytest.mark.parametrize(
    ("stage", "also"),
    [
        ("quality", [5, 60, 61, 62, 63]),
        ("near_duplicates", [62, 63]),
        ("decontamination", [63]),
        ("secrets", [63]),
    ],
)
def test_each_stage_removes_only_targeted_content(results, stage, also):
    texts = HIGH_QUALITY_TEXTS | INJECTED_TEXTS | {None: random_text("no id", 70)}
    if stage == "secrets":
        texts[63] = TEXT_WITH_SECRET.replace("0123456789abcdef", "<redacted>")
    assert_same_rows(
        results[stage],
        rows((doc_id, texts[doc_id]) for doc_id in [*HIGH_QUALITY_TEXTS, None, *also]),
    )


def test_packs_remaining_documents(results):
    packed_df = results["packing"].filter("start = 0").select("doc_id")
    assert_same_rows(
        packed_df, [(doc_id,) for doc_id in [*HIGH_QUALITY_TEXTS, None, 63]]
    )


@pytest.mark.parametrize(
    "name", ["quality", "near_duplicates", "decontamination", "secrets"]
)
def test_null_and_empty_texts_pass_through_unchanged(spark, tmp_path, name):
    folder = write_tables(spark, tmp_path, [(100, None), (101, ""), (None, None)])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert_same_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder), docs_df.collect()
    )


def test_detects_contamination_and_secrets_at_end_of_long_text(spark, tmp_path):
    long_text = random_text("long", 100_000)
    folder = write_tables(
        spark,
        tmp_path,
        [(1, f"{long_text} {QUESTION}"), (2, f"{long_text} {TEXT_WITH_SECRET}")],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("quality", "decontamination", "secrets"):
        docs_df = stored(dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder))
    assert_same_rows(
        docs_df,
        rows(
            [
                (
                    2,
                    f"{long_text} {TEXT_WITH_SECRET}".replace(
                        "0123456789abcdef", "<redacted>"
                    ),
                )
            ]
        ),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_same_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), [])
