import string
import zlib

import numpy as np
import pytest

from tests.llm.support import documents, random_words, random_text
from tests.support import assert_same_rows, read_rows
from tripflow.llm import jobs, tables
from tripflow.llm.quality import (
    classify_quality,
    fit_preferences,
    fit_ranker,
    extract_text_features,
)


def generate_low_quality_text(seed: int) -> str:
    """Return synthetic low-quality text: all caps, a single repeated word, or symbol-heavy."""
    words = random_words(seed, 60)
    return [" ".join(words).upper(), f"{words[0]} " * 60, "### ".join(words)][seed % 3]


CORPUS = [
    (
        doc_id,
        (
            generate_low_quality_text(doc_id)
            if doc_id % 4 == 0
            else random_text(doc_id, 30 + doc_id)
        ),
    )
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(60)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def ranker(spark):
    invalid_labels = [(None, 0), (61, None), (62, 0), (62, 1), (999, 0), LABELS[0]]
    return fit_ranker(
        documents(spark, CORPUS, ["label", "statistics"]),
        labels(spark, LABELS + invalid_labels),
    )


def test_classifies_unlabeled_documents(spark, ranker):
    predictions_df = classify_quality(documents(spark, CORPUS[60:]), ranker).select(
        "doc_id", "predicted"
    )
    assert_same_rows(
        predictions_df, [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(60, 120)]
    )


def test_score_depends_only_on_full_text(spark, ranker):
    good_text = random_text("good", 2_000)
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (None, good_text),
        (3, good_text),
        (4, f"{good_text} {generate_low_quality_text(2) * 2_000}"),
    ]
    scored_rows = classify_quality(documents(spark, rows, ["score"]), ranker).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == 3
    assert {row.doc_id: row.predicted for row in scored_rows if row.text} == {
        3: 1,
        None: 1,
        4: 0,
    }


def test_scores_equal_sigmoid_of_weighted_features(spark, ranker):
    raw_scores = (
        np.array([extract_text_features(text) for _, text in CORPUS]) @ ranker.weights
    )
    expected = enumerate((1 / (1 + np.exp(ranker.threshold - raw_scores))).tolist())
    assert_same_rows(
        classify_quality(documents(spark, CORPUS), ranker).select("doc_id", "score"),
        expected,
    )


def test_fit_preferences_matches_reference_gradient_descent():
    rng = np.random.default_rng(1)
    features, (winners, losers) = rng.normal(size=(50, 4)), rng.integers(
        0, 50, (2, 3_000)
    )
    differences = features[winners] - features[losers]
    weights = np.zeros(4)
    for _ in range(500):
        weights += (differences / (1 + np.exp(differences @ weights))[:, None]).mean(
            axis=0
        ) - 0.01 * weights
    assert fit_preferences(features, winners, losers, ridge=0.01) == pytest.approx(
        weights, abs=1e-4
    )


def test_detects_gibberish_formatted_like_prose(spark):
    vocabulary = random_words("vocabulary", 300)
    letters = string.ascii_lowercase
    corpus = []
    for doc_id in range(200):
        rng = np.random.default_rng(doc_id)
        text = " ".join(vocabulary[rank % 300] for rank in rng.zipf(1.3, 150))
        shuffled_letters = "".join(rng.permutation(list(letters)))
        corpus.append(
            (
                doc_id,
                (
                    text
                    if doc_id % 2
                    else text.translate(str.maketrans(letters, shuffled_letters))
                ),
            )
        )
    ranker = fit_ranker(
        documents(spark, corpus),
        labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)]),
    )
    predictions_df = classify_quality(documents(spark, corpus[100:]), ranker).select(
        "doc_id", "predicted"
    )
    assert_same_rows(
        predictions_df, [(doc_id, doc_id % 2) for doc_id in range(100, 200)]
    )


def test_broadcast_and_shuffle_joins_produce_same_ranker(spark, monkeypatch):
    corpus_df = documents(spark, CORPUS)
    labels_df = labels(spark, LABELS)
    broadcast_ranker = fit_ranker(corpus_df, labels_df)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    shuffle_ranker = fit_ranker(corpus_df, labels_df)
    assert (
        np.array_equal(broadcast_ranker.weights, shuffle_ranker.weights)
        and broadcast_ranker.threshold == shuffle_ranker.threshold
    )


def test_reject_share_applies_to_full_corpus(spark):
    corpus_df = documents(spark, CORPUS)
    ranker = fit_ranker(
        corpus_df, labels(spark, LABELS), reject_share=0.25, sample_per_label=12
    )
    assert classify_quality(corpus_df, ranker).filter("predicted = 0").count() == 30


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_all_documents_pass_with_neutral_score_without_preference_pairs(spark, known):
    corpus_df = documents(spark, CORPUS[:3])
    scored_df = classify_quality(corpus_df, fit_ranker(corpus_df, labels(spark, known)))
    assert_same_rows(scored_df.select("score", "predicted"), [(0.5, 1)] * 3)


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert_same_rows(
        classify_quality(empty_df, fit_ranker(empty_df, labels(spark, LABELS))), []
    )


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (rng.logistic(size=len(left)) < (left - right) @ true_weights)[:, None]
    features = np.concatenate(
        [np.where(left_wins, left, right), np.where(left_wins, right, left)]
    )
    fitted_weights = fit_preferences(
        features, *np.arange(len(features)).reshape(2, -1), ridge=1e-5
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    scored_rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
