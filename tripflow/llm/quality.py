"""A document quality classifier trained as a Bradley-Terry ranking model.

The probability that one document is preferred to another is the logistic function of the difference between their
strengths (raw scores), which are linear in the text features. Only differences are learned, so the model has no
intercept and is insensitive to class imbalance. The decision threshold is then set at a quantile of the raw scores.

The features are text layout statistics and the relative frequencies of hashed words and hashed byte bigrams.
"""

import zlib
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import splitmix64_hash
from tripflow.llm.columns import map_texts, row_key, sanitize_text
from tripflow.llm.tables import is_small, stored
from tripflow.operators.skew import skew_join
from tripflow.scratch import ScratchDir

# Maximum number of training documents per label, and the number of pairwise comparisons per document.
SAMPLE_PER_LABEL = 10_000
COMPARISONS = 5
# Candidate ridge penalties. The one with the lowest loss on a validation split of the sample is selected.
RIDGE_PENALTIES = (1e-3, 1e-4, 1e-5)
VALIDATION_FRACTION = 0.2
HASH_BUCKETS = 128

# Character classes as UTF-8 bytes: lowercase, uppercase, digits, newlines, punctuation, ! and ?, symbols, non-ASCII.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
_CLASS_OF_BYTE = np.array(
    [[byte in class_bytes for byte in range(256)] for class_bytes in _BYTE_CLASSES],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
# Every statistic is in [0, 1] and is modelled as a piecewise linear function with these knots.
_KNOTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0])
_NUM_FEATURES = _NUM_STATISTICS * (len(_KNOTS) - 1) + 2 * HASH_BUCKETS
_BUCKET_OF_PAIR = (
    splitmix64_hash(np.arange(1 << 16, dtype=np.uint64)) % HASH_BUCKETS
).astype(np.uint8)
# Number of pairs sampled to estimate the Hessian. This affects the convergence path, not the optimum.
_HESSIAN_PAIRS = 2_048
# Raw scores are clipped to this magnitude and binned at this width, which bounds the size of their histogram.
_MAX_RAW_SCORE = 100.0
_HISTOGRAM_BIN_WIDTH = 1e-3


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model: feature weights and the minimum raw score at which a document is accepted."""

    weights: np.ndarray
    threshold: float = 0.0

    def strength(self) -> Column:
        """Return the clipped raw score (Bradley-Terry strength) of a row's `text`."""
        weights = self.weights
        raw_score = map_texts(
            lambda text: float(extract_text_features(text) @ weights),
            "double",
            sanitize_text(),
        )
        return F.greatest(
            F.least(raw_score, F.lit(_MAX_RAW_SCORE)), F.lit(-_MAX_RAW_SCORE)
        )

    def score(self) -> Column:
        """Return the probability that a row's `text` is preferred to a document exactly at the threshold."""
        return 1 / (1 + F.exp(self.threshold - self.strength()))


def fit_ranker(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> Ranker:
    """Train a ranker on pairs in which a document with `quality` 1 is preferred to one with `quality` 0.

    The threshold is the quantile that rejects `reject_share` of all documents. By default it rejects as many labelled
    documents as have label 0, which avoids assuming the same low-quality rate in the rest of the corpus.

    Null labels, labels without an id and conflicting labels are ignored, and duplicate labels count once. If either
    class is missing there are no pairs to train on, and every document scores 0.5.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(
        F.min("quality").alias("label"), F.max("quality").alias("best")
    ).filter("label = best")
    with ScratchDir(documents.sparkSession) as scratch:
        valid_labels = stored(valid_labels.select("doc_id", "label"), scratch)
        texts = documents.select("doc_id", "text")
        labelled = stored(
            skew_join(
                texts.select("doc_id", row_key().alias("key")), valid_labels, ["doc_id"]
            ),
            scratch,
        )
        label_counts = dict(labelled.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return Ranker(np.zeros(_NUM_FEATURES))
        ranker = Ranker(
            _fit_sample(
                *_sample_by_label(texts, labelled, label_counts, sample_per_label)
            )
        )

        if reject_share is None:
            # Score only the labelled texts, unless filtering to them would require shuffling all texts.
            to_score = (
                texts.join(F.broadcast(valid_labels), "doc_id", "left_semi")
                if is_small(valid_labels)
                else texts
            )
            raw_scores = stored(
                to_score.select("doc_id", ranker.strength().alias("strength")), scratch
            )
            raw_scores, reject_share = skew_join(
                raw_scores, valid_labels, ["doc_id"]
            ), label_counts[0] / sum(label_counts.values())
        else:
            raw_scores = texts.select(ranker.strength().alias("strength"))
        return replace(ranker, threshold=_quantile(raw_scores, reject_share))


def classify_quality(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Add `score` in [0, 1] and `predicted`, which is 1 when `score` >= 0.5. Both depend only on the full `text`.

    A null text is scored as an empty string. Identical texts get identical scores, and ties with the threshold are
    accepted. Null ids, duplicate rows and empty input need no special handling. Existing `score` or `predicted`
    columns are overwritten, and all others pass through.
    """
    return documents.withColumn("score", ranker.score()).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def extract_text_features(text: str) -> np.ndarray:
    """Return piecewise linear encodings of the text statistics, then square roots of the hash bucket frequencies."""
    data = text.encode()
    if not (word_counts := Counter(data.split())):
        return np.zeros(_NUM_FEATURES, np.float32)
    byte_values = np.frombuffer(data + b" ", np.uint8)
    encoded_stats = np.clip(
        (_compute_text_statistics(data, word_counts)[:, None] - _KNOTS[:-1])
        / np.diff(_KNOTS),
        0,
        1,
    )
    word_buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % HASH_BUCKETS
    word_hist = np.bincount(word_buckets, list(word_counts.values()), HASH_BUCKETS)
    bigram_hist = np.bincount(
        _BUCKET_OF_PAIR[byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]],
        minlength=HASH_BUCKETS,
    )
    return np.concatenate(
        [
            encoded_stats.ravel(),
            np.sqrt(word_hist / word_hist.sum()),
            np.sqrt(bigram_hist / len(data)),
        ],
        dtype=np.float32,
    )


def fit_preferences(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise the ridge-penalised logistic loss on feature differences, using damped Newton steps.

    `winners` and `losers` hold the row indices into `features` for each pairwise comparison.
    """
    weights = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            _mean_loss(features, winners, losers, candidate)
            + ridge * candidate @ candidate / 2
        )

    while True:
        error_probs = np.exp(
            -np.logaddexp(0, _margins(features, winners, losers, weights))
        )
        residuals = np.bincount(winners, error_probs, len(features)) - np.bincount(
            losers, error_probs, len(features)
        )
        gradient = ridge * weights - np.einsum("i,ij->j", residuals, features) / len(
            error_probs
        )
        cum_variance = np.cumsum(error_probs * (1 - error_probs)) / len(error_probs)
        sample_idx = np.searchsorted(
            cum_variance,
            (np.arange(_HESSIAN_PAIRS) + 0.5) * cum_variance[-1] / _HESSIAN_PAIRS,
        )
        differences = (
            features[winners[sample_idx]].astype(float) - features[losers[sample_idx]]
        )
        hessian = differences.T @ differences * cum_variance[
            -1
        ] / _HESSIAN_PAIRS + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-9:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _compute_text_statistics(data: bytes, word_counts: Counter) -> np.ndarray:
    """Return character class ratios, then text length, mean word length and five repetition and layout metrics."""
    n_words = word_counts.total()
    lines = [line for line in data.split(b"\n") if line.strip()]
    class_ratios = (
        _CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / len(data)
    )
    layout_stats = [
        min(1.0, np.log(n_words) / 12),
        min(1.0, len(data) / n_words / 30),
        1 - len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        sum(line.rstrip().endswith(b".") for line in lines) / len(lines),
    ]
    return np.concatenate([class_ratios, layout_stats])


def _sample_by_label(
    texts: DataFrame,
    labelled: DataFrame,
    label_counts: dict[int, int],
    sample_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for up to `sample_size` documents per label, sampled deterministically by hash."""
    unit_hash = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / (1 << 40)
    # Filter before the limit; otherwise every partition would send its own top rows to be merged.
    negatives, positives = (
        labelled.filter(
            (F.col("label") == label)
            & (unit_hash < (1.1 * sample_size + 100) / label_counts[label])
        )
        .orderBy(unit_hash)
        .limit(sample_size)
        for label in (0, 1)
    )
    sampled_keys = F.broadcast(
        negatives.union(positives).select("key", "label").distinct()
    )
    features = map_texts(
        lambda text: extract_text_features(text).tobytes(), "binary", sanitize_text()
    ).alias("features")
    sample_df = (
        texts.select(row_key().alias("key"), "text")
        .join(sampled_keys, "key")
        .select(unit_hash, "label", features)
    )
    _, labels, vectors = zip(*sorted(sample_df.distinct().collect()))
    return np.frombuffer(b"".join(vectors), np.float32).reshape(
        -1, _NUM_FEATURES
    ), np.array(labels)


def _fit_sample(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Tune the ridge penalty on a validation split if the sample is large enough, then fit on the full sample."""
    idx_by_label = [np.flatnonzero(labels == label) for label in (1, 0)]
    val_idx, train_idx = zip(
        *(np.split(idx, [int(VALIDATION_FRACTION * len(idx))]) for idx in idx_by_label)
    )

    def validation_loss(ridge: float) -> float:
        return _mean_loss(
            features,
            *_sample_preference_pairs(*val_idx),
            fit_preferences(features, *_sample_preference_pairs(*train_idx), ridge),
        )

    ridge = (
        min(RIDGE_PENALTIES, key=validation_loss)
        if all(map(len, val_idx))
        else max(RIDGE_PENALTIES)
    )
    return fit_preferences(features, *_sample_preference_pairs(*idx_by_label), ridge)


def _sample_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_pairs = COMPARISONS * max(len(positives), len(negatives))
    rng = np.random.default_rng(0)
    return (
        positives[rng.permutation(n_pairs) % len(positives)],
        negatives[rng.permutation(n_pairs) % len(negatives)],
    )


def _margins(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    raw_scores = np.einsum("ij,j->i", features, weights)
    return raw_scores[winners] - raw_scores[losers]


def _mean_loss(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, weights: np.ndarray
) -> float:
    return np.logaddexp(0, -_margins(features, winners, losers, weights)).mean()


def _quantile(raw_scores: DataFrame, fraction: float) -> float:
    """Return the midpoint between the lowest `fraction` of the raw scores and the rest, using their full histogram."""
    histogram = raw_scores.groupBy(
        F.round(F.col("strength") / _HISTOGRAM_BIN_WIDTH)
    ).count()
    bins, counts = np.array(sorted(histogram.collect())).T
    n_rejected = round(fraction * counts.sum())
    padded_bins = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
    lower, upper = np.searchsorted(
        np.concatenate([[0], np.cumsum(counts)]), [n_rejected, n_rejected + 1]
    )
    return (
        float(padded_bins[lower] + padded_bins[upper] - (lower == upper))
        / 2
        * _HISTOGRAM_BIN_WIDTH
    )
