"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's strength is a weighted sum of document-level text features. The probability that one
document is preferred to another is the sigmoid of the difference in their strengths, so the weights
are fitted by logistic regression on feature differences. The features are structural rather than
vocabulary-based, so they apply to any language with space-delimited words.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.arrays import pack_matrix, row_sums, unpack_matrix
from tagtide.llm.frames import as_bytes, map_texts
from tagtide.llm.model_files import load_arrays, save_arrays
from tagtide.llm.sampling import bounded_sample
from tagtide.llm.words import ByteCounts, Words, count_repeated_lines
from tagtide.scratch import materialize

# Byte classes whose relative frequency in the text is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~=+_\\",
    b"|<>{}[]",
    b"\n",
)
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 9)

# Strengths are clipped and quantized so that the exact histogram of any corpus has at most 51,201 bins.
_MAX_STRENGTH, _STEPS_PER_UNIT = 100, 256
_NEWTON_STEPS = 50


def text_features(texts: pa.BinaryArray) -> np.ndarray:
    """Return one row per text: features in roughly [0, 1], plus their square roots to emphasize small ratios."""
    byte_counts = ByteCounts(texts)
    words = Words.of(texts)
    n_bytes = np.maximum(byte_counts.matrix.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    byte_freqs = byte_counts.matrix / n_bytes[:, None]
    features = np.column_stack(
        [
            *(byte_counts.among(byte_class) / n_bytes for byte_class in _BYTE_CLASSES),
            (byte_freqs * np.log2(1 / np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            )
            / 8,
            1 / np.log2(2 + words.counts),
            row_sums(np.minimum(words.lengths, 20), words.bounds) / (20 * n_words),
            row_sums(words.lengths == 1, words.bounds) / n_words,
            row_sums(words.lengths <= 3, words.bounds) / n_words,
            np.log1p(words.distinct_counts()) / np.log1p(n_words),
            words.repeated_counts(3) / n_words,
            words.doubled_counts() / n_words,
            count_repeated_lines(texts) / (byte_counts.among(b"\n") + 1),
        ]
    )
    return np.hstack([features, np.sqrt(features)])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and means, plus the sorted strengths of good and bad examples if fitted from labels."""

    weights: np.ndarray
    centre: np.ndarray
    good: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bad: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def strengths(self, features: np.ndarray) -> np.ndarray:
        clipped = np.clip(
            ((features - self.centre) * self.weights).sum(axis=1),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )
        return np.round(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, "quality", **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(**load_arrays(spark, path, "quality"))


def fit_from_pairs(
    pairs: DataFrame, max_pairs: int = 50_000, ridge: float = 1e-3
) -> QualityModel:
    """Fit a model on (preferred, other) text pairs, using a hash-based sample of at most `max_pairs`.

    Null text is treated as empty, and pairs are deduplicated. With no pairs, every document has strength 0.
    """
    keyed_df = pairs.select(
        F.xxhash64("preferred", "other").alias("pair"), "preferred", "other"
    )
    sampled_keys_df = bounded_sample(keyed_df.select("pair"), max_pairs)
    table = _feature_table(
        keyed_df.join(F.broadcast(sampled_keys_df), "pair"),
        ["preferred", "other"],
        ["pair"],
    )
    return _fit_bradley_terry(
        _to_feature_matrix(table["preferred"]),
        _to_feature_matrix(table["other"]),
        ridge,
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
    ridge: float = 1e-3,
) -> QualityModel:
    """Fit a model on (doc_id, text) rows and (doc_id, quality) labels, where 1 is preferred to 0.

    Uses a hash-based sample of at most `max_examples` labelled IDs, each in at least `pairs_per_example`
    pairs. Null labels, null IDs and IDs with conflicting labels are ignored, and examples are deduplicated
    by ID. Unless both classes are present, every document has strength 0.
    """
    non_null_df = labels.select("doc_id", "quality").dropna()
    consistent_labels_df = (
        non_null_df.join(
            F.broadcast(bounded_sample(non_null_df.select("doc_id"), max_examples)),
            "doc_id",
        )
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .where(F.col("label") == F.col("highest"))
    )
    examples_df = docs.select("doc_id", "text").join(
        F.broadcast(consistent_labels_df), "doc_id"
    )
    table = _feature_table(examples_df, ["text"], ["doc_id", "label"])
    features = _to_feature_matrix(table["text"])
    is_good = table["label"].to_numpy() > 0
    good, bad = features[is_good], features[~is_good]
    if not (len(good) and len(bad)):
        return _fit_bradley_terry(good[:0], bad[:0], ridge)
    pair_ids = np.arange(pairs_per_example * max(len(good), len(bad)))
    model = _fit_bradley_terry(
        good[pair_ids % len(good)],
        bad[np.random.default_rng(0).permutation(pair_ids) % len(bad)],
        ridge,
    )
    return replace(
        model, good=np.sort(model.strengths(good)), bad=np.sort(model.strengths(bad))
    )


def _feature_table(
    sample_df: DataFrame, text_cols: Sequence[str], keys: Sequence[str]
) -> pa.Table:
    """Collect one row per distinct key, sorted by key, with each text column replaced by its features."""
    features_df = map_texts(
        sample_df,
        lambda *columns: [pack_matrix(text_features(column)) for column in columns],
        ", ".join(f"{name} binary" for name in text_cols),
        text_cols,
        keys,
    )
    deduped_df = (
        features_df.groupBy(*keys)
        .agg(F.max(F.struct(*text_cols)).alias("features"))
        .select(*keys, "features.*")
    )
    return deduped_df.toArrow().sort_by([(key, "ascending") for key in keys])


def _to_feature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_matrix(as_bytes(column.combine_chunks()), "<f8", _NUM_FEATURES)


def _fit_bradley_terry(
    winners: np.ndarray, losers: np.ndarray, ridge: float
) -> QualityModel:
    """Minimise the mean of log(1 + exp(-w . (winner - loser))) plus a ridge penalty using Newton's method."""
    weights = np.zeros(_NUM_FEATURES)
    if not len(winners):
        return QualityModel(weights, weights)
    all_features = np.vstack([winners, losers])
    # The added constant prevents near-constant features from getting very large weights.
    scale = all_features.std(axis=0) + 0.02
    diffs = (winners - losers) / scale
    for _ in range(_NEWTON_STEPS):
        error_probs = (1 - np.tanh(diffs @ weights / 2)) / 2
        gradient = ridge * weights - diffs.T @ error_probs / len(error_probs)
        hessian = ridge * np.eye(_NUM_FEATURES) + (
            diffs.T * (error_probs * (1 - error_probs))
        ) @ diffs / len(error_probs)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return QualityModel(weights / scale, all_features.mean(axis=0))


def rank_quality(
    docs: DataFrame,
    model: QualityModel,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score documents, adding `strength`, `score` and `kept` to the columns in `keep` (default: all).

    A row's quantile is the fraction of rows with equal or lower strength. Rows at or below the `reject_share`
    quantile are rejected, so ties always get the same outcome. By default, `reject_share` minimises the
    classification error on the model's labelled examples, or is 0 if there are none. `score` is the sigmoid
    of the strength, shifted so that the threshold maps to `pass_mark`. `kept` is true if score >= pass_mark.

    Null text is scored as an empty string. Duplicate rows count towards the quantiles, and only the text
    column affects the score. Empty input returns an empty DataFrame.
    """
    strengths_df = materialize(
        map_texts(
            docs,
            lambda texts: [model.strengths(text_features(texts))],
            "strength double",
            keep=keep,
        )
    ).frame
    histogram = strengths_df.groupBy("strength").count().toArrow().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    quantiles = np.cumsum(counts) / max(counts.sum(), 1)
    if reject_share is None:
        reject_share = _best_reject_share(model, strengths, quantiles)
    threshold = _candidate_thresholds(strengths)[
        np.searchsorted(quantiles, reject_share, side="right")
    ]

    odds_against = F.exp(
        float(threshold) - F.col("strength") - math.log(pass_mark / (1 - pass_mark))
    )
    score = 1 / (1 + odds_against)
    return strengths_df.withColumns({"score": score, "kept": score >= pass_mark})


def _candidate_thresholds(strengths: np.ndarray) -> np.ndarray:
    """Return thresholds such that the one at index i rejects the first i sorted strengths."""
    if not len(strengths):
        return np.zeros(1)
    return np.concatenate(
        [strengths[:1] - 1, (strengths[:-1] + strengths[1:]) / 2, strengths[-1:] + 1]
    )


def _best_reject_share(
    model: QualityModel, strengths: np.ndarray, quantiles: np.ndarray
) -> float:
    """Return the corpus quantile that misclassifies the fewest labelled examples, breaking ties by widest margin."""
    if not len(model.good):
        return 0.0
    values = np.unique(np.concatenate([strengths, model.good, model.bad]))
    thresholds = _candidate_thresholds(values)
    margins = np.diff(values, prepend=values[0], append=values[-1])
    errors = (
        np.searchsorted(model.good, thresholds)
        + len(model.bad)
        - np.searchsorted(model.bad, thresholds)
    )
    n_below = np.searchsorted(strengths, thresholds[np.lexsort((-margins, errors))[0]])
    return float(quantiles[n_below - 1]) if n_below else 0.0
