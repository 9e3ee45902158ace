"""A text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012): each n-gram present in a text is weighted
by the log ratio of its counts in the two classes, and a linear model with hinge loss is fitted to
these vectors by the dual coordinate descent of Hsieh et al. (2008).

The n-grams are taken over words and over word *shapes* (length, case, last character, and whether
a word repeats the previous one). Shapes let a small labelled set generalise across languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropweave.functions import arrays
from cropweave.functions.common import double
from cropweave.functions.sampling import SEED, uniform
from cropweave.llm import texts
from cropweave.session import set_default_arrow_batch_size

# Feature hashing dimensions, which bound the model size regardless of the corpus.
WORD_FEATURES, SHAPE_FEATURES = 2**17, 2**16
N_FEATURES = WORD_FEATURES + SHAPE_FEATURES
MAX_TRAINING_ROWS = 10_000
SMOOTHING = 1.0
# Training has converged once no example's projected gradient exceeds this.
TOLERANCE = 0.02
# A text exactly on the margin of class 1 scores 0.95.
_LOG_ODDS_AT_MARGIN = 3.0

# Byte classes for word shapes: lowercase or non-ASCII, uppercase, digit; other ASCII is unchanged.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """The log-count ``ratios`` of the features, and the linear model over the scaled indicators."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where a score above 0.5 means class 1 is more likely."""
        row_indices, features = ngram_features(column)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_indices, values * values, len(column)))
        dot_products = np.bincount(
            row_indices, values * self.weights[features], len(column)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return 0.5 + 0.5 * np.tanh(_LOG_ODDS_AT_MARGIN * margins / 2)


def train_quality_model(
    examples: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
    seed: int = SEED,
) -> QualityModel:
    """Train on rows of ``doc_id``, ``text`` and ``label``, skipping those not labelled 0 or 1.

    The log-count ratios use all examples. The linear model is fitted in one task, on a hash sample
    of at most ``max_training_rows`` examples; ``cost`` weights their hinge loss. With no examples,
    every text scores 0.5.
    """
    set_default_arrow_batch_size(examples.sparkSession)
    examples = examples.filter("label IN (0, 1)").selectExpr(
        "text", "int(label) AS label", f"{uniform(['doc_id', 'text'], seed)} AS draw"
    )
    n_examples = examples.count()
    if not n_examples:
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    ratios = _log_count_ratios(examples)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = list(islice(_iter_labelled_features(batches), max_training_rows))
        yield pa.record_batch(
            {"weights": [dual_coordinate_descent(sample, ratios, cost, seed)]}
        )

    sampled = examples.filter(f"draw < {double(max_training_rows / n_examples)}")
    ordered = sampled.repartition(1).sortWithinPartitions("draw", "label")
    fitted = ordered.mapInArrow(fit, "weights array<double>").toArrow()["weights"]
    weights = fitted[0].values.to_numpy() if len(fitted) else np.zeros(N_FEATURES + 1)
    return QualityModel(ratios, weights[:-1], float(weights[-1]))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label: 1 if the score is >= 0.5, else 0.

    The score depends only on the full ``text``, so duplicate rows get the same result. A null or
    blank text is scored by the model's bias alone. Existing columns with the output names are
    replaced, and empty input gives an empty result.
    """

    def score(column: pa.Array) -> dict:
        scores = model.scores(column)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return texts.with_kernel_columns(docs, score, "score double, predicted int")


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature index) pairs as two arrays, in ascending order."""
    data, offsets = texts.to_utf8_buffer(column)
    words = texts.split_words(data, offsets)
    hashes = texts.word_hashes(data, words)
    row_indices = arrays.owners(words.counts)
    shapes = _hash_word_shapes(data, words, hashes, row_indices)
    n_bits, pairs = N_FEATURES.bit_length(), []
    for tokens, max_n, feature_offset, n_features in (
        (hashes, 2, 0, WORD_FEATURES),
        (shapes, 3, WORD_FEATURES, SHAPE_FEATURES),
    ):
        for n in range(1, max_n + 1):
            features = texts.ngram_hashes(tokens, n).view(np.int64) & n_features - 1
            start_rows = row_indices[: len(features)]
            pairs.append(
                ((start_rows << n_bits) + features + feature_offset)[
                    start_rows == row_indices[n - 1 :]
                ]
            )
    pairs = np.concatenate(pairs).astype(np.min_scalar_type(len(column) << n_bits))
    pairs.sort()
    pairs = pairs[arrays.group_starts(pairs)].astype(np.int64)
    return pairs >> n_bits, pairs & 2**n_bits - 1


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, int]], ratios: np.ndarray, cost: float, seed: int
) -> np.ndarray:
    """Fit a linear SVM to (features, label) examples and return its weights, with the bias last.

    The objective is half the squared L2 norm of the weights plus ``cost`` times the hinge loss.
    Each step solves exactly for one example's dual variable and updates the weights accordingly.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    norms = [float(np.linalg.norm(ratios[features])) for features, _ in examples]
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    active = all_indices = range(len(examples))
    while True:
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            features, label = examples[i]
            sign = 2 * label - 1
            values = ratios.take(features) / (norms[i] or 1)
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            curvature = 1 + (norms[i] > 0)
            dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
            if dual != duals[i]:
                weights[features] += sign * (dual - duals[i]) * values
                bias += sign * (dual - duals[i])
                max_gradient, duals[i] = max(max_gradient, abs(gradient)), dual
                updated.append(i)
        if max_gradient <= TOLERANCE and active is all_indices:
            return np.append(weights, bias)
        # Shrinking: skip examples whose dual stays at a bound until the others have converged.
        active = updated if max_gradient > TOLERANCE else all_indices


def _hash_word_shapes(
    data: np.ndarray,
    words: texts.WordSpans,
    hashes: np.ndarray,
    row_indices: np.ndarray,
):
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    is_long = (words.stops - words.starts > 4).astype(np.uint64)
    first_byte_class = _BYTE_CLASS[data[words.starts]]
    last_byte_class = _BYTE_CLASS[data[words.stops - 1]]
    return texts.mix64(
        first_byte_class << 16
        | last_byte_class << 8
        | is_long << 2
        | is_repeat << 1
        | 1
    )


def _iter_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    for batch in texts.steps(batches):
        row_indices, features = ngram_features(batch["text"])
        features_by_row = np.split(
            features.astype(np.int32),
            np.searchsorted(row_indices, range(1, len(batch))),
        )
        yield from zip(features_by_row, batch["label"].to_pylist(), strict=True)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's log ratio of smoothed relative frequencies, class 1 over class 0."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * N_FEATURES, np.int64)
        for batch in texts.steps(batches):
            row_indices, features = ngram_features(batch["text"])
            np.add.at(counts, 2 * features + batch["label"].to_numpy()[row_indices], 1)
        neg_counts = counts[0::2]
        pos_counts = counts[1::2]
        seen = np.flatnonzero(neg_counts + pos_counts)
        yield pa.record_batch(
            {"feature": seen, "bad": neg_counts[seen], "good": pos_counts[seen]}
        )

    partial_counts = examples.drop("draw").mapInArrow(
        count_features, "feature long, bad long, good long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    )
    features, *by_class = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, N_FEATURES))
    counts[:, features] = by_class
    # Smoothing in proportion to class size gives unseen features a log ratio of 0.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + SMOOTHING / class_totals.min()
    return np.log(frequencies[1] / frequencies[0])
