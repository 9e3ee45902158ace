"""Tests for the naive Bayes SVM (NBSVM) quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cropweave.llm import quality, queries
from cropweave.llm.quality import ngram_features, train_quality_model, with_quality
from cropweave.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, random_words
from tests.support.tables import read_rows


def make_text_for_label(seed, label):
    """Generate prose for a positive label, otherwise one of three kinds of low-quality text."""
    words = random_words(seed, 20 + seed % 200)
    low_quality = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if label else low_quality[seed % 3]


def make_labelled_df(spark, labels):
    rows = [(n, make_text_for_label(n, label), label) for n, label in enumerate(labels)]
    return create_small_df(spark, rows, "doc_id bigint, text string, label int")


def test_ngram_features_are_independent_of_batching():
    row_indices, features = ngram_features(pa.array(EDGE_CASE_TEXTS))
    for row_index, text in enumerate(EDGE_CASE_TEXTS):
        expected = ngram_features(pa.array([text], pa.string()))[1]
        assert features[row_indices == row_index].tolist() == expected.tolist()


def test_coordinate_descent_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-7)
    rng = np.random.default_rng(0)
    features = rng.random((60, 8)) < 0.4
    ratios = rng.normal(size=8)
    labels = (features @ ratios + rng.normal(size=60) > 0).astype(int)
    vectors = (
        features
        * ratios
        / np.maximum(np.linalg.norm(features * ratios, axis=1, keepdims=True), 1e-9)
    )

    def objective(w):
        return (
            w @ w / 2
            + np.maximum(1 - (2 * labels - 1) * (vectors @ w[:-1] + w[-1]), 0).sum()
        )

    examples = list(zip(map(np.flatnonzero, features), labels))
    weights = quality.dual_coordinate_descent(examples, ratios, cost=1, seed=1)
    assert min(map(objective, weights + rng.normal(0, 1e-3, (500, 9)))) > objective(
        weights
    )


def test_model_trained_on_sample_is_accurate_and_independent_of_partitioning(spark):
    labelled_df = make_labelled_df(spark, [1, 1, 1, 1, 1, 0, None] * 60)
    training_dfs = labelled_df, labelled_df.repartition(5)
    model, repartitioned_model = (
        train_quality_model(df, max_training_rows=200) for df in training_dfs
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    labels = [0, 1] * 50
    held_out = pa.array(
        [make_text_for_label(1000 + n, label) for n, label in enumerate(labels)]
    )
    assert np.mean((model.scores(held_out) >= 0.5) == labels) >= 0.97


@pytest.mark.parametrize(("labels", "predicted"), [([], 1), ([1] * 5, 1), ([0] * 5, 0)])
def test_scores_edge_case_rows_with_empty_or_single_class_training_data(
    spark, labels, predicted
):
    model = train_quality_model(make_labelled_df(spark, labels))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 50_000)),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    scored_df = with_quality(documents(spark, rows, ["score", "label"]), model)
    assert scored_df.columns == ["doc_id", "text", "label", "score", "predicted"]
    assert [(0 <= r.score <= 1, r.predicted) for r in scored_df.collect()] == [
        (True, predicted)
    ] * 12
    assert with_quality(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
