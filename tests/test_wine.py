"""Tests for the elastic net and its jobs, against a reference solver that fits on raw rows."""

import math

import numpy as np
import pytest

from cropweave.jobs.wine_quality import train_from_csv
from cropweave.ml.elastic_net import LinearModel, Penalty, compute_moments
from cropweave.plans import wine
from cropweave.schema import WINE_FEATURES
from cropweave.sources.run_log import read_run_log, summarise_runs
from cropweave.sources.wine_csv import read_wine_csv
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    read_file_contents,
    make_df,
    read_rows,
    collect_rows,
    write_folder,
)


def read_complete_samples(data_dir):
    def is_complete(row):
        return all(
            row[name] is not None and math.isfinite(row[name]) for name in WINE_FEATURES
        )

    return list(filter(is_complete, read_rows(data_dir, "wine_samples")))


def read_rated_samples(data_dir):
    return [
        row for row in read_complete_samples(data_dir) if row["quality"] in range(3, 10)
    ]


def split(rows, key=lambda row: row["sample_id"]):
    return [
        [row for row in rows if plain.is_training_key(key(row)) == is_train]
        for is_train in (True, False)
    ]


def to_feature_matrix(rows):
    return np.array([[row[name] for name in WINE_FEATURES] for row in rows])


def to_quality_labels(rows):
    return np.array([row["quality"] for row in rows], float)


def fit(rows, alpha=0.02, l1_ratio=0.5):
    """Fit an elastic net by cyclic coordinate descent and return the weights and intercept."""
    x = to_feature_matrix(rows)
    y = to_quality_labels(rows)
    centred = (x - x.mean(0)).T.copy()
    residual = y - y.mean()
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        for j, column in enumerate(centred):
            residual += weights[j] * column
            covariance = column @ residual / len(y)
            soft_thresholded = np.sign(covariance) * max(
                abs(covariance) - alpha * l1_ratio, 0
            )
            weights[j] = soft_thresholded / (
                column @ column / len(y) + alpha * (1 - l1_ratio)
            )
            residual -= weights[j] * column
    return weights, y.mean() - weights @ x.mean(0)


def compute_error_metrics(model, rows):
    error = to_quality_labels(rows) - to_feature_matrix(rows) @ model[0] - model[1]
    return {
        "rmse": float(np.sqrt(np.mean(error**2))),
        "mae": float(np.abs(error).mean()),
    }


def evaluation(train, test, alpha, l1_ratio):
    metrics = compute_error_metrics(fit(train, alpha, l1_ratio), test)
    metrics["r2"] = float(1 - metrics["rmse"] ** 2 / to_quality_labels(test).var())
    split_sizes = {"n_train": len(train), "n_test": len(test)}
    return {"alpha": alpha, "l1_ratio": l1_ratio} | split_sizes | metrics


def test_coefficients_match_reference(spark, data_dir):
    rated_samples = read_rated_samples(data_dir)
    weights, intercept = fit(rated_samples)
    terms = zip([*WINE_FEATURES, "intercept"], [*weights, intercept])
    expected = [
        {"term": t, "coefficient": float(c), "n_train": len(rated_samples)}
        for t, c in terms
    ]
    assert_same_rows(wine.elastic_net_coefficients(spark, data_dir), expected)


def test_grid_search_logs_one_run_per_penalty(spark, data_dir, tmp_path):
    train, test = split(read_rated_samples(data_dir))
    expected = [
        evaluation(train, test, alpha, l1_ratio)
        for alpha in (0.005, 0.02, 0.1, 0.3)
        for l1_ratio in (0.1, 0.5, 0.9)
    ]
    result_df = wine.elastic_net_grid(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, expected)
    runs_df = summarise_runs(read_run_log(spark, f"{tmp_path}/run_log"))
    columns = ["alpha", "l1_ratio", "rmse", "mae", "r2"]
    assert_same_rows(runs_df.select(columns), result_df.select(columns), tolerance=0)


def test_unrated_samples_are_scored_once(spark, data_dir):
    weights, intercept = fit(read_rated_samples(data_dir))
    expected = {
        row["sample_id"]: {
            "sample_id": row["sample_id"],
            "winery_id": row["winery_id"],
            "predicted_quality": float(
                to_feature_matrix([row])[0] @ weights + intercept
            ),
        }
        for row in read_complete_samples(data_dir)
        if row["quality"] is None
    }
    assert_same_rows(
        wine.untasted_wine_scoring(spark, data_dir), list(expected.values())
    )


def test_error_by_winery_matches_reference(spark, data_dir):
    train, test = split(read_rated_samples(data_dir))
    model, expected = fit(train), []
    for winery_id in {row["winery_id"] for row in test} - {None}:
        winery_rows = [row for row in test if row["winery_id"] == winery_id]
        expected.append(
            {"winery_id": winery_id, "n_test": len(winery_rows)}
            | compute_error_metrics(model, winery_rows)
        )
    assert_same_rows(wine.regression_error_by_winery(spark, data_dir), expected)


def test_each_csv_run_appends_to_log_and_saves_model(spark, awkward_dir, tmp_path):
    csv_dir = write_folder(
        tmp_path / "csv", read_file_contents(awkward_dir, "wine_files")
    )
    valid_rows = collect_rows(read_wine_csv(spark, csv_dir).filter("status = 'ok'"))
    train, test = split(valid_rows, key=lambda row: f"{row['path']}:{row['line_no']}")
    for alpha in (0.02, 0.5):
        result_df = train_from_csv(spark, csv_dir, alpha, 0.5, f"{tmp_path}/tracking")
        assert_same_rows(
            result_df.drop("run_id"), [evaluation(train, test, alpha, 0.5)]
        )

    runs = summarise_runs(read_run_log(spark, f"{tmp_path}/tracking/run_log")).collect()
    assert sorted(run.alpha for run in runs) == [0.02, 0.5]
    for run in runs:
        saved_model = LinearModel.load(spark, run.model_path)
        assert list(saved_model.weights.values()) == pytest.approx(
            fit(train, run.alpha)[0], abs=1e-8
        )


@pytest.mark.parametrize(
    "penalty", [Penalty(0, 0.5), Penalty(0.02, 1), Penalty(0.02, 0)]
)
def test_constant_label_yields_intercept_only_model(spark, penalty):
    rows = [{"ph": 3 + i / 7, "density": 0.99, "quality": 6} for i in range(9)]
    model = compute_moments(
        make_df(spark, "wine_samples", rows), ["ph", "density"], "quality"
    ).fit(penalty)
    assert model == LinearModel(6, {"ph": 0, "density": 0})


def test_identical_features_get_equal_weights(spark):
    rows = [{"ph": 1e3 * i, "alcohol": 1e3 * i, "quality": 3 + i} for i in range(7)]
    moments = compute_moments(
        make_df(spark, "wine_samples", rows), ["ph", "alcohol"], "quality"
    )
    weights = moments.fit(Penalty(0.02, 0.5)).weights
    assert list(weights.values()) == pytest.approx([5e-4, 5e-4], rel=1e-4)
    with pytest.raises(ValueError, match="l1_ratio"):
        moments.fit(Penalty(0.02, 1.5))
