"""Tests for classifier training and scoring, using labelled pixels from DuckDB as the reference."""

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.functions import udf

from cropweave.ml import classifiers, studies
from cropweave.ml.classifiers import fit_classifier
from cropweave.ml.clustering import k_means
from cropweave.ml.crop_model import train_crop_model
from cropweave.operators.labelling import LABELLED_KEY
from cropweave.plans import labels, models
from cropweave.plans.common_sql import LABELLED, build_query
from cropweave.plans.zones_sql import MUNICIPALITY_CLIP
from cropweave.schema import BANDS
from tests.support import plain, tables
from tests.support.tables import assert_same_rows, read_rows, collect_rows, run_sql

KEY, FEATURES = list(LABELLED_KEY), list(BANDS)


@cache
def labelled(data_dir):
    columns = ", ".join([*KEY, "interval_no", "label", *BANDS])
    return pd.DataFrame(
        run_sql(data_dir, build_query(LABELLED, f"SELECT {columns} FROM labelled"))
    )


@cache
def with_split(spark, data_dir):
    split = labels.pixel_train_test_split(spark, data_dir).toArrow().to_pandas()
    return labelled(data_dir).merge(split, "outer", [*KEY, "label"], validate="1:1")


def load_classifier(spark, model_dir):
    return plain.build_classifier(
        collect_rows(spark.read.parquet(f"{model_dir}/forest_nodes"))
    )


def classify_tile(tile, predict):
    predictions = [None] * (tile["n_cols"] * tile["n_rows"])
    for row, column, values in plain.valid_pixels(tile):
        predictions[row * tile["n_cols"] + column] = predict(values)
    return {
        "n_scored": len(predictions) - predictions.count(None),
        "prediction": predictions,
    }


def classify_tiles(data_dir, predict):
    return [
        {name: tile[name] for name in ("tile_id", "n_cols", "n_rows")}
        | classify_tile(tile, predict)
        for tile in read_rows(data_dir, "raster_tiles")
    ]


def test_split_holds_out_about_20_percent_per_group(spark, data_dir):
    pixels = with_split(spark, data_dir)
    assert not pixels.isna().any(axis=None)
    for _, group in [
        (None, pixels),
        *pixels.groupby("label"),
        *pixels.groupby("interval_no"),
    ]:
        assert (
            abs((group.split == "test").sum() - len(group) / 5) <= 2 * len(group) ** 0.5
        )


def test_scored_tiles_and_accuracy_match_saved_forest(spark, data_dir, tmp_path):
    scored = models.scene_scoring_job(spark, data_dir, str(tmp_path))
    predict = load_classifier(spark, tmp_path)
    assert_same_rows(scored, classify_tiles(data_dir, predict))

    pixels = with_split(spark, data_dir)
    test_set = pixels[pixels.split == "test"]
    counts = Counter(zip(test_set.label, map(predict, test_set[FEATURES].to_numpy())))
    accuracy = (counts[0, 0] + counts[1, 1]) / len(test_set)
    assert sorted(spark.read.parquet(f"{tmp_path}/evaluation").collect()) == [
        (
            label,
            prediction,
            (pixels.label == label).sum(),
            counts[label, prediction],
            accuracy,
        )
        for label in (0, 1)
        for prediction in (0, 1)
    ]


def test_forest_is_accurate_and_independent_of_partitioning(spark, sample_dir):
    pixels = labels.read_labelled_pixels(spark, sample_dir)
    baseline, repartitioned = (
        train_crop_model(df, KEY) for df in (pixels, pixels.repartition(5, "nir"))
    )
    assert baseline.forest == repartitioned.forest
    assert baseline.evaluation.accuracy == repartitioned.evaluation.accuracy >= 0.8


def test_municipality_scoring_classifies_clipped_pixels(spark, awkward_dir, tmp_path):
    scored = models.municipality_scoring_job(spark, awkward_dir, str(tmp_path))
    predict = load_classifier(spark, tmp_path)
    zone_names = {
        row["zone_id"]: row["zone_name"]
        for row in read_rows(awkward_dir, "municipalities")
    }
    expected = []
    for clipped in run_sql(awkward_dir, MUNICIPALITY_CLIP):
        row = classify_tile(clipped, predict) | {
            key: clipped[key] for key in ("zone_id", "tile_id")
        }
        row |= {
            "zone_name": zone_names[row["zone_id"]],
            "n_soy": row["prediction"].count(1),
        }
        expected += [row] if row["n_scored"] else []
    assert_same_rows(scored, expected)


def test_tree_rules_report_exact_pixel_counts_per_node(spark, data_dir, sample_dir):
    nodes = {
        row["node_no"]: row
        for row in collect_rows(models.decision_tree_rules(spark, data_dir))
    }

    def count_correct(node_no, pixels):
        node = nodes.pop(node_no)
        assert node_no < 2**6
        assert (node["n_labelled"], node["n_soy"]) == (len(pixels), pixels.label.sum())
        assert node["prediction"] == (2 * node["n_soy"] > len(pixels))
        if node["band"] is None:
            return (pixels.label == node["prediction"]).sum()
        left_mask = pixels[node["band"]] <= node["threshold"]
        return count_correct(2 * node_no, pixels[left_mask]) + count_correct(
            2 * node_no + 1, pixels[~left_mask]
        )

    accuracy = count_correct(1, labelled(data_dir)) / len(labelled(data_dir))
    assert not nodes
    assert accuracy >= (0.8 if data_dir == sample_dir else 0.5)


def test_svm_margins_are_linear_and_separate_classes(spark, sample_dir, caplog):
    predictions = models.linear_svm_classifier(spark, sample_dir).toArrow().to_pandas()
    pixels = with_split(spark, sample_dir).merge(
        predictions, "outer", [*KEY, "label", "split"]
    )
    design_matrix = pixels[FEATURES].assign(constant=1).to_numpy(float)
    assert np.allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, pixels.margin)[0], pixels.margin
    )
    assert (pixels.prediction == (pixels.margin > 0)).all()
    assert (pixels.prediction == pixels.label)[pixels.split == "test"].mean() >= 0.83
    assert "not converged" not in caplog.text


def test_naive_bayes_predicts_most_probable_class(spark, awkward_dir):
    groups = [
        group.to_numpy()
        for _, group in labelled(awkward_dir).groupby("label")[FEATURES]
    ]
    class_stats = [
        (np.log(len(group)), group.mean(0), group.var(0)) for group in groups
    ]

    def predict(values):
        log_scores = [
            log_prior - (np.log(var) + (values - mean) ** 2 / var).sum() / 2
            for log_prior, mean, var in class_stats
        ]
        return int(np.argmax(log_scores))

    expected = classify_tiles(awkward_dir, predict)
    assert not all(tile["n_scored"] for tile in expected)
    assert_same_rows(models.naive_bayes_class_tiles(spark, awkward_dir), expected)


def test_naive_bayes_computes_labelled_pixels_once(spark, tmp_path, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    df = make_two_class_df(spark, 100, "500 * label + id % 7")
    shuffled = df.mapInArrow(count_rows, df.schema).repartition(2, "id")
    monkeypatch.setattr(models, "read_labelled_pixels", lambda *_: shuffled)
    data_dir = tables.write_tables(tmp_path, raster_tiles=[tables.make_tile(7)])
    assert models.naive_bayes_class_tiles(spark, data_dir).count() == 1
    assert n_read.value == 100


def test_nir_ranks_among_most_important_bands(spark, sample_dir):
    ranking = (
        models.forest_band_importance(spark, sample_dir).toPandas().set_index("band")
    )
    assert list(ranking.place) == list(range(1, 9))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert set(ranking.n_train) == {len(labelled(sample_dir))}
    assert ranking.place["nir"] <= min(3, ranking.place["quality"])


@pytest.mark.parametrize("study", [studies.band_importance, studies.tree_rules])
def test_training_builds_each_feature_vector_once(spark, monkeypatch, study):
    df = make_two_class_df(spark, 300, "40 * label + id % 53", red="id % 7")
    expected = study(df, ["id"]).collect()
    n_built = spark.sparkContext.accumulator(0)
    build_vector = classifiers.feature_vector

    @udf(VectorUDT())
    def count_vector(vector):
        n_built.add(1)
        return vector

    monkeypatch.setattr(
        classifiers,
        "feature_vector",
        lambda columns: count_vector(build_vector(columns)).alias("features"),
    )
    assert study(df, ["id"]).collect() == expected
    assert n_built.value == 300


def test_cross_validation_holds_out_whole_fields(spark, sample_dir):
    result = models.forest_field_cross_validation(spark, sample_dir).toPandas()
    fold_sizes = (labelled(sample_dir).feature_id % 3).value_counts()
    assert list(result.n_test) == list(fold_sizes[[0, 1, 2] * 3])
    assert set(result.n_train + result.n_test) == {fold_sizes.sum()}
    mean_accuracy = result.groupby("max_depth").accuracy.mean()
    assert list(result.max_depth[result.chosen]) == [mean_accuracy.idxmax()] * 3
    assert mean_accuracy.max() >= 0.75


def test_trains_one_forest_per_interval(spark, sample_dir):
    intervals = dict(list(with_split(spark, sample_dir).groupby("interval_no")))
    for row in models.forest_per_interval(spark, sample_dir).collect():
        pixels = intervals.pop(row.interval_no)
        assert row[1:4] == (
            len(pixels),
            pixels.label.sum(),
            (pixels.split == "test").sum(),
        )
        assert row.accuracy == row.n_correct / row.n_test
        assert row.accuracy >= 0.75 or len(pixels) < 2000
    assert not intervals


def make_two_class_df(spark, n_rows, nir_expr, first_id=0, **columns):
    """Build a DataFrame with alternating labels. Bands other than nir default to a constant."""
    column_exprs = {band: 1 for band in BANDS} | {"nir": nir_expr} | columns
    df = spark.range(first_id, first_id + n_rows).selectExpr(
        "id", "int(id % 2) AS label"
    )
    return df.selectExpr(
        "*", *(f"int({expr}) AS {name}" for name, expr in column_exprs.items())
    )


def test_max_training_rows_limits_only_training_set(spark):
    df = make_two_class_df(spark, 20_000, "500 * label")
    model = train_crop_model(df, ["id"], max_training_rows=200)
    counts = model.evaluation.counts.toPandas()
    assert model.evaluation.accuracy == 1 and set(counts.label_rows) == {10_000}
    assert counts.n_test.sum() == pytest.approx(4000, rel=0.05)
    root = studies.tree_rules(df, ["id"], max_training_rows=200).first()
    assert root.n_labelled == pytest.approx(200, rel=0.2)


def test_interval_metrics_are_independent_of_other_intervals(spark):
    high_nir_df = make_two_class_df(spark, 400, "5000 + 100 * label", interval_no=1)
    low_nir_df = make_two_class_df(
        spark, 30_000, "id % 2999", first_id=400, interval_no=2
    )
    baseline = studies.compare_intervals(high_nir_df, ["id"]).first()
    assert baseline.accuracy == 1
    assert (
        studies.compare_intervals(high_nir_df.union(low_nir_df), ["id"]).first()
        == baseline
    )


def test_cross_validation_fits_each_depth_with_each_fold_held_out(spark, monkeypatch):
    fit_calls = []

    def record_fit(classifier, train_df, max_training_rows):
        fit_calls.append(
            (classifier.getMaxDepth(), sorted({row.fold for row in train_df.collect()}))
        )
        return fit_classifier(classifier, train_df, max_training_rows)

    monkeypatch.setattr(studies, "fit_classifier", record_fit)
    studies.cross_validate_depth(
        make_two_class_df(spark, 60, "label"), ["id"], (1, 2), group="id"
    )
    assert sorted(fit_calls) == [
        (depth, train_folds)
        for depth in (1, 2)
        for train_folds in ([0, 1], [0, 2], [1, 2])
    ]


def test_svm_warns_when_not_converged(spark, caplog):
    df = make_two_class_df(spark, 300, "40 * label + id % 53", red="id % 7")
    for max_iterations in (1000, 2):
        assert "not converged" not in caplog.text
        studies.with_svm_margin(df, ["id"], max_iterations=max_iterations)
    assert "not converged after 2 iterations" in caplog.text


def test_clusters_converge_and_count_all_clear_pixels(spark, data_dir):
    tiles = read_rows(data_dir, "raster_tiles")
    points = np.array(
        [values[:6] for tile in tiles for *_, values in plain.clear_pixels(tile)]
    )
    clusters = models.spectral_clusters(spark, data_dir).collect()
    centroids = [cluster.centre for cluster in clusters]
    assert len(centroids) == 6 and centroids == sorted(centroids)

    squared_distances = np.square(points[:, None] - centroids).sum(2)
    best_sse = 0
    for cluster in clusters:
        in_cluster = squared_distances.argmin(1) == cluster.cluster_no
        assert cluster.n_pixels == in_cluster.sum()
        assert cluster.sse == pytest.approx(squared_distances[in_cluster].min(1).sum())
        best_sse += points[in_cluster].var(0).sum() * in_cluster.sum()
    assert best_sse >= 0.99 * sum(cluster.sse for cluster in clusters)


def test_k_means_separates_rare_values_when_k_exceeds_distinct_count(spark):
    df = spark.range(2_000_000).selectExpr("id", "if(id < 2, 100 + id, 0) AS value")
    clusters = k_means(df, ["value"], k=6)
    assert [(c.centre, c.n_rows) for c in clusters] == [
        ((0,), 1_999_998),
        ((100,), 1),
        ((101,), 1),
    ]


def test_models_handle_single_labelled_pixel(spark, tmp_path):
    data_dir = tables.write_tables(
        tmp_path,
        raster_tiles=[tables.make_tile(7, size=(1, 1))],
        field_labels=[
            tables.make_feature(1, tables.make_polygon(tables.make_box(0, -1, 1, 0)))
        ],
    )
    assert models.decision_tree_rules(spark, data_dir).collect() == [
        (1, None, None, 1, 1, 1)
    ]
    assert models.spectral_clusters(spark, data_dir).collect() == [(0, [1] * 6, 1, 0)]
    assert models.naive_bayes_class_tiles(spark, data_dir).isEmpty()
