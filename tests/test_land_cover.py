"""Tests for multiclass land cover models and seasonal crop maps."""

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from cropweave.ml.stages import NoDataFilter, TileExploder
from cropweave.plans import land_cover, models
from cropweave.plans.common_sql import LABELLED, build_query
from cropweave.schema import WINDOW_KEY
from tests.support import plain
from tests.support.tables import (
    PIXEL_SIZE,
    make_box,
    make_feature,
    make_df,
    make_polygon,
    read_rows,
    run_sql,
    make_tile,
    write_tables,
)

NIR_BY_CLASS = {-1: 100, 2: 200, 210: 300}


@pytest.fixture
def three_classes_dir(tmp_path):
    """Write one tile and feature per class, an unlabelled tile, and a tile with an unknown CRS."""
    tiles = [make_tile(9, crs="unknown", nir=[200] * 15)]
    fields = []
    for col, (code, nir) in enumerate(NIR_BY_CLASS.items()):
        tiles.append(make_tile(col, col, size=(10, 10), nir=[nir] * 100))
        fields.append(
            make_feature(
                col,
                make_polygon(make_box(10 * col, -10, 10 * col + 10, 0, PIXEL_SIZE)),
                code,
            )
        )
    unlabelled = make_tile(8, size=(2, 1), origin=(5, 5), nir=[0, 300])
    return write_tables(
        tmp_path / "in",
        regional_tiles=tiles,
        regional_labels=fields,
        raster_tiles=[unlabelled],
    )


def test_confusion_matrix_covers_all_class_pairs(spark, three_classes_dir, tmp_path):
    counts = land_cover.land_cover_classification_job(
        spark, three_classes_dir, str(tmp_path)
    )
    rows = counts.collect()
    assert [row[:3] for row in rows] == [
        (a, b, 100) for a in NIR_BY_CLASS for b in NIR_BY_CLASS
    ]
    assert all(
        (row.n_test > 0, row.accuracy) == (row.label == row.prediction, 1)
        for row in rows
    )
    matrix = spark.read.parquet(f"{tmp_path}/confusion_matrix")
    assert matrix.columns == ["prediction", "label_-1", "label_2", "label_210"]
    assert spark.read.parquet(f"{tmp_path}/unusable_tiles").select(
        "tile_id"
    ).collect() == [(9,)]


def test_saved_model_classifies_raw_tiles(spark, three_classes_dir):
    rows = land_cover.saved_tile_model_job(spark, three_classes_dir).collect()
    expected = {(0, -1): 100, (1, 2): 100, (2, 210): 100, (8, 210): 1, (9, 2): 15}
    assert Counter((row.tile_id, row.prediction) for row in rows) == expected
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)


def test_pixel_transformers_compose_with_classifier_in_pipeline(spark, tmp_path):
    tiles = make_df(
        spark,
        "raster_tiles",
        [make_tile(0, nir=[5] * 9), make_tile(1, nir=[50] * 16, blue=None)],
    )
    bands = ["red", "nir"]
    assembler = VectorAssembler(inputCols=bands, outputCol="features")
    stages = [
        TileExploder(bands),
        NoDataFilter(bands),
        assembler,
        DecisionTreeClassifier(),
    ]
    Pipeline(stages=stages).fit(tiles.selectExpr("*", "tile_id AS label")).save(
        f"{tmp_path}/model"
    )
    predictions = PipelineModel.load(f"{tmp_path}/model").transform(tiles)
    assert Counter(predictions.select("tile_id", "prediction").collect()) == {
        (0, 0): 9,
        (1, 1): 16,
    }


def test_land_cover_model_meets_accuracy_threshold_on_sample_data(spark, sample_dir):
    rows = land_cover.land_cover_classification_job(spark, sample_dir).collect()
    n_labelled = sum(row.label_rows for row in rows if row.label == row.prediction)
    assert sum(row.n_test for row in rows) / n_labelled == pytest.approx(0.2, abs=0.03)
    assert rows[0].accuracy >= 0.65


def test_season_crop_map_uses_per_pixel_min_median_and_max(spark, sample_dir):
    observations = defaultdict(list)
    location_by_pixel = {}
    for tile in plain.get_latest_tiles(read_rows(sample_dir, "raster_tiles")):
        for row, column, values in plain.clear_pixels(tile):
            location = location_by_pixel[tile["tile_id"], row, column] = (
                *map(tile.get, WINDOW_KEY),
                row,
                column,
            )
            observations[location].append(values[:6])
    labels = defaultdict(dict)
    for row in run_sql(sample_dir, build_query(LABELLED, "FROM labelled")):
        if location := location_by_pixel.get(
            (row["tile_id"], row["row_index"], row["column_index"])
        ):
            labels[location][row["feature_id"]] = row["label"]

    actual = {
        row[:5]: row for row in models.season_crop_map_job(spark, sample_dir).collect()
    }
    assert {location: row[5:8] for location, row in actual.items()} == {
        location: (
            len(series),
            [agg(band) for band in zip(*series) for agg in (min, median, max)],
            len(labels[location]),
        )
        for location, series in observations.items()
    }
    matches = [
        actual[location].prediction == label
        for location in labels
        for label in labels[location].values()
    ]
    assert sum(matches) / len(matches) >= 0.85
