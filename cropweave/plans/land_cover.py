"""Queries for multiclass land cover classification on imagery in any CRS."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cropweave.ml.land_cover import LandCoverModel, train_land_cover_model
from cropweave.operators.labelling import (
    LABELLED_KEY,
    classified_shapes,
    valid_masked_pixels,
)
from cropweave.operators.reprojection import lay_shapes
from cropweave.plans.inputs import read_all_tiles
from cropweave.schema import PIXEL_INDEX_COLUMNS
from cropweave.session import new_work_path
from cropweave.sources.tables import read_table, create_small_df, write_table


def land_cover_classification_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on all regional label classes and return its test confusion counts.

    Writes the model, its confusion matrix and the tiles with an unusable CRS to ``output``.
    """
    output = output or new_work_path(spark, "land-cover")
    return _train_and_save(spark, data_dir, output).evaluation.counts


def saved_tile_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the land cover model, then classify all raw tiles' valid pixels."""
    output = output or new_work_path(spark, "land-cover")
    if not _train_and_save(spark, data_dir, output).pipeline:
        schema = "tile_id long, row_index int, column_index int, prediction int, confidence double"
        return create_small_df(spark, [], schema)
    classified = PipelineModel.load(f"{output}/model").transform(
        read_all_tiles(spark, data_dir)
    )
    return classified.select(
        "tile_id", *PIXEL_INDEX_COLUMNS, "prediction", "confidence"
    )


def _train_and_save(spark: SparkSession, data_dir: str, output: str) -> LandCoverModel:
    tiles = read_table(spark, data_dir, "regional_tiles")
    projected = lay_shapes(
        tiles, classified_shapes(read_table(spark, data_dir, "regional_labels"))
    )
    unusable_tiles = projected.systems.add_to(tiles).filter("problem IS NOT NULL")
    write_table(
        unusable_tiles.select("tile_id", "crs", "problem"), f"{output}/unusable_tiles"
    )
    labelled = valid_masked_pixels(
        tiles, projected.masks(), ["tile_id", "feature_id", "label"]
    )
    model = train_land_cover_model(labelled, LABELLED_KEY)
    model.save(output)
    return model
