"""Train and evaluate a crop classifier from polygons and a scene archive, and predict crop maps."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cropweave.jobs.download import fetch_missing
from cropweave.jobs.ingest import ingest_masks, ingest_scenes
from cropweave.ml.classifiers import MAX_TRAINING_ROWS
from cropweave.ml.crop_model import CropModel, train_crop_model
from cropweave.ml.forest import score_tiles
from cropweave.operators.labelling import training_shapes, valid_masked_pixels
from cropweave.operators.manifest import list_required_scenes
from cropweave.operators.overlay import contact_masks, filter_covered_tiles
from cropweave.operators.reprojection import lay_shapes
from cropweave.schema import GRID_COLUMNS, PIXEL_INDEX_COLUMNS
from cropweave.sources.archive import Archive
from cropweave.sources.tables import tiles_per_row_group, write_table

_TILE_KEY = ("path", "tile_col", "tile_row")
_FEATURE_KEY = ("mask_path", "feature_index")


def classify_crops(
    spark: SparkSession,
    mask_folder: str,
    intervals: Sequence[int],
    archive: Archive,
    scene_folder: str,
    output: str,
    any_crs: bool = False,
    max_training_rows: int | None = MAX_TRAINING_ROWS,
) -> CropModel:
    """Download the scenes covering the masks, train a forest on their pixels and predict crops.

    Scenes already in ``scene_folder`` are not downloaded again, and unrelated ones are ignored.
    Only scenes in a natively supported CRS are labelled, unless ``any_crs`` enables reprojection
    to the other supported systems.
    Training data is sampled down to about ``max_training_rows``; pass None to use all rows.
    The job creates ``output`` and writes:

    * ``masks`` and ``scenes``: the ingested polygons and tiles, each with its quarantine;
    * ``forest_nodes``, ``evaluation`` and ``confusion_matrix``: the model and its test results;
    * ``predictions``: a class tile for every tile that intersects a labelled polygon.
    """
    features = ingest_masks(spark, mask_folder, f"{output}/masks").table
    manifest = list_required_scenes(features, intervals)
    fetch_missing(manifest, archive, scene_folder)
    tiles = ingest_scenes(spark, scene_folder, f"{output}/scenes", only=manifest).table

    shapes = training_shapes(
        features.withColumnRenamed("path", "mask_path"), _FEATURE_KEY
    )
    masks = (
        lay_shapes(tiles, shapes).masks() if any_crs else contact_masks(tiles, shapes)
    )
    labelled = valid_masked_pixels(tiles, masks, [*_TILE_KEY, *_FEATURE_KEY, "label"])
    model = train_crop_model(
        labelled, [*_TILE_KEY, *_FEATURE_KEY, *PIXEL_INDEX_COLUMNS], max_training_rows
    )
    model.save(output)

    if model.forest:
        scored = score_tiles(filter_covered_tiles(tiles, masks), model.forest)
        write_table(
            scored.select(*_TILE_KEY, *GRID_COLUMNS, "prediction"),
            f"{output}/predictions",
            rows_per_group=tiles_per_row_group(tiles, n_bands=1),
        )
    return model
