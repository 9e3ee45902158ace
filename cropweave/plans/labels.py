"""Queries that overlay the labelled fields on the imagery to build and validate training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions import pixels, projections
from cropweave.functions.sampling import random_split
from cropweave.operators import labelling, overlay
from cropweave.operators.labelling import LABELLED_KEY
from cropweave.operators.manifest import explode_intervals, collect_interval_numbers
from cropweave.operators.reprojection import lay_shapes
from cropweave.operators.statistics import aggregate_per_band
from cropweave.operators.tiles import read_bands
from cropweave.plans.inputs import (
    read_all_shapes,
    read_all_tiles,
    read_labelled_pixels,
    read_tiles_and_features,
)
from cropweave.schema import BANDS
from cropweave.session import new_work_path
from cropweave.sources.tables import read_table, write_table

# Only features within this many degrees of a UTM zone's central meridian are reprojected to it.
UTM_MAX_OFFSET_DEGREES = 6


def tile_label_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intersecting pair of a tile in a supported CRS and a usable feature."""
    tiles, features = read_tiles_and_features(spark, data_dir)
    shapes = features.select("feature_id", "class_code", "geometry")
    masks = overlay.contact_masks(tiles, shapes, with_runs=False)
    return overlay.join_tiles_to_masks(tiles, masks).select(
        "tile_id", "feature_id", "class_code"
    )


def label_rasterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize each feature's class into a label tile per intersecting tile in a supported CRS."""
    tiles, features = read_tiles_and_features(spark, data_dir)
    shapes = features.filter("class_code IS NOT NULL").select(
        "feature_id", "class_code", "geometry"
    )
    masks = overlay.contact_masks(tiles, shapes)
    return overlay.label_tiles(
        tiles, masks, "class_code", keep=["tile_id", "feature_id"]
    )


def training_pixel_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled pixels with their bands as a feature vector, then read the table back."""
    vectors = read_labelled_pixels(spark, data_dir).selectExpr(
        *LABELLED_KEY,
        "interval_no",
        "label",
        f"CAST(array({', '.join(BANDS)}) AS array<double>) AS features",
    )
    return write_table(vectors, output or new_work_path(spark, "training-pixels"))


def pixel_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled pixels 80/20, reproducibly across runs and clusters."""
    return read_labelled_pixels(spark, data_dir).selectExpr(
        *LABELLED_KEY, "label", f"{random_split(LABELLED_KEY)} AS split"
    )


def utm_label_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled pixels of the UTM tiles, reprojecting features to each tile's zone."""
    tiles, features = read_tiles_and_features(spark, data_dir)
    utm_tiles = tiles.filter(projections.is_utm())
    shapes = labelling.training_shapes(features)
    masks = lay_shapes(
        utm_tiles, shapes, max_meridian_distance=UTM_MAX_OFFSET_DEGREES
    ).masks()
    masked = labelling.valid_masked_pixels(
        utm_tiles, masks, ["tile_id", "feature_id", "label"]
    )
    return masked.select(*LABELLED_KEY, "label")


def any_crs_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pixels inside features of any class, for imagery in any CRS or datum."""
    tiles = read_all_tiles(spark, data_dir)
    masks = lay_shapes(tiles, read_all_shapes(spark, data_dir)).masks()
    masked = labelling.valid_masked_pixels(
        tiles, masks, ["tile_id", "feature_id", "label", "crs"]
    )
    return masked.select(*LABELLED_KEY, "label", "crs")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of features that assign conflicting classes to the same valid pixels."""
    return labelling.find_conflicting_features(
        *read_tiles_and_features(spark, data_dir)
    )


def label_imagery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a usable feature has no clear pixels, with the reason."""
    tiles, features = read_tiles_and_features(spark, data_dir)
    masks = overlay.pixel_masks(tiles, features.select("feature_id", "geometry"))
    masked = read_bands(
        overlay.masked_pixels(tiles, masks), ["feature_id", "interval_no"]
    )
    coverage = masked.groupBy("feature_id", "interval_no").agg(
        expr(f"bool_or({pixels.IS_VALID}) AS any_valid"),
        expr(f"bool_or({pixels.IS_CLEAR}) AS any_clear"),
    )
    intervals = collect_interval_numbers(
        read_table(spark, data_dir, "composite_intervals")
    )
    reason_expr = """CASE WHEN any_valid IS NULL THEN 'no_pixels'
        WHEN any_valid THEN 'obscured' ELSE 'nodata' END"""
    return (
        explode_intervals(
            overlay.filter_usable_shapes(features).select("feature_id"), intervals
        )
        .join(coverage, ["feature_id", "interval_no"], "left")
        .filter("any_clear IS NOT TRUE")
        .selectExpr("feature_id", "interval_no", f"{reason_expr} AS reason")
    )


def class_spectral_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's mean and stddev over clear labelled pixels, per class and interval."""
    tiles, features = read_tiles_and_features(spark, data_dir)
    masks = overlay.pixel_masks(tiles, labelling.training_shapes(features))
    masked = overlay.masked_pixels(tiles, masks)
    return aggregate_per_band(
        read_bands(masked, ["label", "interval_no", "feature_id"]).filter(
            pixels.IS_CLEAR
        ),
        by=["label", "interval_no"],
        n_pixels="count(*)",
        n_features="count(DISTINCT feature_id)",
        mean="avg({band})",
        stddev="stddev_pop({band})",
    )
