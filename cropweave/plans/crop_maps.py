"""Queries that apply the saved random forest: crop maps, aggregates and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions import crs, pixels
from cropweave.ml import metrics, zonal
from cropweave.ml.forest import (
    IS_SCORED,
    PIXEL_CLASS,
    Forest,
    score_sampled_pixels,
    score_tiles,
)
from cropweave.operators.composites import count_class_transitions
from cropweave.operators.deliveries import get_current_tiles
from cropweave.operators.materialize import checkpoint_frame
from cropweave.operators.outlines import trace_patch_outlines
from cropweave.operators.overlay import (
    current_masks,
    explode_run_pixels,
    filter_usable_shapes,
)
from cropweave.operators.patches import find_patch_pieces, summarise_patches
from cropweave.operators.smoothing import majority_filter
from cropweave.plans.inputs import read_forest
from cropweave.schema import CLASSES, SCENE_KEY, SOY
from cropweave.session import new_work_path
from cropweave.sources.geojson import write_geojson
from cropweave.sources.tables import read_table

ZOOMS = (6, 8, 10)
WEB_TILE_SIZE = 256
SAMPLE_FRACTION = 0.05


def stored_forest_score_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pixel scores and predicted classes for every tile."""
    tiles, forest = _read_tiles_and_forest(spark, data_dir)
    scored = score_tiles(tiles, forest, with_scores=True)
    return scored.select("tile_id", "n_cols", "n_rows", "score", "prediction", "n_soy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled pixels by predicted class (rows) and label (columns)."""
    return metrics.confusion_table(_scored_labels(spark, data_dir))


def accuracy_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall accuracy and soy precision, recall and F1 for each interval."""
    scored = _scored_labels(spark, data_dir, in_place=True)
    return metrics.classification_report(scored, by=["interval_no"])


def soy_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC over the labelled pixels, one point per distinct score."""
    return metrics.roc_curve(_scored_labels(spark, data_dir, with_scores=True))


def municipality_soy_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clear and soy pixel counts and hectares per municipality and interval."""
    tiles, forest = _read_tiles_and_forest(spark, data_dir)
    zones = read_table(spark, data_dir, "municipalities")
    masks = current_masks(tiles, zones.select("zone_id", "geometry"))
    areas = zonal.soy_areas(tiles, masks, forest, by=["zone_id", "interval_no"])
    return areas.join(zones, "zone_id").select(
        "zone_id",
        "interval_no",
        "zone_name",
        "n_clear",
        "clear_hectares",
        "n_soy",
        "soy_hectares",
    )


def field_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the majority predicted class of each field's clear pixels and flag label mismatches."""
    tiles, forest = _read_tiles_and_forest(spark, data_dir)
    fields = read_table(spark, data_dir, "field_labels")
    masks = current_masks(tiles, fields.select("feature_id", "geometry"))
    counts = zonal.soy_counts(tiles, masks, forest, by=["feature_id"])
    majority_expr = "int(2 * n_soy > n_clear)"
    return (
        filter_usable_shapes(fields)
        .join(counts, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "class_code",
            "coalesce(n_clear, 0) AS n_clear",
            "coalesce(n_soy, 0) AS n_soy",
            f"{majority_expr} AS majority_class",
            f"(class_code IN {CLASSES!r} AND class_code != {majority_expr}) IS TRUE AS disagrees",
        )
    )


def crop_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class transitions between consecutive clear observations of each pixel location."""
    return count_class_transitions(_build_crop_map(spark, data_dir))


def soy_web_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole season's clear and soy pixels per web map pixel, at three zoom levels.

    Pixels are counted once, at the highest zoom, and the counts are rolled up to the lower zooms.
    """
    scored = _build_crop_map(spark, data_dir).filter(crs.is_supported_crs())
    max_zoom, y = max(ZOOMS), pixels.centre_y()
    map_size = WEB_TILE_SIZE * 2**max_zoom
    northing = f"if({crs.is_web_mercator()}, {y}, {crs.mercator_y(y)})"
    pixel_rows = (
        scored.selectExpr("*", "explode(sequence(0, n_rows - 1)) AS row_index")
        .filter(f"abs({crs.latitude(y)}) <= {crs.MAX_LATITUDE}")
        .selectExpr(
            "*",
            "row_index * n_cols AS start",
            "(row_index + 1) * n_cols AS stop",
            f"floor((1 - {northing} / (pi() * {crs.RADIUS})) * {map_size} / 2) AS map_y",
        )
    )
    map_x = (
        f"floor(({crs.longitude(pixels.centre_x())} + 180) * {map_size} / 360) AS map_x"
    )
    counts = (
        explode_run_pixels(pixel_rows)
        .filter(IS_SCORED)
        .groupBy(expr(map_x), "map_y")
        .agg(expr("count(*) AS n_pixels"), expr(f"sum({PIXEL_CLASS}) AS n_soy"))
    )
    zoom_coords = [
        expr(f"shiftright({c}, {max_zoom} - zoom) AS {c}") for c in ("map_x", "map_y")
    ]
    return (
        counts.selectExpr("*", f"explode(array{ZOOMS!r}) AS zoom")
        .groupBy("zoom", *zoom_coords)
        .agg(expr("sum(n_pixels) AS n_pixels"), expr("sum(n_soy) AS n_soy"))
    )


def soy_share_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each interval's soy share from a deterministic sample of clear pixels."""
    sampled = score_sampled_pixels(
        *_read_tiles_and_forest(spark, data_dir), SAMPLE_FRACTION
    )
    interval_stats = sampled.groupBy("interval_no").agg(
        expr("sum(n_clear) AS n_clear"),
        expr("sum(n_sampled) AS n_sampled"),
        expr("try_divide(sum(n_soy), sum(n_sampled)) AS soy_share"),
    )
    return interval_stats.filter("n_clear > 0")


def smoothed_class_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the current tiles' clear pixels and smooth the result with a majority filter."""
    return majority_filter(_build_crop_map(spark, data_dir))


def soy_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of clear soy pixels in each scene, across tile boundaries."""
    return summarise_patches(find_patch_pieces(_build_crop_map(spark, data_dir)))


def soy_patch_outlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the soy patches as simplified lon/lat polygons and write them as GeoJSON mask files.

    Patches that cannot be georeferenced are not written; their rows give the reason in ``problem``.
    """
    outlines = checkpoint_frame(trace_patch_outlines(_build_crop_map(spark, data_dir)))
    write_geojson(
        outlines.filter("geometry IS NOT NULL").selectExpr(
            "*", f"{SOY} AS id", "'soy' AS label"
        ),
        ["id", "label", *SCENE_KEY, "patch", "n_pixels"],
        output or new_work_path(spark, "soy-outlines"),
    )
    return outlines


def _read_tiles_and_forest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Forest]:
    return read_table(spark, data_dir, "raster_tiles"), read_forest(spark, data_dir)


def _build_crop_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tiles with their clear pixels classified."""
    tiles, forest = _read_tiles_and_forest(spark, data_dir)
    return score_tiles(get_current_tiles(tiles), forest, clear_only=True)


def _scored_labels(
    spark: SparkSession,
    data_dir: str,
    with_scores: bool = False,
    in_place: bool = False,
) -> DataFrame:
    tiles, forest = _read_tiles_and_forest(spark, data_dir)
    fields = read_table(spark, data_dir, "field_labels")
    return zonal.scored_labels(tiles, fields, forest, with_scores, in_place)
