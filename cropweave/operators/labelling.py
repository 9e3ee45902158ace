"""Pixel labelling for classifier training and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import pixels
from cropweave.functions.common import struct
from cropweave.operators import overlay
from cropweave.operators.materialize import checkpoint_frame, spread
from cropweave.operators.overlay import Masks
from cropweave.operators.shapes import with_canonical_id
from cropweave.operators.tiles import read_bands
from cropweave.schema import CLASSES, GRID_COLUMNS, OTHER, PIXEL_INDEX_COLUMNS, SOY

LABELLED_KEY = ("tile_id", "feature_id", *PIXEL_INDEX_COLUMNS)
LABELLED_COLUMNS = ("tile_id", "feature_id", "interval_no", "label")


def classified_shapes(
    features: DataFrame, key: Sequence[str] = ("feature_id",)
) -> DataFrame:
    """Return the key, class code (as ``label``) and geometry of each classified feature."""
    classified = features.filter("class_code IS NOT NULL")
    return classified.selectExpr(*key, "class_code AS label", "geometry")


def training_shapes(
    features: DataFrame, key: Sequence[str] = ("feature_id",)
) -> DataFrame:
    """Return :func:`classified_shapes` filtered to the two crop classes."""
    return classified_shapes(features.filter(f"class_code IN {CLASSES!r}"), key)


def valid_masked_pixels(
    tiles: DataFrame, masks: Masks, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, the pixel index and the bands for each valid pixel and covering mask."""
    return read_bands(overlay.masked_pixels(tiles, masks), columns).filter(
        pixels.IS_VALID
    )


def labelled_pixels(tiles: DataFrame, features: DataFrame) -> DataFrame:
    """Join each valid pixel of a georeferenced tile to every training feature that contains it.

    Repeated deliveries and overlapping features are not deduplicated.
    """
    masks = overlay.pixel_masks(tiles, training_shapes(features))
    return valid_masked_pixels(tiles, masks, LABELLED_COLUMNS)


def find_conflicting_features(tiles: DataFrame, features: DataFrame) -> DataFrame:
    """Find soy/other feature pairs that share valid pixels, with their pixel and tile counts.

    Each soy run is compared with the distinct runs in its pixel row, whose count is bounded by the
    tile width, so only overlapping features are ever paired. Identical features are deduplicated
    first, and the results are joined back to the duplicates at the end.
    """
    shapes = spread(overlay.filter_usable_shapes(training_shapes(features)))
    shapes_with_ids = checkpoint_frame(with_canonical_id(shapes, ["label"]))
    canonical_shapes = shapes_with_ids.filter("feature_id = first_id").drop(
        "feature_id"
    )
    masks = checkpoint_frame(
        overlay.rasterize(overlay.placed_candidates(tiles, canonical_shapes))
    )

    def get_runs(label: int, name: str) -> DataFrame:
        return overlay.explode_runs(masks.filter(f"label = {label}")).selectExpr(
            *GRID_COLUMNS,
            "row_index",
            f"first_id AS {name}_id",
            f"struct(start, stop) AS {name}",
        )

    def get_id_mapping(name: str) -> DataFrame:
        return shapes_with_ids.selectExpr(
            f"first_id AS {name}_id", f"feature_id AS {name}_feature_id"
        )

    intersection_sql = struct(
        start="greatest(soy.start, other.start)", stop="least(soy.stop, other.stop)"
    )
    other_runs = get_runs(OTHER, "other")
    overlaps = (
        get_runs(SOY, "soy")
        .join(
            other_runs.drop("other_id").distinct().hint("merge"),
            [*GRID_COLUMNS, "row_index"],
        )
        .filter("soy.start < other.stop AND other.start < soy.stop")
        .join(other_runs.hint("merge"), [*GRID_COLUMNS, "row_index", "other"])
        .groupBy(*GRID_COLUMNS, "soy_id", "other_id")
        .agg(expr(f"collect_list({intersection_sql}) AS runs"))
        .withColumn("runs", expr(struct(start="runs.start", stop="runs.stop")))
    )
    return (
        valid_masked_pixels(
            tiles, Masks.of(overlaps), ["soy_id", "other_id", "tile_id"]
        )
        .groupBy("soy_id", "other_id")
        .agg(expr("count(*) AS n_pixels"), expr("count(DISTINCT tile_id) AS n_tiles"))
        .join(get_id_mapping("soy"), "soy_id")
        .join(get_id_mapping("other"), "other_id")
        .select("soy_feature_id", "other_feature_id", "n_pixels", "n_tiles")
    )
