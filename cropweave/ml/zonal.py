"""Random forest predictions within polygons. Each tile that may overlap one is scored once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import crs, pixels
from cropweave.functions.common import computed_once
from cropweave.ml.forest import IS_SCORED, PIXEL_CLASS, PIXEL_SCORE, Forest, score_tiles
from cropweave.operators import overlay
from cropweave.operators.labelling import training_shapes
from cropweave.schema import OTHER, SOY


def scored_labels(
    tiles: DataFrame,
    features: DataFrame,
    forest: Forest,
    with_scores: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Return ``interval_no``, ``label``, ``prediction`` and optional ``score`` per labelled pixel.

    With ``in_place``, tiles are scored before the shuffle, so a join to large masks shuffles
    predictions instead of bands. If even the masks' key hashes are too large to broadcast, this
    also scores tiles that overlap no feature.
    """
    masks = overlay.pixel_masks(tiles, training_shapes(features))
    georeferenced = tiles.filter(
        f"{crs.is_supported_crs()} AND n_cols > 0 AND n_rows > 0"
    )
    covered = overlay.filter_covered_tiles(georeferenced, masks, in_place)
    scored = score_tiles(covered, forest, with_scores=with_scores)
    prediction_exprs = {"prediction": PIXEL_CLASS} | (
        {"score": PIXEL_SCORE} if with_scores else {}
    )
    masked = overlay.masked_pixels(scored, masks).filter(IS_SCORED)
    return masked.selectExpr("interval_no", "label", computed_once(**prediction_exprs))


def soy_counts(
    tiles: DataFrame, masks: DataFrame, forest: Forest, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_clear`` and ``n_soy`` over clear pixels in masks, by tile or shape columns."""
    return soy_areas(tiles, masks, forest, by).select(*by, "n_clear", "n_soy")


def soy_areas(
    tiles: DataFrame, masks: DataFrame, forest: Forest, by: Sequence[str]
) -> DataFrame:
    """Compute the :func:`soy_counts` aggregates plus ``clear_hectares`` and ``soy_hectares``.

    Areas require tiles in a supported CRS or with coordinates in metres.
    """
    scored = score_tiles(
        overlay.filter_covered_tiles(tiles, masks), forest, clear_only=True
    )
    runs = overlay.explode_runs(overlay.join_tiles_to_masks(scored, masks))
    masked = overlay.explode_run_pixels(
        runs.selectExpr("*", f"{crs.pixel_hectares()} AS hectares")
    )
    return (
        masked.filter(IS_SCORED)
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_clear"),
            expr("sum(hectares) AS clear_hectares"),
            expr(f"sum({PIXEL_CLASS}) AS n_soy"),
            expr(f"sum({PIXEL_CLASS} * hectares) AS soy_hectares"),
        )
    )


def class_tiles_within(
    tiles: DataFrame, shapes: DataFrame, forest: Forest
) -> DataFrame:
    """Return one row per georeferenced tile and usable shape containing one of its valid pixels.

    The ``prediction`` tile is null outside the shape; ``n_scored`` and ``n_soy`` count within it.
    """
    masks = overlay.pixel_masks(tiles, shapes)
    scored = score_tiles(overlay.filter_covered_tiles(tiles, masks), forest)
    # The bands' nodata value does not apply to the predicted classes.
    class_tiles = scored.withColumn("nodata", expr("int(NULL)"))
    key = ["tile_id", *shapes.drop("geometry").columns]
    n_soy, n_other = (
        expr(pixels.count_equal("prediction", label)) for label in (SOY, OTHER)
    )
    return (
        overlay.clip_tiles(class_tiles, masks, key, ["prediction"])
        .withColumns({"n_scored": n_soy + n_other, "n_soy": n_soy})
        .filter("n_scored > 0")
    )
