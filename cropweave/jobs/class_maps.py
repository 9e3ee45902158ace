"""Classify whole scenes and export each crop map as a GeoTIFF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions import pixels
from cropweave.ml.forest import Forest, score_tiles
from cropweave.operators.tiles import tile_pixels
from cropweave.schema import BANDS, OTHER, SOY
from cropweave.sources import raster

CLASS_NODATA = 255


def export_class_maps(images: DataFrame, forest: Forest, output: str) -> None:
    """Write a single-band class map per readable eight-band scene, keeping its grid and path.

    ``images`` is the scene metadata returned by :func:`cropweave.sources.raster.inspect_images`.
    """
    tiles = raster.cut_tiles(raster.filter_readable_images(images, len(BANDS)))
    raster.write_rasters(score_tiles(tiles, forest), "prediction", output, CLASS_NODATA)


def describe_class_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per map with its grid, class counts and a checksum of soy pixel positions."""
    tiles = raster.read_raster(spark, folder, ["classes"], n_bands=1)
    pixel_df = tile_pixels(tiles).selectExpr(
        "path",
        "image",
        *raster.IMAGE_PIXEL_INDEX_EXPRS,
        f"{pixels.element('classes')} AS crop_class",
    )
    position = "bigint(row_index) * image.width + column_index"
    aggs = {
        "n_soy": f"count_if(crop_class = {SOY})",
        "n_other": f"count_if(crop_class = {OTHER})",
        "n_nodata": "count_if(crop_class IS NULL)",
        "soy_position_sum": f"sum(if(crop_class = {SOY}, {position}, 0))",
    }
    stats = pixel_df.groupBy("path", "image").agg(
        *(expr(sql).alias(n) for n, sql in aggs.items())
    )
    return stats.selectExpr("path", *raster.grid_exprs(), *aggs)
