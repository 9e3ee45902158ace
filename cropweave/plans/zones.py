"""Queries that clip imagery and compute zonal statistics by municipality or field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions import pixels
from cropweave.operators.overlay import (
    clip_tiles,
    current_masks,
    masked_pixels,
    pixel_masks,
)
from cropweave.operators.statistics import aggregate_per_band
from cropweave.operators.tiles import read_bands
from cropweave.schema import BANDS, MEASURED_BANDS
from cropweave.sources.tables import read_table


def municipality_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each georeferenced tile to every municipality it overlaps, nulling outside pixels."""
    tiles = read_table(spark, data_dir, "raster_tiles")
    zones = read_table(spark, data_dir, "municipalities").select("zone_id", "geometry")
    clipped = clip_tiles(tiles, pixel_masks(tiles, zones), keep=["zone_id", "tile_id"])
    return clipped.select("zone_id", "tile_id", "n_cols", "n_rows", "n_inside", *BANDS)


def municipality_band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-band summary statistics of the current tiles by municipality and interval."""
    tiles = read_table(spark, data_dir, "raster_tiles")
    zones = read_table(spark, data_dir, "municipalities").select("zone_id", "geometry")
    zone_pixels = masked_pixels(tiles, current_masks(tiles, zones))
    statistics = aggregate_per_band(
        read_bands(zone_pixels, ["zone_id", "interval_no"], MEASURED_BANDS),
        by=["zone_id", "interval_no"],
        n_pixels="count({band})",
        min_value="min({band})",
        max_value="max({band})",
        mean="avg({band})",
        stddev="stddev_pop({band})",
    )
    return statistics.filter("n_pixels > 0")


def compute_field_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDVI over clear pixels per field and interval, along with its lagged value."""
    tiles = read_table(spark, data_dir, "raster_tiles")
    fields = read_table(spark, data_dir, "field_labels").select(
        "feature_id", "geometry"
    )
    field_window = "OVER (PARTITION BY feature_id ORDER BY interval_no)"
    field_pixels = masked_pixels(tiles, current_masks(tiles, fields))
    return (
        read_bands(field_pixels, ["feature_id", "interval_no"])
        .filter(pixels.IS_CLEAR)
        .selectExpr("feature_id", "interval_no", f"{pixels.NDVI} AS ndvi")
        .groupBy("feature_id", "interval_no")
        .agg(expr("count(ndvi) AS n_pixels"), expr("avg(ndvi) AS mean_ndvi"))
        .filter("n_pixels > 0")
        .selectExpr(
            "*",
            f"lag(interval_no) {field_window} AS previous_interval_no",
            f"lag(mean_ndvi) {field_window} AS previous_ndvi",
        )
    )
