"""Queries over delivered files that are stored as table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.jobs.class_maps import describe_class_maps, export_class_maps
from cropweave.operators.manifest import collect_interval_numbers, list_required_scenes
from cropweave.operators.products import stack_bands
from cropweave.operators.tiles import drop_nodata, explode_tiles
from cropweave.plans.inputs import read_forest
from cropweave.schema import BANDS, EXTENT_COLUMNS, PIXEL_INDEX_COLUMNS
from cropweave.session import new_work_path
from cropweave.sources import raster
from cropweave.sources.geojson import parse_geojson
from cropweave.sources.tables import read_table, write_table


def scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ``.tif`` file in the archive with its status and, if it is readable, its grid."""
    status = f"""CASE WHEN problem IS NOT NULL THEN 'unreadable'
        WHEN n_bands = {len(BANDS)} THEN 'ok' ELSE 'wrong_bands' END"""
    files = read_table(spark, data_dir, "scene_files")
    catalog = raster.inspect_images(files, to_last_block=True).selectExpr(
        "*",
        "bigint(length(content)) AS n_bytes",
        f"{status} AS status",
        *raster.grid_exprs(),
    )
    return catalog.select(
        "path",
        "n_bytes",
        "status",
        "n_bands",
        "n_cols",
        "n_rows",
        "crs",
        *EXTENT_COLUMNS,
        "nodata",
    )


def scene_band_subset_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scene's red and near-infrared values as pixel rows with map coordinates."""
    bands = {band: BANDS.index(band) for band in ("red", "nir")}
    images = raster.inspect_images(read_table(spark, data_dir, "scene_files"))
    tiles = raster.cut_tiles(raster.filter_readable_images(images, len(BANDS)), bands)
    pixel_rows = explode_tiles(
        tiles, ["path", "crs", "image", "tile_col", "tile_row"], list(bands)
    )
    return (
        drop_nodata(pixel_rows, list(bands))
        .selectExpr("path", "crs", "image", *raster.IMAGE_PIXEL_INDEX_EXPRS, *bands)
        .selectExpr(
            "path",
            *PIXEL_INDEX_COLUMNS,
            "crs",
            "image.left + (column_index + 0.5D) * image.pixel_width AS x",
            "image.top - (row_index + 0.5D) * image.pixel_height AS y",
            *bands,
        )
    )


def band_files_stack(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Stack each product's band files into pixel rows. Write grid mismatches to ``report_path``."""
    stack = stack_bands(read_table(spark, data_dir, "band_files"))
    write_table(stack.left_out, report_path or new_work_path(spark, "files-off-grid"))
    return stack.pixels


def class_map_geotiff_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the saved forest model's crop map of each scene as GeoTIFF and describe the files."""
    output = output or new_work_path(spark, "class-maps")
    scenes = raster.inspect_images(read_table(spark, data_dir, "scene_files"))
    export_class_maps(scenes, read_forest(spark, data_dir), output)
    return describe_class_maps(spark, output)


def archive_scenes_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived scenes that the masks require in each interval, sorted west to east.

    Each interval's list has at most one path per degree cell of the globe.
    """
    intervals = read_table(spark, data_dir, "composite_intervals")
    features = parse_geojson(read_table(spark, data_dir, "mask_files")).features
    files = read_table(spark, data_dir, "scene_files").selectExpr(
        "path", "length(content) AS size"
    )
    scenes = (
        "collect_list(struct(cell_lon, cell_lat, path)) FILTER (WHERE size IS NOT NULL)"
    )
    by_interval = (
        list_required_scenes(features, collect_interval_numbers(intervals))
        .join(files, "path", "left")
        .groupBy("interval_no")
        .agg(
            expr(f"sort_array({scenes}).path AS paths"),
            expr("sum(size) AS n_bytes"),
            expr("count_if(size IS NULL) AS n_absent"),
        )
    )
    return intervals.join(by_interval, "interval_no", "left").selectExpr(
        "interval_no",
        "coalesce(paths, array()) AS paths",
        "get(paths, 0) AS first_path",
        "coalesce(n_bytes, 0) AS n_bytes",
        "coalesce(n_absent, 0) AS n_absent",
    )
