"""Ingest a source file, or a folder of them, into Parquet tables.

Each job performs a single write to the new folder ``output``: valid rows go to ``part=table``, and
rejected records go to ``part=quarantine`` with the rejection reason.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from cropweave.functions import cells, crs, projections
from cropweave.operators.materialize import prepare_join_side
from cropweave.operators.products import with_product_and_band
from cropweave.operators.tiles import with_bounds
from cropweave.schema import BANDS, GRID_COLUMNS, SCENE_KEY
from cropweave.session import changed_settings
from cropweave.sources import raster
from cropweave.sources.geojson import read_geojson
from cropweave.sources.tables import tiles_per_row_group, write_table
from cropweave.sources.wine_csv import read_wine_csv

# Concurrent writers let a task keep both partition files open, avoiding a sort before the write.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class IngestResult(NamedTuple):
    """The valid and quarantined rows of an ingest job, read back from storage."""

    table: DataFrame
    quarantine: DataFrame


def ingest_scenes(
    spark: SparkSession, scene_folder: str, output: str, only: DataFrame | None = None
) -> IngestResult:
    """Split eight-band GeoTIFFs into 256 by 256 tiles, with lon/lat and Web Mercator bounds.

    ``only`` restricts the job to the files listed in its ``path`` column.
    """
    images = raster.inspect_folder(spark, scene_folder, only)
    return _ingest_images(images, BANDS, with_bounds, output)


def ingest_scene_archive(
    spark: SparkSession, source_path: str, output: str
) -> IngestResult:
    """Split an archive's scenes into tiles with the standard tile table schema plus ``path``.

    Each file needs a scene path encoding its cell and interval, and a natively supported or WGS84
    UTM CRS. Its modification time becomes ``loaded_at``, so a newer file supersedes an older one.
    """
    # For an archive subfolder or a single file, the relative path is only part of the scene path.
    scene_path = "if(path LIKE '%/%/%', path, substring_index(location, '/', -3))"
    problem = f"""coalesce(problem, CASE WHEN interval_no IS NULL THEN 'not at a scene path'
        WHEN NOT ({crs.is_supported_crs(raster.IMAGE_CRS_SQL)} OR {projections.is_utm(raster.IMAGE_CRS_SQL)})
            THEN 'neither placed nor in WGS84 UTM' END)"""
    images = raster.inspect_folder(spark, source_path).selectExpr(
        "*", *cells.parse_scene_path(scene_path)
    )
    metadata = prepare_join_side(
        images.selectExpr("path", *SCENE_KEY, "modified_at AS loaded_at")
    )

    def to_tile_schema(tiles: DataFrame) -> DataFrame:
        key = [*SCENE_KEY, "tile_col", "tile_row"]
        tile_id = xxhash64(*key, "loaded_at").alias("tile_id")
        joined = tiles.join(metadata, "path")
        return joined.select(
            tile_id,
            *key,
            *GRID_COLUMNS,
            "nodata",
            *BANDS,
            "loaded_at",
            "path",
            "reason",
        )

    validated = images.withColumn("problem", expr(problem))
    return _ingest_images(validated, BANDS, to_tile_schema, output)


def ingest_band_files(
    spark: SparkSession, band_folder: str, output: str
) -> IngestResult:
    """Split single-band GeoTIFFs into ``cells`` tiles, with product and band from the file name."""
    images = raster.inspect_folder(spark, band_folder)
    return _ingest_images(images, ["cells"], with_product_and_band, output)


def ingest_masks(spark: SparkSession, mask_folder: str, output: str) -> IngestResult:
    """Read GeoJSON mask files into a table of labelled polygons."""
    features, rejected = read_geojson(spark, mask_folder)
    table, quarantine = _write_with_quarantine(
        features.unionByName(rejected, allowMissingColumns=True), output
    )
    return IngestResult(table, quarantine.select(*rejected.columns))


def ingest_wine_csv(spark: SparkSession, csv_path: str, output: str) -> IngestResult:
    """Parse laboratory CSV batches into typed rows, quarantining bad lines with their raw text."""
    lines = read_wine_csv(spark, csv_path).selectExpr(
        "* EXCEPT (status, text)",
        "if(status = 'ok', NULL, text) AS text",
        "nullif(status, 'ok') AS reason",
    )
    table, quarantine = _write_with_quarantine(lines, output)
    return IngestResult(
        table.drop("text"), quarantine.select("path", "line_no", "text", "reason")
    )


def _ingest_images(
    images: DataFrame,
    bands: Sequence[str],
    add_metadata: Callable[[DataFrame], DataFrame],
    output: str,
) -> IngestResult:
    sizes = raster.get_max_tile_sizes(raster.filter_readable_images(images, len(bands)))
    tiles = add_metadata(raster.read_tiles_with_errors(images, bands).drop("image"))
    table, quarantine = _write_with_quarantine(
        tiles, output, tiles_per_row_group(sizes, len(bands))
    )
    return IngestResult(table, quarantine.select("path", "reason"))


def _write_with_quarantine(
    df: DataFrame, output: str, rows_per_group: int | None = None
) -> IngestResult:
    """Write rows with a null ``reason`` to the table partition and the rest to quarantine."""
    tagged = df.selectExpr("*", "if(reason IS NULL, 'table', 'quarantine') AS part")
    with changed_settings(df.sparkSession, _WRITE_UNSORTED):
        written = write_table(tagged, output, "part", rows_per_group)
    table, quarantine = (
        written.filter(col("part") == part) for part in IngestResult._fields
    )
    return IngestResult(table.drop("part", "reason"), quarantine.drop("part"))
