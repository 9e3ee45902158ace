"""Streaming ingestion of GeoTIFF scenes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropweave.jobs.ingest import IngestResult
from cropweave.operators.materialize import cached
from cropweave.schema import BANDS
from cropweave.sources import files, raster
from cropweave.sources.batch_table import BatchTable
from cropweave.sources.tables import UNLIMITED_FILE_AGE, tiles_per_row_group
from cropweave.streaming.runner import start_foreach_batch


def watch_folder(spark: SparkSession, scene_dir: str) -> DataFrame:
    """Return a streaming file table of the GeoTIFFs under a directory, regardless of file age.

    Spark's file source skips empty files, so they are never quarantined.
    """
    scene_dir = files.qualify_path(spark, scene_dir)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter=f"*{raster.SUFFIX}")
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .load(scene_dir)
    )
    relative_path_expr = files.relative_path_sql("path", scene_dir)
    return file_stream.selectExpr(f"{relative_path_expr} AS path", "path AS location")


def start_scene_ingest(
    file_table: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the tiles of each new eight-band scene exactly once and quarantine other images."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(raster.inspect_images(batch_df)) as inspected:
            tile_sizes = raster.get_max_tile_sizes(
                raster.filter_readable_images(inspected, len(BANDS))
            )
            decoded = raster.read_tiles_with_errors(inspected).drop("image")
            _table(batch_df.sparkSession, output_dir).append(
                decoded, batch_id, tiles_per_row_group(tile_sizes)
            )

    return start_foreach_batch(file_table, output_dir, process_batch, trigger_interval)


def read_ingested_scenes(spark: SparkSession, output_dir: str) -> IngestResult:
    """Return the tiles ingested and the files quarantined so far."""
    df = _table(spark, output_dir).read()
    quarantined = df.filter("reason IS NOT NULL").select("path", "reason")
    return IngestResult(df.filter("reason IS NULL").drop("reason"), quarantined)


def _table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/table")
