"""Streaming queries that process all available data in a table and then stop.

Each query stores its checkpoint and output table in ``folder``. When rerun with the same folder, it
resumes from the checkpoint and processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from cropweave.operators.tiles import with_checksums
from cropweave.plans.inputs import read_forest
from cropweave.session import new_work_path
from cropweave.sources.tables import read_table, stream_table
from cropweave.streaming import monitors, scenes, tiles


def stream_word_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return running word counts over all documents processed so far."""
    folder = folder or new_work_path(spark, "word-counts")
    monitors.start_word_count(
        stream_table(spark, data_dir, "documents"), folder
    ).awaitTermination()
    return monitors.read_word_counts(spark, folder)


def stream_archive_faults(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count failed archive requests by day and kind, deduplicating resent reports."""
    folder = folder or new_work_path(spark, "fault-counts")
    fault_stream = stream_table(spark, data_dir, "archive_faults")
    monitors.start_fault_monitor(fault_stream, folder).awaitTermination()
    return monitors.read_fault_counts(spark, folder)


def stream_run_progress(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the log entries that are still missing for each training run."""
    folder = folder or new_work_path(spark, "run-progress")
    monitors.start_run_monitor(
        stream_table(spark, data_dir, "run_log"), folder
    ).awaitTermination()
    return monitors.read_run_progress(spark, folder)


def stream_scene_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest new scenes into a tile table and return its tiles with their checksums."""
    folder = folder or new_work_path(spark, "scene-tiles")
    scene_stream = stream_table(spark, data_dir, "scene_files")
    scenes.start_scene_ingest(scene_stream, folder).awaitTermination()
    tiles_df = with_checksums(scenes.read_ingested_scenes(spark, folder).table)
    return tiles_df.select(
        "path", "tile_col", "tile_row", "n_cols", "n_rows", "n_valid", "nir_sum"
    )


def stream_training_pixels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the labelled pixels of new tiles to a table and return a summary of that table."""
    folder = folder or new_work_path(spark, "training-pixels")
    tile_stream = stream_table(spark, data_dir, "raster_tiles")
    features = read_table(spark, data_dir, "field_labels")
    tiles.start_training_pixels(tile_stream, features, folder).awaitTermination()
    return tiles.summarise_training_pixels(tiles.read_training_pixels(spark, folder))


def stream_latest_clear_mosaic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest clear observation of each pixel across the tiles processed so far."""
    folder = folder or new_work_path(spark, "clear-mosaic")
    tile_stream = stream_table(spark, data_dir, "raster_tiles")
    tiles.start_clear_mosaic(tile_stream, folder).awaitTermination()
    return tiles.read_clear_mosaic(spark, folder)


def stream_municipality_soy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count clear and soy pixels per municipality and interval, using the latest tile versions."""
    folder = folder or new_work_path(spark, "soy-counts")
    tile_stream = stream_table(spark, data_dir, "raster_tiles")
    zones = read_table(spark, data_dir, "municipalities")
    forest = read_forest(spark, data_dir)
    tiles.start_zone_soy_counts(tile_stream, zones, forest, folder).awaitTermination()
    return tiles.read_zone_soy_counts(spark, folder)
