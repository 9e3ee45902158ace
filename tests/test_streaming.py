"""Tests for streaming queries with out-of-order input, restarts and batch replay."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cropweave.functions.batches import steps
from cropweave.operators import box_join, fragments, overlay
from cropweave.plans import streams, streams_sql
from cropweave.sources import batch_table
from cropweave.streaming import scenes
from tests.support import plain
from tests.support.stages import stages_run
from tests.support.tables import (
    ALL_SOY_FOREST,
    PIXEL_SIZE,
    SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_box,
    read_file_contents,
    make_df,
    make_polygon,
    read_rows,
    make_tile,
    write_folder,
    write_tables,
)

N_BATCHES = 3

# Maps each streaming query to its source table and the SQL for its expected final result.
STREAMS = {
    streams.stream_word_count: ("documents", streams_sql.WORD_COUNTS),
    streams.stream_archive_faults: ("archive_faults", streams_sql.FAULTS_PER_DAY),
    streams.stream_run_progress: ("run_log", streams_sql.RUN_PROGRESS),
    streams.stream_training_pixels: ("raster_tiles", streams_sql.TRAINING_PIXEL_TOTALS),
    streams.stream_latest_clear_mosaic: (
        "raster_tiles",
        streams_sql.LATEST_CLEAR_MOSAIC,
    ),
    streams.stream_municipality_soy: (
        "raster_tiles",
        streams_sql.MUNICIPALITY_SOY_COUNTS,
    ),
}


def remove_batch_commit(stream_dir, batch_id):
    """Simulate a crash after the batch is written but before Spark commits it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (stream_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("query", STREAMS)
def test_restarted_stream_matches_reference_sql(
    spark, awkward_dir, tmp_path, settings, monkeypatch, query
):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(batch_table, "MAX_UNMERGED_BATCHES", 1)
    source_table, expected_sql = STREAMS[query]
    for name in SCHEMAS.keys() - {source_table}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    input_dir = write_folder(tmp_path / f"{source_table}.parquet", {})
    stream_dir = tmp_path / "stream"

    rows = read_rows(awkward_dir, source_table)
    random.Random(1).shuffle(rows)
    for batch_id in range(N_BATCHES):
        pq.write_table(
            make_arrow_table(source_table, rows[batch_id::N_BATCHES]),
            f"{input_dir}/{batch_id}.parquet",
        )
        result_df = query(spark, str(tmp_path), str(stream_dir))
        if batch_id == 1:
            remove_batch_commit(stream_dir, batch_id)
    assert_matches_sql(result_df, awkward_dir, expected_sql)
    assert not list(
        stream_dir.glob("checkpoint/state/**/*.delta")
    ), "state belongs in RocksDB"


def test_index_shapes_does_not_reread_or_shuffle_cells(spark):
    zones = [
        {"zone_id": i, "geometry": make_polygon(make_box(0, i, 1, i + 1, 0.1))}
        for i in range(40)
    ]
    with stages_run(spark) as stages:
        index = overlay.index_shapes(make_df(spark, "municipalities", zones))
    assert sum(stage.inputRecords() for stage in stages) == 0
    assert sum(stage.shuffleWriteRecords() for stage in stages) == len(zones)
    assert sum(stage.outputRecords() for stage in stages) == index.cells.count()


def test_batch_reads_only_nearby_index_cells(spark, monkeypatch):
    monkeypatch.setattr(box_join, "task_count", lambda spark: 8)
    zones = [
        {"zone_id": i, "geometry": make_polygon(make_box(0, i - 1, 1, i, 0.1))}
        for i in range(40)
    ]
    index = overlay.index_shapes(make_df(spark, "municipalities", zones))
    with stages_run(spark) as stages:
        masks = overlay.pixel_masks(
            make_df(spark, "raster_tiles", [make_tile(1)]), index
        )
    assert [mask.zone_id for mask in masks.rows.collect()] == [0]
    assert sum(stage.inputRecords() for stage in stages) < index.cells.count() / 4


def test_soy_counts_select_tile_versions_without_reading_bands(spark, tmp_path):
    rng = random.Random(3)
    data_dir = write_tables(
        tmp_path,
        raster_tiles=[
            make_tile(i, size=(256, 256), nir=rng.choices(range(1, 65536), k=256 * 256))
            for i in range(4)
        ],
        municipalities=[
            {"zone_id": 1, "geometry": make_polygon(make_box(0, -4, 4, 0, PIXEL_SIZE))}
        ],
        forest_nodes=ALL_SOY_FOREST,
    )
    with stages_run(spark) as stages:
        counts_df = streams.stream_municipality_soy(spark, data_dir)
    assert counts_df.collect() == [(1, 662, 16, 16)]
    band_scan_stages = [stage for stage in stages if stage.inputBytes() > 4 * 256 * 256]
    assert (
        sum(stage.shuffleWriteRecords() > 0 for stage in band_scan_stages) == 1
    ), "only the scoring"


def test_soy_counts_handle_duplicate_and_incomplete_rows(spark, tmp_path):
    polygon = make_polygon(make_box(0, -4, 16, 0, PIXEL_SIZE))
    zones = [(1, polygon), (2, polygon), (2, polygon), (None, polygon), (3, None)]
    data_dir = write_tables(
        tmp_path,
        raster_tiles=[
            *[make_tile(1), make_tile(2, hour=1)] * 2,
            make_tile(3, col=1),
            make_tile(4, col=1, hour=1, crs=None),
            make_tile(5, col=2, cell_name=None, interval_no=None, loaded_at=None),
            make_tile(6, col=3, nir=None),
        ],
        municipalities=[
            {"zone_id": zone_id, "geometry": geometry} for zone_id, geometry in zones
        ],
        forest_nodes=ALL_SOY_FOREST,
    )
    expected = [
        (1, 662, 32, 32),
        (2, 662, 64, 64),
        (1, None, 16, 16),
        (2, None, 32, 32),
    ]
    assert Counter(
        streams.stream_municipality_soy(spark, data_dir).collect()
    ) == Counter(expected)


def test_mosaic_limits_arrow_batch_size_in_new_session(spark, tmp_path, monkeypatch):
    def steps_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 8 * 2**20:
                raise ValueError(f"A worker was handed {batch.nbytes} bytes at once.")
            yield from steps([batch])

    monkeypatch.setattr(fragments, "steps", steps_with_size_check)
    data_dir = write_tables(
        tmp_path, raster_tiles=[make_tile(i, size=(64, 64)) for i in range(120)]
    )
    mosaic_df = streams.stream_latest_clear_mosaic(spark.newSession(), data_dir)
    assert mosaic_df.groupBy("tile_id").count().collect() == [(119, 64 * 64)]


def test_stream_supports_single_file_source_table(spark, data_dir):
    expected = []
    for tile in plain.image_tiles(read_file_contents(data_dir, "scene_files")):
        nir = [values[3] for *_, values in plain.valid_pixels(tile)]
        window = {
            name: tile[name]
            for name in ("path", "tile_col", "tile_row", "n_cols", "n_rows")
        }
        expected.append(window | {"n_valid": len(nir), "nir_sum": sum(nir)})
    assert_same_rows(streams.stream_scene_ingest(spark, data_dir), expected)


def test_scenes_in_watched_folder_are_ingested_exactly_once(
    spark, awkward_dir, tmp_path
):
    contents = read_file_contents(awkward_dir, "scene_files")
    stream_dir = tmp_path / "stream"
    for batch_id in range(N_BATCHES):
        input_dir = write_folder(
            tmp_path / "inbox", dict(list(contents.items())[batch_id::N_BATCHES])
        )
        scenes.start_scene_ingest(
            scenes.watch_folder(spark, input_dir), str(stream_dir)
        ).awaitTermination()
        if batch_id == 1:
            remove_batch_commit(stream_dir, batch_id)

    tiles_df, quarantine_df = scenes.read_ingested_scenes(spark, str(stream_dir))
    assert_same_rows(tiles_df.drop("nodata"), list(plain.image_tiles(contents)))
    image_paths = {
        path for path, content in contents.items() if path.endswith(".tif") and content
    }
    rejected_paths = image_paths - plain.decode_images(contents, 8).keys()
    assert Counter(row.path for row in quarantine_df.collect()) == Counter(
        rejected_paths
    )
