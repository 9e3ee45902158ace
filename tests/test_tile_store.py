"""Tests for TileStore, which persists the latest version of each tile."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from cropweave.jobs.tile_store import TileStore
from cropweave.sources.tables import read_table
from tests.support import plain
from tests.support.tables import assert_same_rows, make_df, read_rows, make_tile


def test_upsert_handles_out_of_order_duplicate_and_failed_batches(
    spark, awkward_dir, tmp_path
):
    tiles_df = read_table(spark, awkward_dir, "raster_tiles")
    rows = read_rows(awkward_dir, "raster_tiles")
    store = TileStore(spark, str(tmp_path))
    early_df, middle_df, late_df = map(
        tiles_df.where,
        ["tile_id < 1000", "tile_id BETWEEN 1000 AND 3000", "tile_id > 3000"],
    )
    for batch_df in (late_df, middle_df, late_df):
        store.upsert(batch_df)

    failing_expr = expr("if(tile_id > 900, raise_error('made-up failure'), nir)")
    with pytest.raises(PySparkException, match="made-up failure"):
        store.upsert(early_df.withColumn("nir", failing_expr))
    assert_same_rows(
        store.read(),
        plain.get_latest_tiles([row for row in rows if row["tile_id"] >= 1000]),
    )

    store.upsert(early_df)
    assert_same_rows(
        TileStore(spark, str(tmp_path)).read(), plain.get_latest_tiles(rows)
    )


def test_single_cell_upsert_does_not_read_other_cells(spark, tmp_path, capsys):
    store = TileStore(spark, str(tmp_path))
    store.upsert(
        make_df(
            spark,
            "raster_tiles",
            [make_tile(1, cell_name="far"), make_tile(2), make_tile(3, col=1)],
        )
    )
    (other_cell_file,) = (
        p
        for p in tmp_path.rglob("*.parquet")
        if "far" in pq.read_table(p)[1].to_pylist()
    )
    original_bytes = other_cell_file.read_bytes()
    # Corrupt the file so that any read of the other cell fails.
    other_cell_file.write_bytes(bytes(len(original_bytes)))
    store.upsert(make_df(spark, "raster_tiles", [make_tile(4, hour=1)]))
    other_cell_file.write_bytes(original_bytes)

    assert sorted(row.tile_id for row in store.read().collect()) == [1, 3, 4]
    store.read().explain()
    assert "Exchange" not in capsys.readouterr().out
