"""Tests for conversion between tiles and pixel rows, and for pixel-level statistics."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import arrow_udf

from cropweave.operators import tiles as tile_operators
from cropweave.plans import crop_maps
from cropweave.schema import BANDS
from cropweave.sources.tables import read_table
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    make_tile,
)


def test_explode_drop_nodata_and_assemble_preserves_valid_pixels(spark, awkward_dir):
    expected = []
    for tile in read_rows(awkward_dir, "raster_tiles"):
        n_cols, n_rows = tile["n_cols"], tile["n_rows"]
        valid_pixels = {
            row * n_cols + column: values
            for row, column, values in plain.valid_pixels(tile)
        }
        band_values = zip(
            *(valid_pixels.get(index, [None] * 8) for index in range(n_cols * n_rows))
        )
        if valid_pixels:
            metadata = {name: tile[name] for name in ("tile_id", "n_cols", "n_rows")}
            bands = dict(zip(BANDS, map(list, band_values)))
            expected.append(metadata | bands | {"n_filled": len(valid_pixels)})

    tiles_df = read_table(spark, awkward_dir, "raster_tiles")
    pixels_df = tile_operators.explode_tiles(
        tiles_df, ["tile_id", "n_cols", "n_rows"]
    ).repartition(5)
    valid_pixels = tile_operators.drop_nodata(pixels_df)
    assembled_df = tile_operators.assemble_tiles(valid_pixels, ["tile_id"], BANDS)
    assert_same_rows(assembled_df, expected)


def test_assemble_tiles_pre_aggregates_pixels_before_grouping(spark, settings, capsys):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    keys = [None, 2**60, 2**60 + 1]
    values = [None, *range(1, 20)]
    pixels_df = spark.createDataFrame(
        [
            (key, 5, 4, *divmod(index, 5), value)
            for key in keys
            for index, value in enumerate(values)
        ],
        "tile_id bigint, n_cols int, n_rows int, row_index int, column_index int, nir int",
    )
    assembled_df = tile_operators.assemble_tiles(
        pixels_df.coalesce(2), ["tile_id"], ["nir"]
    )
    assembled_df.explain()
    assert "MapInArrow" in capsys.readouterr().out.partition("partial_collect_list")[2]
    actual = assembled_df.orderBy("tile_id").collect()
    assert actual == [(key, 5, 4, 20, values) for key in keys]


def test_pixel_udf_does_not_receive_full_tile_per_row(spark):
    large_tile_df = make_df(spark, "raster_tiles", [make_tile(1, size=(256, 256))])
    first_band_udf = arrow_udf(lambda *bands: bands[0], "int")
    values_df = tile_operators.explode_tiles(large_tile_df, []).select(
        first_band_udf(*BANDS).alias("value")
    )
    assert values_df.groupBy("value").count().collect() == [(1, 256 * 256)]


def test_checksums_match_reference(spark, awkward_dir):
    expected = []
    for tile in read_rows(awkward_dir, "raster_tiles"):
        nir = [values[3] for *_, values in plain.valid_pixels(tile)]
        expected.append(
            {"tile_id": tile["tile_id"], "n_valid": len(nir), "nir_sum": sum(nir)}
        )
    checksums_df = tile_operators.with_checksums(
        read_table(spark, awkward_dir, "raster_tiles")
    )
    assert_same_rows(checksums_df.select("tile_id", "n_valid", "nir_sum"), expected)


def clear_spectra_by_interval(data_dir):
    spectra = defaultdict(list)
    for tile in read_rows(data_dir, "raster_tiles"):
        for *_, values in plain.clear_pixels(tile):
            spectra[tile["interval_no"]].append(values)
    return spectra


def test_sampled_soy_share_approximates_exact_share(spark, data_dir):
    spectra = clear_spectra_by_interval(data_dir)
    predict = plain.build_classifier(read_rows(data_dir, "forest_nodes"))
    actual = collect_rows(crop_maps.soy_share_sampled(spark, data_dir))
    assert sorted(row["interval_no"] for row in actual) == sorted(spectra)
    for row in actual:
        predictions = list(map(predict, spectra[row["interval_no"]]))
        assert row["n_clear"] == len(predictions)
        assert row["n_sampled"] == pytest.approx(
            len(predictions) / 20, abs=2 + len(predictions) ** 0.5
        )
        assert row["soy_share"] == pytest.approx(
            np.mean(predictions), abs=2 / row["n_sampled"] ** 0.5
        )
