"""Tests for the jobs that ingest directories of files into tables."""

import zlib
from unittest.mock import DEFAULT, Mock

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.dataset import dataset
from pyspark.errors import AnalysisException

from cropweave.jobs import ingest
from cropweave.schema import BANDS, GRID_COLUMNS
from cropweave.sources import raster
from cropweave.sources.geojson import read_geojson, write_geojson
from cropweave.sources.lines import read_numbered_lines
from cropweave.sources.tables import read_table
from tests.support import plain, tiff
from tests.support.tables import (
    assert_same_rows,
    read_file_contents,
    read_rows,
    collect_rows,
    write_folder,
)


def test_ingest_scenes_writes_tiles_and_quarantines_invalid_files(
    spark, data_dir, tmp_path
):
    contents = read_file_contents(data_dir, "scene_files")
    input_dir = write_folder(tmp_path / "in", contents)
    tiles, quarantine = ingest.ingest_scenes(spark, input_dir, f"{tmp_path}/out")

    expected = list(plain.image_tiles(contents))
    assert_same_rows(
        tiles.select("path", "tile_col", "tile_row", *GRID_COLUMNS, *BANDS), expected
    )
    for tile in collect_rows(tiles.drop(*BANDS)):
        is_supported_crs = tile["crs"] in ("EPSG:4326", "EPSG:3857")
        assert (tile["west"] is not None, tile["merc_ymax"] is not None) == (
            is_supported_crs,
            is_supported_crs,
        )
    reasons = dict(quarantine.collect())
    valid_paths = {tile["path"] for tile in expected}
    assert (
        reasons.keys()
        == {path for path in contents if path.endswith(".tif")} - valid_paths
    )
    assert all(reasons.values())


def test_ingest_band_files_parses_product_and_band_from_filename(
    spark, data_dir, tmp_path
):
    contents = read_file_contents(data_dir, "band_files")
    input_dir = write_folder(tmp_path / "in", contents)
    tiles, quarantine = ingest.ingest_band_files(spark, input_dir, f"{tmp_path}/out")

    expected = []
    for tile in plain.image_tiles(contents, ["cells"]):
        stem = tile["path"].rpartition("/")[2][:-4]
        expected.append(tile | {"product": stem[:40], "band": stem[41:]})
    assert_same_rows(tiles.drop("nodata"), expected)
    n_images = sum(path.endswith(".tif") for path in contents)
    assert quarantine.count() == n_images - len({tile["path"] for tile in expected})


def test_large_image_is_decoded_in_stripes(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(raster, "STRIPE_VALUES", 1)
    monkeypatch.setattr(raster, "WHOLE_IMAGE_VALUES", 5000)
    contents = read_file_contents(awkward_dir, "scene_files")
    tiles = raster.read_raster(
        spark, write_folder(tmp_path, contents), tile_size=(100, 11)
    )
    expected = list(plain.image_tiles(contents, size=(100, 11)))
    assert_same_rows(tiles.drop("nodata", "image"), expected)


def test_row_group_size_is_limited_for_full_size_tiles(spark, tmp_path):
    blank_image = tiff.encode(np.zeros((8, 256, 256 * 17), int), deflate=True)
    ingest.ingest_scenes(
        spark, write_folder(tmp_path / "in", {"a.tif": blank_image}), f"{tmp_path}/out"
    )
    fragments = dataset(tmp_path / "out" / "part=table").get_fragments()
    assert [
        group.num_rows for fragment in fragments for group in fragment.row_groups
    ] == [16, 1]


def test_blocks_are_decompressed_once_and_corrupt_block_rejects_file(monkeypatch):
    content = tiff.encode(
        np.arange(8 * 21 * 5).reshape(8, 21, 5), deflate=True, planar=True
    )
    decompress_spy = Mock(wraps=zlib.decompress)
    monkeypatch.setattr(zlib, "decompress", decompress_spy)
    stripe = {"path": "a.tif", "first": 0, "stop": 21, "step": 7, "is_whole": True}
    stripes = pa.RecordBatch.from_pylist([stripe | {"source": content}])
    assert (
        raster._read_header(stripes["source"][0], to_last_block=False)["n_bands"] == 8
    )
    assert len(list(raster._read_windows(stripes, [2, 3], 7, 7))) == 3
    assert decompress_spy.call_count == 8 * 3

    decompress_spy.side_effect = [DEFAULT] * 23 + [zlib.error()]
    ((window, _),) = raster._read_windows(stripes, [2, 3], 7, 7)
    assert window["reason"] == "damaged deflate block"


def test_readers_accept_single_file_path(spark, awkward_dir, tmp_path):
    masks = read_file_contents(awkward_dir, "mask_files")
    write_folder(tmp_path, masks | {"deep/a.tif": tiff.encode(np.ones((8, 2, 3), int))})
    tiles = raster.read_raster(spark, f"{tmp_path}/deep/a.tif")
    assert tiles.select("path", "nir").collect() == [("a.tif", [1] * 6)]
    path = next(plain.parse_mask_features(masks))["path"]
    expected = list(plain.parse_mask_features({path.rpartition("/")[2]: masks[path]}))
    assert_same_rows(read_geojson(spark, f"{tmp_path}/{path}").features, expected)


def test_ingest_masks_writes_features(spark, data_dir, tmp_path):
    contents = read_file_contents(data_dir, "mask_files")
    input_dir = write_folder(tmp_path / "in", contents)
    features = ingest.ingest_masks(spark, input_dir, f"{tmp_path}/out").table
    assert_same_rows(features, list(plain.parse_mask_features(contents)))


def test_rejected_masks_and_features_include_reason(spark, awkward_dir, tmp_path):
    contents = read_file_contents(awkward_dir, "mask_files")
    rejected = collect_rows(
        read_geojson(spark, write_folder(tmp_path, contents)).refused
    )
    file_reasons = {
        row["path"]: row["reason"] for row in rejected if row["feature_index"] is None
    }
    assert file_reasons.keys() == {path for path in contents if path.startswith("bad/")}
    assert file_reasons["bad/datum.geojson"] == "not_lon_lat"
    assert file_reasons["bad/cut.geojson"] == "not_one_json_object"
    feature_reasons = {
        row["reason"] for row in rejected if row["feature_index"] is not None
    }
    assert feature_reasons == {"no_geometry", "bad_point", "bad_ring"}


def test_geojson_round_trip_is_lossless(spark, data_dir, tmp_path):
    rows = [
        row
        for row in read_rows(data_dir, "field_labels")
        if plain.is_valid_geometry(row["geometry"])
    ]
    ids = [row["feature_id"] for row in rows]
    features = read_table(spark, data_dir, "field_labels").withColumnRenamed(
        "feature_id", "id"
    )
    write_geojson(
        features.filter(features.id.isin(ids)), ["id", "label"], f"{tmp_path}/out"
    )
    actual = read_geojson(spark, f"{tmp_path}/out").features
    assert_same_rows(
        actual.selectExpr("class_code AS feature_id", "label", "geometry"),
        [
            {name: row[name] for name in ("feature_id", "label", "geometry")}
            for row in rows
        ],
        tolerance=0,
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("cropweave.sources.lines.BYTES_PER_RANGE", 41)
    monkeypatch.setattr("cropweave.sources.lines._BYTES_PER_LOOK", 7)
    hidden_files = dict.fromkeys(["lab/_b.csv", "lab/.d.csv", "_late/c.csv"], "a\nb")
    contents = read_file_contents(awkward_dir, "wine_files") | hidden_files
    expected = []
    for path, text in contents.items():
        lines = text.replace("\r\n", "\n").split("\n")
        lines = lines if lines[-1] else lines[:-1]
        expected += [
            {"path": path, "line_no": n, "text": line}
            for n, line in enumerate(lines, 1)
        ]
    assert_same_rows(
        read_numbered_lines(spark, write_folder(tmp_path, contents)), expected
    )


def test_csv_numbers_allow_quotes_and_outer_padding(spark, tmp_path):
    valid_fields = {
        "7.5": 7.5,
        "  -2 ": -2,
        '"0.25"': 0.25,
        ' "-1.5"  ': -1.5,
        "007": 7,
    }
    invalid_fields = [
        '" 1"',
        '"1',
        '""1""',
        "+1",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "",
        "\t1",
        "1" * 19,
    ]
    lines = [
        f'{field}{",1" * 10}, "6.0" '
        for field in ["header", *valid_fields, *invalid_fields]
    ]
    input_dir = write_folder(tmp_path / "in", {"batch.csv": "\r\n".join(lines)})
    table, quarantine = ingest.ingest_wine_csv(spark, input_dir, f"{tmp_path}/out")
    actual = table.orderBy("line_no").select("fixed_acidity", "quality").collect()
    assert actual == [(value, 6) for value in valid_fields.values()]
    assert quarantine.groupBy("reason").count().collect() == [
        ("not_number", len(invalid_fields))
    ]


def test_invalid_csv_lines_are_quarantined_with_raw_text(spark, tmp_path):
    valid_line = "7.4,0.7,0,1.9,0.076,11,34,0.9978,3.51,0.56,9.4,5"
    lines = [
        "header",
        valid_line,
        "",
        "1,2",
        valid_line.replace("7.4", "NA"),
        valid_line + "5",
    ]
    input_dir = write_folder(tmp_path / "in", {"batch.csv": "\n".join(lines)})
    table, quarantine = ingest.ingest_wine_csv(
        spark, f"{input_dir}/batch.csv", f"{tmp_path}/out"
    )
    assert table.select("path", "line_no", "density", "quality").collect() == [
        ("batch.csv", 2, 0.9978, 5)
    ]
    assert sorted(quarantine.select("line_no", "text", "reason").collect()) == [
        (4, lines[3], "field_count"),
        (5, lines[4], "not_number"),
        (6, lines[5], "bad_quality"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_scenes,
        ingest.ingest_band_files,
        ingest.ingest_masks,
        ingest.ingest_wine_csv,
    ],
)
def test_empty_input_writes_empty_tables_and_rerun_does_not_overwrite(
    spark, tmp_path, job
):
    input_dir = write_folder(tmp_path / "in", {})
    assert [df.count() for df in job(spark, input_dir, f"{tmp_path}/out")] == [0, 0]
    with pytest.raises(AnalysisException, match="already exists"):
        job(spark, input_dir, f"{tmp_path}/out")
