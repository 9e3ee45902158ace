"""End-to-end tests for ingesting scene and mask files and computing soy area in hectares."""

import json
import math
import os
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from cropweave import cli
from cropweave.jobs.soy_area import measure_soy_area, store_masks, store_scenes
from cropweave.plans.inputs import read_forest
from cropweave.sources.batch_table import BatchTable
from tests.support import plain, tiff
from tests.support.tables import SCHEMAS, read_file_contents, read_rows, write_folder
from tests.test_projections import to_utm


def pixel_area_hectares(tile, row):
    width = (tile["xmax"] - tile["xmin"]) / tile["n_cols"]
    height = (tile["ymax"] - tile["ymin"]) / tile["n_rows"]
    y_bounds = np.array(
        [tile["ymax"] - row * height, tile["ymax"] - (row + 1) * height]
    )
    if tile["crs"] == "EPSG:4326":
        delta_lon, (sin_north, sin_south) = math.radians(width), np.sin(
            np.radians(y_bounds)
        )
    elif tile["crs"] == "EPSG:3857":
        delta_lon, (sin_north, sin_south) = width / plain.EARTH_RADIUS, np.tanh(
            y_bounds / plain.EARTH_RADIUS
        )
    else:
        return width * height / 1e4
    return plain.EARTH_RADIUS**2 * delta_lon * (sin_north - sin_south) / 1e4


def test_areas_match_sum_of_pixel_areas_per_polygon(spark, sample_dir, tmp_path):
    scenes, masks = (
        read_file_contents(sample_dir, name) for name in ("scene_files", "mask_files")
    )
    predict = plain.build_classifier(read_rows(sample_dir, "forest_nodes"))
    expected = defaultdict(int)
    projections = {"EPSG:4326": lambda x, y: (x, y), "EPSG:3857": plain.to_web_mercator}
    fields = list(plain.parse_mask_features(masks))
    for tile in plain.image_tiles(scenes):
        project = projections.get(tile["crs"], partial(to_utm, tile["crs"]))
        interval = tile["path"][-7:-4]
        for field in fields:
            edges = plain.get_edges(field["geometry"], project)
            if (
                min(e[0] for e in edges) > tile["xmax"]
                or max(e[0] for e in edges) < tile["xmin"]
            ):
                continue
            for row, _, values in plain.valid_pixels_inside(tile, edges):
                if values[-1] in (1, 2):
                    pixel_metrics = np.outer(
                        [1, predict(values)], [1, pixel_area_hectares(tile, row)]
                    ).ravel()
                    expected[
                        field["path"], field["feature_index"], int(interval)
                    ] += pixel_metrics

    options = {
        "scenes": write_folder(tmp_path / "scenes", scenes),
        "masks": write_folder(tmp_path / "masks", masks),
        "forest": f"{sample_dir}/forest_nodes.parquet",
        "store": tmp_path / "store",
        "output": tmp_path / "areas",
    }
    cli.main(["soy-area", *(f"--{name}={value}" for name, value in options.items())])
    actual = {
        row[:3]: row[3:] for row in spark.read.parquet(f"{tmp_path}/areas").collect()
    }
    assert expected and actual == {
        key: pytest.approx(tuple(sums)) for key, sums in expected.items()
    }


def test_reingesting_file_is_idempotent_and_newer_version_replaces_it(
    spark, sample_dir, tmp_path
):
    geometry = {
        "type": "Polygon",
        "coordinates": [[[0, 0], [0, -1], [1, -1], [1, 0], [0, 0]]],
    }
    mask = {
        "type": "FeatureCollection",
        "features": [{"geometry": None}, {"geometry": geometry}],
    }
    write_folder(
        tmp_path, {"m.json": json.dumps(mask), "in/stray.tif": b"", "in/a/b/c.tif": b""}
    )
    scene_path = tmp_path / "in/00N/001E_00N/666.tif"
    store_dir = f"{tmp_path}/store"
    write_folder(tmp_path, {scene_path: tiff.encode(np.ones((8, 2, 300), int))})
    os.utime(scene_path, (1e9, 1e9))

    tiles = store_scenes(spark, f"{tmp_path}/in", store_dir)
    features = store_masks(spark, f"{tmp_path}/m.json", store_dir)
    assert tiles.columns == list(SCHEMAS["raster_tiles"]) and tiles.count() == 2
    assert features.columns[:5] == list(SCHEMAS["field_labels"])
    assert sorted(store_scenes(spark, str(scene_path), store_dir).collect()) == sorted(
        tiles.collect()
    )

    scene_path.write_bytes(tiff.encode(np.ones((8, 3, 300), int)))
    forest = read_forest(spark, sample_dir)
    areas = measure_soy_area(
        spark, str(scene_path), f"{tmp_path}/m.json", forest, store_dir
    )
    assert [row[:4] for row in areas.collect()] == [("m.json", 1, 666, 900)]
    quarantine_tables = [
        BatchTable(spark, f"{store_dir}/{kind}_quarantine").read()
        for kind in ("scene", "mask")
    ]
    assert [table.count() for table in quarantine_tables] == [2, 1]
