"""Test the archive queries against reference results from individually decoded files."""

from collections import Counter, defaultdict

import numpy as np

from cropweave.operators.products import PRODUCT_BANDS
from cropweave.plans import archive
from cropweave.schema import GRID_COLUMNS
from tests.support import plain, tiff
from tests.support.tables import (
    assert_same_rows,
    read_file_contents,
    read_rows,
    collect_rows,
)


def test_scene_catalog(spark, data_dir):
    expected = []
    for path, content in read_file_contents(data_dir, "scene_files").items():
        if not path.endswith(".tif"):
            continue
        row = dict.fromkeys([*GRID_COLUMNS, "n_bands", "nodata"]) | {
            "status": "unreadable"
        }
        if image := tiff.decode(content):
            row = plain.image_grid(image) | {
                "n_bands": len(image.bands),
                "nodata": image.nodata,
            }
            row["status"] = "ok" if len(image.bands) == 8 else "wrong_bands"
        expected.append(row | {"path": path, "n_bytes": len(content)})
    assert_same_rows(archive.scene_catalog(spark, data_dir), expected)


def test_scene_band_subset_pixels(spark, data_dir):
    expected = []
    for path, image in plain.decode_images(
        read_file_contents(data_dir, "scene_files"), 8
    ).items():
        grid = plain.image_grid(image)
        for row, column in np.ndindex(image.bands.shape[1:]):
            red, nir = image.bands[2:4, row, column].tolist()
            if image.nodata not in (red, nir):
                x, y = plain.centre(grid, row, column)
                pixel = {
                    "path": path,
                    "row_index": row,
                    "column_index": column,
                    "crs": image.crs,
                }
                expected.append(pixel | {"x": x, "y": y, "red": red, "nir": nir})
    assert_same_rows(archive.scene_band_subset_pixels(spark, data_dir), expected)


def test_band_files_stack(spark, data_dir, tmp_path):
    products = defaultdict(list)
    for path, image in sorted(
        plain.decode_images(read_file_contents(data_dir, "band_files"), 1).items()
    ):
        name = path.rpartition("/")[2]
        if name[40:41] == "_" and name[41:-4] in PRODUCT_BANDS:
            grid = tuple(plain.image_grid(image).values())
            products[name[:40]].append((path, name[41:-4], grid, image))

    expected, mismatched_paths = [], set()
    for product, files in products.items():
        common_grid = Counter(grid for _, _, grid, _ in files).most_common(1)[0][0]
        mismatched_paths |= {path for path, _, grid, _ in files if grid != common_grid}
        images = {
            band: image
            for _, band, grid, image in reversed(files)
            if grid == common_grid
        }
        for row, column in np.ndindex(common_grid[-1], common_grid[-2]):
            values = {
                band: int(image.bands[0, row, column]) for band, image in images.items()
            }
            valid_values = {
                band: v for band, v in values.items() if v != images[band].nodata
            }
            pixel = {"product": product, "row_index": row, "column_index": column}
            expected.append(pixel | dict.fromkeys(PRODUCT_BANDS) | valid_values)

    assert_same_rows(
        archive.band_files_stack(spark, data_dir, f"{tmp_path}/report"), expected
    )
    assert {
        row.path for row in spark.read.parquet(f"{tmp_path}/report").collect()
    } == mismatched_paths


def test_class_map_export_writes_predicted_class_per_pixel(
    spark, awkward_dir, tmp_path
):
    actual = collect_rows(
        archive.class_map_geotiff_export(spark, awkward_dir, f"{tmp_path}/maps")
    )
    predict = plain.build_classifier(read_rows(awkward_dir, "forest_nodes"))
    expected = []
    for path, image in plain.decode_images(
        read_file_contents(awkward_dir, "scene_files"), 8
    ).items():
        spectra = image.bands.reshape(8, -1).T.tolist()
        classes = [
            255 if image.nodata in values else predict(values) for values in spectra
        ]
        class_map = tiff.decode((tmp_path / "maps" / path).read_bytes())
        assert class_map.bands.ravel().tolist() == classes
        assert (plain.image_grid(class_map), class_map.nodata) == (
            plain.image_grid(image),
            255,
        )
        counts = {
            "n_soy": classes.count(1),
            "n_other": classes.count(0),
            "n_nodata": classes.count(255),
            "soy_position_sum": sum(i for i, value in enumerate(classes) if value == 1),
        }
        expected.append({"path": path} | plain.image_grid(image) | counts)
    assert_same_rows(actual, expected)


def test_archive_scenes_by_interval(spark, data_dir):
    scene_files = read_file_contents(data_dir, "scene_files")
    paths_by_interval = defaultdict(list)
    for scene in plain.get_required_scenes(data_dir):
        paths_by_interval[scene["interval_no"]].append(scene["path"])
    expected = []
    for interval_no, paths in paths_by_interval.items():
        available_paths = [path for path in paths if path in scene_files]
        expected.append(
            {
                "interval_no": interval_no,
                "paths": available_paths,
                "first_path": available_paths[0] if available_paths else None,
                "n_bytes": sum(len(scene_files[path]) for path in available_paths),
                "n_absent": len(paths) - len(available_paths),
            }
        )
    assert_same_rows(archive.archive_scenes_by_interval(spark, data_dir), expected)
