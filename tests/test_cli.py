"""End-to-end tests that run the jobs through the CLI."""

from collections import Counter

import numpy as np
import pytest

from cropweave import cli
from tests.support import plain, tiff
from tests.support.tables import (
    read_file_contents,
    read_rows,
    collect_rows,
    write_folder,
)


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([command, *flags, *map(str, args)])


def expected_label_counts(scenes, masks):
    counts = Counter()
    fields = [
        field
        for field in plain.parse_mask_features(masks)
        if field["class_code"] in (0, 1)
    ]
    transforms = {"EPSG:4326": lambda x, y: (x, y), "EPSG:3857": plain.to_web_mercator}
    for tile in plain.image_tiles(scenes):
        for field in fields if tile["crs"] in transforms else []:
            edges = plain.get_edges(field["geometry"], transforms[tile["crs"]])
            counts[field["class_code"]] += len(plain.valid_pixels_inside(tile, edges))
    return counts


def test_classify_and_export_class_maps(spark, data_dir, sample_dir, tmp_path, capsys):
    masks = read_file_contents(data_dir, "mask_files")
    scene_files = read_file_contents(data_dir, "scene_files")
    intervals = [
        row["interval_no"] for row in read_rows(data_dir, "composite_intervals")
    ]
    scenes_dir = tmp_path / "scenes"
    output_dir = tmp_path / "out"
    run(
        "classify",
        "--intervals",
        *intervals,
        masks=write_folder(tmp_path / "masks", masks),
        archive=write_folder(tmp_path / "archive", scene_files),
        scenes=scenes_dir,
        output=output_dir,
    )
    assert "|prediction|label_0|label_1|" in capsys.readouterr().out

    available_paths = {
        scene["path"] for scene in plain.get_required_scenes(data_dir)
    } & scene_files.keys()
    counts = expected_label_counts(
        {path: scene_files[path] for path in available_paths}, masks
    )
    evaluation = spark.read.parquet(f"{output_dir}/evaluation").collect()
    assert {row.label: row.label_rows for row in evaluation} == counts
    assert sum(row.n_test for row in evaluation) / counts.total() == pytest.approx(
        0.2, abs=0.03
    )
    assert evaluation[0].accuracy >= 0.75 or data_dir != sample_dir

    run(
        "class-maps",
        scenes=scenes_dir,
        forest=output_dir / "forest_nodes",
        output=tmp_path / "maps",
    )
    predictions = collect_rows(spark.read.parquet(f"{output_dir}/predictions"))
    assert predictions
    for tile in predictions:
        (classes,) = tiff.decode((tmp_path / "maps" / tile["path"]).read_bytes()).bands
        window = classes[256 * tile["tile_row"] :, 256 * tile["tile_col"] :][:256, :256]
        assert tile["prediction"] == [
            None if value == 255 else value for value in window.flat
        ]


def test_any_crs_flag_labels_utm_scenes(spark, awkward_dir, tmp_path):
    # The image origin is at lon/lat (0, 0), and the soy field covers 10 x 11 pixels.
    scene = tiff.encode(
        np.ones((8, 20, 20)), epsg=32631, corner=(166_021.4, 0.0), step=30.0
    )
    masks = {
        "plain.geojson": read_file_contents(awkward_dir, "mask_files")["plain.geojson"]
    }
    run(
        "classify",
        "--any-crs",
        intervals=1,
        masks=write_folder(tmp_path / "masks", masks),
        archive=write_folder(tmp_path / "archive", {"00N/001E_00N/1.tif": scene}),
        scenes=tmp_path / "scenes",
        output=tmp_path / "out",
    )
    soy_df = spark.read.parquet(f"{tmp_path}/out/evaluation").filter("label = 1")
    assert soy_df.first().label_rows == 110


def test_download_and_ingest(spark, awkward_dir, tmp_path, capsys):
    masks_dir = write_folder(
        tmp_path / "masks", read_file_contents(awkward_dir, "mask_files")
    )
    archive_dir = write_folder(
        tmp_path / "archive", read_file_contents(awkward_dir, "scene_files")
    )
    run(
        "download",
        masks=masks_dir,
        archive=archive_dir,
        scenes=tmp_path / "scenes",
        intervals=663,
    )
    assert "404" in capsys.readouterr().out
    run("ingest", "scenes", source=tmp_path / "scenes", output=tmp_path / "tiles")
    assert "not a classic TIFF" in capsys.readouterr().out
    run("watch-scenes", scenes=tmp_path / "scenes", output=tmp_path / "stream")
    assert "not a classic TIFF" in capsys.readouterr().out


def test_train_wine(spark, awkward_dir, tmp_path):
    source = write_folder(
        tmp_path / "csv", read_file_contents(awkward_dir, "wine_files")
    )
    run(
        "train-wine",
        source=source,
        tracking=tmp_path,
        alpha=0.5,
        l1_ratio=0.25,
        experiment="red",
    )
    params_df = spark.read.parquet(f"{tmp_path}/run_log").filter("entry_kind = 'param'")
    assert sorted(
        params_df.select("experiment", "entry_key", "entry_value").collect()
    ) == [
        ("red", "alpha", "0.5"),
        ("red", "l1_ratio", "0.25"),
    ]


def test_count_words(spark, tmp_path):
    source = write_folder(tmp_path / "in", {"a.txt": "to be or not to be"})
    run("count-words", source=f"{source}/a.txt", output=tmp_path / "out")
    assert "('be', 2)\n" in "".join(
        part.read_text() for part in tmp_path.glob("out/part-*")
    )
