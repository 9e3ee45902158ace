"""Tests for edge cases on 4x4-pixel tiles, with hand-computed expected results."""

import pytest

from cropweave.plans import crop_maps, labels
from tests.support.tables import (
    PIXEL_SIZE,
    make_box,
    make_feature,
    make_polygon,
    make_tile,
    write_tables,
)

# Single tree: a pixel scores 0 if nir <= 10, exactly 0.5 if 10 < nir <= 20, and 1 otherwise.
FOREST = [
    dict(zip(("tree_no", "node_no", "band_no", "threshold", "soy_share"), (0, *node)))
    for node in [
        (1, 3, 10, 0.5),
        (2, -1, 0, 0),
        (3, 3, 20, 0.75),
        (6, -1, 0, 0.5),
        (7, -1, 0, 1),
    ]
]


def test_intersection_includes_touching_boundaries_and_excludes_holes(spark, tmp_path):
    fields = [
        make_feature(1, make_polygon(make_box(4, -4, 6, 0, PIXEL_SIZE))),
        make_feature(2, make_polygon(make_box(4, 0, 6, 2, PIXEL_SIZE))),
        make_feature(
            3,
            make_polygon(
                make_box(-9, -9, 9, 9, PIXEL_SIZE), make_box(-1, -5, 5, 1, PIXEL_SIZE)
            ),
        ),
        # Pixel centres on the west and south edges are included; those on the other two are not.
        make_feature(4, make_polygon(make_box(0.5, -1.5, 1.5, -0.5, PIXEL_SIZE))),
    ]
    data_dir = write_tables(tmp_path, raster_tiles=[make_tile(7)], field_labels=fields)
    intersections = labels.tile_label_intersections(spark, data_dir).collect()
    assert sorted(row.feature_id for row in intersections) == [1, 2, 4]
    labelled_pixels = labels.pixel_train_test_split(spark, data_dir).collect()
    assert [row[:4] for row in labelled_pixels] == [(7, 4, 1, 0)]


def test_score_at_threshold_and_tied_field_vote_are_not_soy(spark, tmp_path):
    tiles = [make_tile(1, nir=[10, 11, 20, 21] * 4), make_tile(2, col=1, nir=[20] * 16)]
    cross_tile_field = make_feature(
        5, make_polygon(make_box(3, -4, 5, 0, PIXEL_SIZE)), class_code=1
    )
    data_dir = write_tables(
        tmp_path,
        raster_tiles=tiles,
        field_labels=[cross_tile_field],
        forest_nodes=FOREST,
    )
    scored_tile = crop_maps.stored_forest_score_tiles(spark, data_dir).first()
    assert (scored_tile.score[:4], scored_tile.prediction[:4]) == (
        [0, 0.5, 0.5, 1],
        [0, 0, 0, 1],
    )
    assert crop_maps.field_majority_class(spark, data_dir).collect() == [
        (5, 1, 8, 4, 0, True)
    ]


def test_sampling_selects_five_percent_of_clear_pixels(spark, tmp_path):
    bands = {"nir": [5, 30, 30, 30] * 4, "quality": [1] * 12 + [3] * 4}
    tiles = [
        *(make_tile(i, **bands) for i in range(3000)),
        make_tile(-1, interval_no=1, quality=[3] * 16),
    ]
    data_dir = write_tables(tmp_path, raster_tiles=tiles, forest_nodes=FOREST)
    (row,), rerun_rows = (
        crop_maps.soy_share_sampled(spark, data_dir).collect() for _ in range(2)
    )
    assert [row] == rerun_rows and row[:2] == (662, 36_000)
    assert row[2:] == pytest.approx((1800, 0.75), rel=0.06)
