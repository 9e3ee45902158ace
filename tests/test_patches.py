"""Tests for connected components, soy patches and outlines against a flood-fill reference."""

import json
import random

import numpy as np

from cropweave.operators import components
from cropweave.operators.outlines import trace_patch_outlines
from cropweave.operators.patches import FIRST_PIXEL
from cropweave.plans import crop_maps
from cropweave.schema import SCENE_KEY
from tests.support import plain
from tests.support.tables import (
    PIXEL_SIZE,
    assert_same_rows,
    make_df,
    read_rows,
    collect_rows,
    make_tile,
)


def build_soy_pixel_graph(tiles, predict):
    """Return soy pixel nodes (cell, interval, tile row, tile column, row, column) and edges."""
    neighbours = {}
    for tile in tiles:
        scene_key = [tile[name] for name in SCENE_KEY]
        tile_row = tile["tile_row"]
        tile_col = tile["tile_col"]
        for row, column, values in plain.clear_pixels(tile):
            if predict(values):
                tile_row_offset, next_row = divmod(row + 1, tile["n_rows"])
                tile_col_offset, next_column = divmod(column + 1, tile["n_cols"])
                neighbours[*scene_key, tile_row, tile_col, row, column] = [
                    (
                        *scene_key,
                        tile_row + tile_row_offset,
                        tile_col,
                        next_row,
                        column,
                    ),
                    (
                        *scene_key,
                        tile_row,
                        tile_col + tile_col_offset,
                        row,
                        next_column,
                    ),
                ]
    edges = [
        (a, b)
        for a, candidates in neighbours.items()
        for b in candidates
        if b in neighbours
    ]
    return neighbours, edges


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 1)
    nodes = random.Random(3).sample(range(-5000, 5000), 900)
    chain = list(zip(nodes[:500], nodes[1:500]))
    star = [(nodes[500], n) for n in nodes[500:800]]
    edges = chain + star + list(zip(nodes[800::2], nodes[801::2]))
    actual = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    )
    expected = plain.find_connected_components(nodes, edges)
    assert dict(actual.collect()) == {
        node: min(component) for component in expected for node in component
    }


def test_soy_patches_match_flood_fill(spark, data_dir):
    tiles = plain.get_latest_tiles(read_rows(data_dir, "raster_tiles"))
    predict = plain.build_classifier(read_rows(data_dir, "forest_nodes"))
    expected = [
        dict(zip([*SCENE_KEY, *FIRST_PIXEL], min(patch)))
        | {"n_pixels": len(patch), "n_tiles": len({pixel[2:4] for pixel in patch})}
        for patch in plain.find_connected_components(
            *build_soy_pixel_graph(tiles, predict)
        )
    ]
    assert_same_rows(crop_maps.soy_patches(spark, data_dir), expected)


def make_class_map_tiles(spark, classes, tile_size=6):
    """Split a 2D class map into a DataFrame of square prediction tiles."""
    blocks = classes.reshape(
        len(classes) // tile_size, tile_size, -1, tile_size
    ).swapaxes(1, 2)
    tiles = [
        make_tile(
            10 * row + col,
            col,
            row,
            size=(tile_size, tile_size),
            blue=blocks[row, col].ravel().tolist(),
        )
        for row, col in np.ndindex(blocks.shape[:2])
    ]
    return make_df(spark, "raster_tiles", tiles).withColumnRenamed("blue", "prediction")


def shoelace_sum(ring):
    return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:]))


def test_outlines_contain_exactly_their_patch_pixels(spark):
    classes = (np.random.default_rng(5).random((30, 30)) < 0.62).astype(int)
    patches, n_holes = [], 0
    for outline in collect_rows(
        trace_patch_outlines(make_class_map_tiles(spark, classes))
    ):
        assert plain.is_valid_geometry(outline["geometry"])
        polygon_edges = plain.get_edges(outline["geometry"])
        centres = (
            (PIXEL_SIZE * (x + 0.5), -PIXEL_SIZE * (y + 0.5))
            for y, x in np.ndindex(classes.shape)
        )
        inside_mask = np.reshape(
            [plain.is_inside(polygon_edges, *centre) for centre in centres],
            classes.shape,
        )
        assert inside_mask.sum() == outline["n_pixels"]
        patches.append(zip(*np.nonzero(inside_mask)))
        ((exterior, *holes),) = outline["geometry"]["polygons"]
        assert shoelace_sum(exterior) > 0 and all(
            shoelace_sum(hole) < 0 for hole in holes
        )
        n_holes += len(holes)
    soy_pixels = set(zip(*np.nonzero(classes)))
    graph_edges = [
        ((y, x), neighbour)
        for y, x in soy_pixels
        for neighbour in {(y + 1, x), (y, x + 1)} & soy_pixels
    ]
    expected = plain.find_connected_components(soy_pixels, graph_edges)
    assert sorted(map(sorted, patches)) == sorted(map(sorted, expected))
    assert n_holes


def test_diagonal_boundary_is_simplified_to_single_segment(spark):
    (outline,) = collect_rows(
        trace_patch_outlines(make_class_map_tiles(spark, np.tri(24, dtype=int)))
    )
    ((ring,),) = outline["geometry"]["polygons"]
    assert len(ring) <= 6


def test_large_patch_is_dissolved_across_tile_boundaries(spark):
    (outline,) = collect_rows(
        trace_patch_outlines(
            make_class_map_tiles(spark, np.ones((1024, 1280), int), 256)
        )
    )
    ((ring,),) = outline["geometry"]["polygons"]
    assert (outline["n_pixels"], len(ring)) == (1280 * 1024, 5)


def test_patch_with_disjoint_tiles_or_missing_crs_is_single_feature(spark):
    classes = np.ones((6, 18), int)
    classes[2, 2] = classes[2, 8] = classes[4, 10] = 0
    tiles = make_class_map_tiles(spark, classes).selectExpr(
        "* EXCEPT (xmin, xmax, crs)",
        "xmin + tile_col AS xmin",
        "xmax + tile_col AS xmax",
        "if(tile_col < 2, crs, NULL) AS crs",
    )
    (outline,) = collect_rows(trace_patch_outlines(tiles))
    assert (outline["n_pixels"], outline["problem"]) == (
        105,
        "No coordinate system is given",
    )
    polygons = outline["geometry"]["polygons"]
    assert [[int(ring[0]["x"]) for ring in rings] for rings in polygons] == [
        [0, 0],
        [1, 1, 1],
    ]


def test_soy_outlines_are_written_as_masks(spark, sample_dir, tmp_path):
    outlines = collect_rows(
        crop_maps.soy_patch_outlines(spark, sample_dir, f"{tmp_path}/out")
    )
    summary = crop_maps.soy_patches(spark, sample_dir).drop("n_tiles")
    assert_same_rows(
        [{name: row[name] for name in summary.columns} for row in outlines], summary
    )
    assert all(row["geometry"] or row["problem"] for row in outlines)
    outlines = [row for row in outlines if row["geometry"]]
    output_files = {
        path.name: path.read_text() for path in (tmp_path / "out").iterdir()
    }
    features = list(plain.parse_mask_features(output_files))
    assert {feature["class_code"] for feature in features} == {1}
    actual, expected = (
        [json.dumps(row["geometry"]) for row in rows] for rows in (features, outlines)
    )
    assert sorted(actual) == sorted(expected)
