"""Tests for map projections against published references, and for labelling projected tiles."""

import math
import re

import pytest
from cropweave.plans import labels
from cropweave.plans.inputs import read_labelled_pixels
from cropweave.sources.tables import read_table
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    make_box,
    make_feature,
    make_polygon,
    read_rows,
    make_tile,
    write_tables,
)

_CLARKE_PROJ_PREFIX = "+ellps=clrk66 +proj="


def to_utm(crs, lon, lat):
    """Project to UTM with Snyder's power series, independently of the formulas under test."""
    e2, phi = 0.00669437999014, math.radians(lat)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    a = math.radians(lon - 6 * int(crs[-2:]) + 183) * math.cos(phi)
    normal = 1 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    meridian_arc = (
        (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
        - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
        + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
        - 35 * e2**3 / 3072 * math.sin(6 * phi)
    )
    east = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * e2) * a**5 / 120
    )
    north = (
        a**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
        + (61 - 58 * t + t * t) * a**6 / 720
    )
    scale = 0.9996 * 6378137
    false_northing = 1e7 * crs.startswith("EPSG:327")
    y = false_northing + scale * (meridian_arc + normal * math.tan(phi) * north)
    return 5e5 + scale * normal * east, y


def test_utm_tiles_are_labelled_in_native_zone(spark, awkward_dir):
    fields = read_rows(awkward_dir, "field_labels")
    fields = [
        f
        for f in fields
        if f["class_code"] in (0, 1) and plain.is_valid_geometry(f["geometry"])
    ]
    expected = []
    for tile in read_rows(awkward_dir, "raster_tiles"):
        if not re.fullmatch("EPSG:32[67]3[01]", crs := tile["crs"] or ""):
            continue
        for field in fields:
            longitudes = [edge[0] for edge in plain.get_edges(field["geometry"])]
            if all(abs(lon - 6 * int(crs[-2:]) + 183) <= 6 for lon in longitudes):
                edges = plain.get_edges(
                    field["geometry"], lambda *coords: to_utm(crs, *coords)
                )
                expected += [
                    (
                        tile["tile_id"],
                        field["feature_id"],
                        row,
                        column,
                        field["class_code"],
                    )
                    for row, column, _ in plain.valid_pixels_inside(tile, edges)
                ]
    assert expected
    assert sorted(labels.utm_label_pixels(spark, awkward_dir).collect()) == sorted(
        expected
    )


def test_any_crs_label_join_matches_crs_specific_queries(spark, sample_dir):
    actual = (
        labels.any_crs_label_join(spark, sample_dir)
        .drop("crs")
        .filter("label IN (0, 1)")
    )
    for table, join_key in (
        ("raster_tiles", "tile_id"),
        ("field_labels", "feature_id"),
    ):
        actual = actual.join(
            read_table(spark, sample_dir, table), join_key, "semi"
        ).select(*actual.columns)
    supported_crs_pixels = read_labelled_pixels(spark, sample_dir).select(
        *actual.columns
    )
    assert_same_rows(
        actual, supported_crs_pixels.union(labels.utm_label_pixels(spark, sample_dir))
    )


def make_tiny_tile(tile_id, crs, origin):
    """Build a tile a few millimetres wide at the given origin, in CRS coordinates."""
    return make_tile(tile_id, crs=crs, origin=tuple(map(float, origin)), step=1e-3)


def test_label_join_supports_distinct_crs_per_site(
    spark, tmp_path, nothing_fits_broadcast
):
    sites = [(i % 90 * 4 - 179.9, i // 90 * 4 - 50) for i in range(2100)]
    tiles = [
        make_tile(
            i, crs=f"+proj=tmerc +lon_0={lon + 360 * (i % 2)} +lat_0={lat}", step=30.0
        )
        for i, (lon, lat) in enumerate(sites)
    ]
    fields = [
        make_feature(i, make_polygon(make_box(x, y - 0.01, x + 0.01, y)))
        for i, (x, y) in enumerate(sites)
    ]
    data_dir = write_tables(tmp_path, regional_tiles=tiles, regional_labels=fields)
    counts = (
        labels.any_crs_label_join(spark, data_dir)
        .groupBy("tile_id", "feature_id")
        .count()
    )
    assert sorted(counts.collect()) == [(i, i, 16) for i in range(len(sites))]
