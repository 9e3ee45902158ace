"""Edge-case test tables. All data, including the corrupt files, is synthetic.

Most polygon vertices lie on a half-pixel lattice, so edges pass exactly through pixel centres,
along tile boundaries and through other polygons' vertices.
"""

import json
import math
import random
from datetime import timedelta

import numpy as np

from cropweave.schema import MEASURED_BANDS, WINE_FEATURES
from tests.support import tiff
from tests.support.tables import (
    PIXEL_SIZE,
    START_TIME,
    make_box,
    make_file_rows,
    make_polygon,
    make_ring,
    make_tile,
    write_tables,
)

CRS84 = "urn:ogc:def:crs:OGC:1.3:CRS84"
PROJ_LON_LAT = "+proj=longlat +datum=WGS84 +no_defs"
INTERVALS = (662, 663, 665, 666)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    fields = [
        {
            "feature_id": 1000 - 7 * i,
            "class_code": rng.choice([0, 0, 0, 1, 1, 1, 5, None]),
            "label": rng.choice(["soy", "", None]),
            "geometry": geometry,
        }
        for i, geometry in enumerate(
            _make_geometries(rng, 45) + _make_scattered_geometries(rng, 150)
        )
    ]
    zones = [
        {
            "zone_id": i - 3,
            "zone_name": rng.choice(["Alto", "Baixo", None]),
            "geometry": geometry,
        }
        for i, geometry in enumerate(
            [
                *_make_geometries(rng, 10),
                *_make_scattered_geometries(rng, 40),
                *_make_large_geometries(rng),
            ]
        )
    ]
    start_dates = [
        (START_TIME + timedelta(days=16 * i)).date() for i in range(len(INTERVALS))
    ]
    return write_tables(
        output_dir,
        raster_tiles=_make_tiles(rng),
        field_labels=fields,
        municipalities=zones,
        composite_intervals=[
            {
                "interval_no": interval_no,
                "first_day": day,
                "final_day": day + timedelta(days=15),
            }
            for interval_no, day in zip(INTERVALS, start_dates)
        ],
        forest_nodes=_make_forest(rng),
        scene_files=make_file_rows(_make_scenes(seed)),
        band_files=make_file_rows(_make_products(seed)),
        mask_files=make_file_rows(_make_masks()),
        archive_faults=_make_faults(),
        wine_samples=_make_wine_samples(rng),
        wine_files=make_file_rows(_make_wine_files(rng)),
        run_log=_make_run_log(rng),
        documents=_make_documents(),
    )


def _make_tiles(rng):
    centred_grid = {"size": (6, 5), "origin": (-12 * PIXEL_SIZE, 10 * PIXEL_SIZE)}
    windows = [
        centred_grid
        | {
            "col": col,
            "row": row,
            "crs": rng.choice(["EPSG:4326", CRS84, PROJ_LON_LAT]),
        }
        for col in range(4)
        for row in range(4)
    ]
    projected_grid = {"size": (8, 8), "step": 32.0}
    for col in range(2):
        for name, crs, origin in (
            ("000E_00N", "EPSG:3857", (-250.0, 130.0)),
            ("001E_01N", "EPSG:32631", (165_800.0, 260.0)),
            ("000E_01S", "EPSG:32730", (833_700.0, 10_000_000.0)),
        ):
            windows.append(
                {"cell_name": name, "col": col, "crs": crs, "origin": origin}
                | projected_grid
            )
    windows += [
        {"col": 10, "crs": None},
        {"col": 11, "crs": "epsg:4326 "},
        {"col": 12, "crs": "EPSG:32661"},
        {"col": 13, "crs": "unknown", "size": (1, 1)},
        {"cell_name": "fine", "size": (9, 7), "step": PIXEL_SIZE / 4},
        {
            "cell_name": "tall",
            "size": (37, 41),
            "origin": (-20 * PIXEL_SIZE, 20 * PIXEL_SIZE),
        },
        {"cell_name": "coarse", "size": (24, 24), "step": 0.25, "origin": (17.0, 23.0)},
        {"cell_name": "world", "size": (18, 9), "step": 20.0, "origin": (-180.0, 90.0)},
        {"cell_name": "pole", "size": (3, 8), "step": 0.125, "origin": (179.75, 85.5)},
        *(
            {
                "cell_name": "rim",
                "col": i,
                "row": i,
                "step": 1 / 64,
                "origin": (18.25, 21.75),
            }
            for i in range(10)
        ),
    ]
    tiles = []
    for window in windows:
        for interval in rng.sample([*INTERVALS, 700], 4):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                overrides = rng.choice([{}] * 14 + [{"crs": None}, {"size": (5, 7)}])
                tile = make_tile(
                    0, hour=rng.randrange(2), interval_no=interval, **window | overrides
                )
                tiles.append(tile | _readings(rng, tile["n_cols"] * tile["n_rows"]))
    tile_ids = rng.sample(range(-500, 5000), len(tiles))
    return [tile | {"tile_id": tile_id} for tile, tile_id in zip(tiles, tile_ids)]


def _readings(rng, n_pixels):
    def make_band(sampler):
        values = [
            sampler() if rng.random() > 0.02 else rng.choice([None, 0, 65535])
            for _ in pixels
        ]
        return rng.choice(
            [values] * 80 + [None, [], values[: n_pixels // 2], values + [9, 9]]
        )

    pixels = range(n_pixels)
    bands = {name: make_band(lambda: rng.randrange(4000)) for name in MEASURED_BANDS}
    bands["quality"] = make_band(lambda: rng.choice([1] * 12 + [2, 2, 3, 4, 7]))
    if rng.random() < 0.05:
        bands["red"] = bands["nir"] = [0] * n_pixels
    return bands | {"nodata": rng.choice([0, 0, 0, 0, None, None, 65535, 65535, 2])}


def _make_lattice_ring(rng, max_offset, size, n_points, east=0):
    x = east + rng.randint(-max_offset, max_offset)
    y = rng.randint(-max_offset, max_offset)
    if n_points is None:
        return make_box(
            x, y, x + rng.randint(0, size), y + rng.randint(1, size), PIXEL_SIZE / 2
        )
    points = [
        (x + rng.randint(-size, size), y + rng.randint(-size, size))
        for _ in range(n_points)
    ]
    return make_ring(points, PIXEL_SIZE / 2)


def _make_wavy_ring(rng, x, y, radius, n_points):
    def make_vertex(i):
        angle = math.tau * i / n_points
        distance = radius * (1 + 0.2 * math.sin(9 * angle) + 0.02 * rng.random())
        return x + distance * math.cos(angle), y + distance * math.sin(angle)

    return make_ring([make_vertex(i) for i in range(n_points)])


def _make_geometries(rng, count):
    def make_random_ring():
        return _make_lattice_ring(rng, 24, 12, rng.choice([None, None, 3, 4, 7]))

    polygons = [
        make_polygon(*(make_random_ring() for _ in range(rng.choice([1, 1, 2]))))
        for _ in range(count)
    ]
    square = make_box(0, -5, 6, 0, PIXEL_SIZE)
    return [
        *polygons,
        *polygons[:3],
        *[make_polygon(square)] * 5,
        make_polygon([{"x": point["x"] or -0.0, "y": point["y"]} for point in square]),
        make_polygon(
            make_box(-11, -9, 11, 9, PIXEL_SIZE), make_box(-7, -6, 7, 6, PIXEL_SIZE)
        ),
        {
            "type": "MultiPolygon",
            "polygons": [
                [make_random_ring()],
                [make_random_ring(), make_random_ring()],
            ],
        },
        make_polygon(make_ring([(1, 1), (1, 1), (1, 1)], PIXEL_SIZE)),
        make_polygon(make_ring([(-3, 0.5), (9, 0.5), (2, 0.5)], PIXEL_SIZE)),
        make_polygon(
            _make_wavy_ring(rng, 20, 20, 2, 700), _make_wavy_ring(rng, 20, 20, 0.9, 90)
        ),
        make_polygon(_make_wavy_ring(rng, 20, 20, 0.5, 200)),
        make_polygon(_make_wavy_ring(rng, 23.4, 20, 1.5, 300)),
        make_polygon(make_box(40, 40, 47, 47), make_box(41.5, 41.5, 46, 46)),
        make_polygon(make_box(179.875, 84, 180, 85.06)),
        None,
        {"type": None, "polygons": [[square]]},
        {"type": "Point", "polygons": [[square]]},
        *(
            {"type": "Polygon", "polygons": p}
            for p in (None, [], [None], [[]], [[square], []])
        ),
        make_polygon(square, None),
        make_polygon(square, []),
        make_polygon(square[:-1]),
        make_polygon([square[0], square[1], square[0]]),
        make_polygon(None, [square[0], None, *square[1:]]),
        *(
            make_polygon([square[0], {"x": x, "y": 0.0}, *square[1:]])
            for x in (None, math.nan, 180.5)
        ),
        make_polygon(make_box(0, 0, 1, 85.07)),
    ]


def _make_scattered_geometries(rng, count):
    """Generate small polygons away from the imagery, many of which touch at only one point."""
    return [
        make_polygon(
            _make_lattice_ring(rng, 36, 4, rng.choice([None, 3]), east=8192 * 60)
        )
        for _ in range(count)
    ]


def _make_large_geometries(rng):
    return [
        make_polygon(_make_wavy_ring(rng, 5, 5, 50, 400)),
        make_polygon(make_box(-180, -85, 180, 10)),
    ]


def _make_forest(rng):
    nodes = []
    for tree_no, depth in enumerate([0, 2, 3, 5, 5, 9]):
        stack = [1]
        while stack:
            node_no = stack.pop()
            is_leaf = node_no >= 2 ** depth or (node_no > 3 and rng.random() < 0.2)
            stack += [] if is_leaf else [2 * node_no, 2 * node_no + 1]
            threshold = rng.choice([rng.randrange(8000) / 2] * 12 + [-0.5, 70000.0])
            nodes.append(
                {
                    "tree_no": 3 * tree_no,
                    "node_no": node_no,
                    "band_no": -1 if is_leaf else rng.randrange(8),
                    "threshold": threshold,
                    "soy_share": (
                        rng.choice([0, 1, 2, 2, 3, 4, 4]) / 4 if depth else 0.5
                    ),
                }
            )
    return nodes


def _make_image(seed, n_bands, height, width):
    return np.random.default_rng(seed).integers(0, 60, (n_bands, height, width)) * 67


def _make_scenes(seed):
    small = _make_image(seed, 8, 20, 23)
    large = _make_image(seed, 8, 258, 261)
    compressed = tiff.encode(small, deflate=True)
    return {
        "00N/001E_00N/662.tif": tiff.encode(small),
        "00N/001E_00N/663.tif": tiff.encode(
            large, ">", block=(48, 80), planar=True, deflate=True
        ),
        "00N/001E_00N/665.tif": tiff.encode(small, block=(16, 16), nodata=None),
        "00N/001E_00N/666.tif": tiff.encode(
            small, ">", epsg=3857, step=32.0, nodata=67
        ),
        "00N/001E_00N/666.tif.aux.xml": b"<PAMDataset/>",
        "01N/001E_01N/662.tif": tiff.encode(small, planar=True, epsg=32631, step=30.0),
        "01N/001E_01N/663.tif": tiff.encode(small * 0, rows_per_strip=2**32 - 1),
        "01N/001E_01N/665.tif": tiff.encode(small[:3]),
        "00N/000E_00N/662.tif": b"",
        "00N/000E_00N/663.tif": b"<html>Please sign in</html>",
        "00N/000E_00N/665.tif": tiff.encode(large)[:-1],
        "00N/000E_00N/666.tif": compressed[:-9] + bytes(9),
        "odd name/50% + más.tif": compressed,
        "upper.TIF": compressed,
    }


def _make_products(seed):
    def make_tiff(seed_offset, height=5, width=6, **options):
        return tiff.encode(_make_image(seed + seed_offset, 1, height, width), **options)

    first_id, second_id, third_id = (
        name.ljust(40, "0") for name in ("FIRST", "SECOND", "THIRD")
    )
    return {
        f"b/{first_id}_sr_band1.tif": make_tiff(1),
        f"a/{first_id}_sr_band1.tif": make_tiff(2, nodata=None),
        f"0/{first_id}_sr_band2.tif": make_tiff(3, step=0.5),
        f"a/{first_id}_pixel_qa.tif": make_tiff(4, order=">"),
        f"a/{first_id}_sr_band3.TIF": make_tiff(5),
        f"a/{first_id}-sr_band4.tif": make_tiff(6),
        f"a/{first_id}_sr_band5.tif": make_tiff(7)[:-2],
        f"a/{first_id}_sr_band7.tif": tiff.encode(_make_image(seed, 2, 5, 6)),
        f"a/{first_id}_meta.txt": b"made up",
        f"{second_id}_sr_band2.tif": make_tiff(8, 3, 3),
        f"{second_id}_sr_band1.tif": make_tiff(9, 2, 300),
        f"{third_id}_thermal.tif": make_tiff(10),
        "short.tif": make_tiff(11),
    }


def _make_masks():
    square = [[p["x"], p["y"]] for p in make_box(-2, -12, 11, 3, PIXEL_SIZE)]
    adjacent_ring = [
        [p["x"], p["y"], "high"] for p in make_box(11, -19, 22, -1, PIXEL_SIZE)
    ]

    def make_feature(properties, coordinates=(square,), geometry_type="Polygon"):
        geometry = {"coordinates": coordinates, "type": geometry_type}
        return {"geometry": geometry, "type": "Feature", "properties": properties}

    def to_geojson(features, **members):
        return json.dumps(
            {"features": features, "type": "FeatureCollection", **members}
        )

    def make_named_crs(name):
        return {"type": "name", "properties": {"name": name}}

    valid_features = [
        make_feature({"id": 1, "label": 'so"já\n'}),
        make_feature({"id": 0}, [[adjacent_ring]], "MultiPolygon"),
    ]
    edge_case_ids = [1.0, "1", True, None, 2**31, -(2**31), 10**30, [1]]
    edge_case_features = [
        *(
            make_feature({"id": value, "label": value, "extra": {"id": 3}})
            for value in edge_case_ids
        ),
        make_feature(None),
        make_feature([]),
        None,
        7,
        {"type": "Feature", "geometry": None},
        make_feature({}, [1.5, 2.5], "Point"),
        make_feature({}, [[square]]),
        make_feature({}, [square], "MultiPolygon"),
        make_feature({}, []),
        make_feature({}, None),
        make_feature({}, [square[:-1]]),
        *(
            make_feature({}, [[square[0], p, *square[1:]]])
            for p in (["0", 0], [True, 0], [0], None, 3)
        ),
        make_feature(
            {"id": 0}, [[[-51, -18], [-50.5, -18], [-5.1e1, -17.25], [-51, -18]]]
        ),
    ]
    return {
        "plain.geojson": to_geojson(valid_features),
        "crew a/odd.json": json.dumps(
            json.loads(to_geojson(edge_case_features, crs=make_named_crs(CRS84))),
            indent=1,
        ),
        "null_crs.geojson": "\n " + to_geojson(valid_features[:1], crs=None) + "\r\n",
        "none.geojson": to_geojson([]),
        "bad/datum.geojson": to_geojson(
            valid_features, crs=make_named_crs("EPSG:4618")
        ),
        "bad/crs_text.geojson": to_geojson(valid_features, crs="EPSG:4326"),
        "bad/cut.geojson": to_geojson(valid_features)[:-1],
        "bad/trailing.geojson": to_geojson(valid_features) + "]",
        "bad/twice.geojson": to_geojson(valid_features)
        + ","
        + to_geojson(valid_features),
        "bad/listed.geojson": f"[{to_geojson(valid_features)}]",
        "bad/quotes.geojson": to_geojson(valid_features[1:]).replace('"', "'"),
        "bad/type.geojson": to_geojson(valid_features, type="Feature"),
        "bad/features.geojson": to_geojson({}),
        "bad/empty.geojson": "",
    }


def _make_faults():
    faults = [
        ("00N/001E_00N/662.tif", 1, None),
        ("00N/001E_00N/662.tif", 1, None),
        ("00N/001E_00N/663.tif", 2, 500),
        ("00N/001E_00N/665.tif", 1, 503),
        ("01N/001E_01N/662.tif", 1, None),
        ("01N/001E_01N/662.tif", 2, None),
        ("01N/001E_01N/662.tif", 3, None),
        ("01N/001E_01N/663.tif", 1, None),
        ("01N/001E_01N/663.tif", 2, 401),
        ("01N/001E_01N/663.tif", 3, 429),
        *(("01N/001E_01N/666.tif", attempt, None) for attempt in (2, 3)),
    ]
    return [
        {
            "path": path,
            "attempt": n,
            "status": status,
            "seen_at": START_TIME + timedelta(hours=12 * n),
        }
        for path, n, status in faults
    ]


def _make_wine_sample(rng):
    features = [
        float(f"{rng.uniform(0, 3 * i + 1):.3f}") for i in range(len(WINE_FEATURES))
    ]
    quality = 4 + features[1] / 4 + features[10] / 12 - features[5] / 20 + rng.random()
    return features, min(max(int(quality), 3), 9)


def _make_wine_samples(rng):
    samples = []
    for sample_id in range(-20, 300):
        features, quality = _make_wine_sample(rng)
        features[2] = 0.1
        features[3] = rng.choice([features[3]] * 30 + [None, math.nan, -math.inf])
        sample = {
            "sample_id": sample_id,
            "winery_id": rng.choice([1, 1, 2, 3, None]),
            "quality": rng.choice([quality] * 9 + [None, None, 2, 10]),
            **dict(zip(WINE_FEATURES, features)),
        }
        samples += [sample] * rng.choice([1, 1, 1, 2])
    return samples


def _make_wine_files(rng):
    def make_line(first=None, last=None):
        features, quality = _make_wine_sample(rng)
        outer_fields = (
            features[0] if first is None else first,
            quality if last is None else last,
        )
        return ",".join(map(str, [outer_fields[0], *features[1:], outer_fields[1]]))

    header = ",".join([*WINE_FEATURES, "quality"])
    feature_values = [
        "",
        "NA",
        "NaN",
        "1e3",
        ".5",
        "5.",
        "+1",
        "1,5",
        ' "-2.5" ',
        '" 1"',
        '"1',
        "9" * 19,
    ]
    quality_values = ["05", "5.00", '"6"', "5.5", "2", "10", "-5", "5\t", " 7 "]
    edge_cases = [
        *(make_line(first=text) for text in feature_values),
        *(make_line(last=text) for text in quality_values),
    ]
    return {
        "lab/a+b 100%.csv": "\n".join(
            [header, *edge_cases, "", " ", header, edge_cases[-1], "1;2"]
        )
        + "\n",
        "lab/windows.csv": "\r\n".join(
            [header, *(make_line() for _ in range(150)), "", make_line()]
        ),
        "lab/stray_return.csv": f"\n{make_line()}\r{make_line()}\n{make_line()}\r\r\n{make_line()}\r",
        "lab/marked.csv": f"﻿{header}\r\n{make_line()}\r\n",
        "header_only.csv": make_line(),
        "empty.csv": "",
    }


def _make_run_log(rng):
    keys = [
        *(("param", key) for key in ("alpha", "l1_ratio", "inputs", "rmse")),
        *(("metric", key) for key in ("rmse", "rmse", "rmse", "r2", "mae", "RMSE")),
        *(("artifact", "model") for _ in range(2)),
    ]
    values = ["0.5", "0.50", "-.5", "+7.", "1e-3", "2E+2", "0.25", "0", "-0"] * 2
    values += [None, "nan", "inf", "1e999", " 1", "1\n", "1d", "0x1p3", "", "é"]
    return [
        {
            "run_id": f"run-{run}",
            "experiment": (
                rng.choice(["default", "default", "é", "Z", None]) if run % 9 else None
            ),
            "entry_kind": kind,
            "entry_key": key,
            "entry_value": rng.choice(values),
            "logged_at": START_TIME + timedelta(seconds=rng.randrange(3)),
        }
        for run in range(60)
        for kind, key in rng.choices(keys, k=rng.randrange(1, 40))
    ]


def _make_documents():
    texts = [
        None,
        "",
        "\n",
        " ",
        "a",
        "a a\r\n",
        "a  A\rb\n\nc\r\r",
        "\r\n\r\n",
        " x\ty ",
        "é é",
    ]
    texts += ["it's \"so\" '\" back\\slash \x00 \x7f \xa0 ​   \x85 😀 \U000e0001'"] * 2
    texts += ["\ufeffa b"] * 2
    sources = ["web", None, ""]
    return [
        {"doc_id": i, "text": text, "source": sources[i % 3]}
        for i, text in enumerate(texts)
    ]
