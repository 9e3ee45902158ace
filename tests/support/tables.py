"""Helpers for building, writing and comparing small test tables."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cropweave.schema import BANDS, WINDOW_KEY, WINE_FEATURES

PIXEL_SIZE = 1 / 4096
START_TIME = datetime(2009, 1, 1, tzinfo=UTC)
ALL_SOY_FOREST = [
    {"tree_no": 0, "node_no": 1, "band_no": -1, "threshold": 0.0, "soy_share": 1.0}
]

_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_POLYGONS = pa.list_(pa.list_(pa.list_(pa.struct({"x": _REAL, "y": _REAL}))))
_GEOMETRY = pa.struct({"type": _TEXT, "polygons": _POLYGONS})

SCHEMAS = {
    "raster_tiles": {
        "tile_id": _LONG,
        "cell_name": _TEXT,
        "interval_no": _LONG,
        **dict.fromkeys(["tile_col", "tile_row"], _INT),
        "crs": _TEXT,
        **dict.fromkeys(["xmin", "ymin", "xmax", "ymax"], _REAL),
        **dict.fromkeys(["n_cols", "n_rows", "nodata"], _INT),
        **dict.fromkeys(BANDS, pa.list_(_INT)),
        "loaded_at": _TIME,
    },
    "field_labels": {
        "feature_id": _LONG,
        "class_code": _INT,
        "label": _TEXT,
        "geometry": _GEOMETRY,
        "drawn_at": _TIME,
    },
    "municipalities": {"zone_id": _LONG, "zone_name": _TEXT, "geometry": _GEOMETRY},
    "composite_intervals": {
        "interval_no": _LONG,
        **dict.fromkeys(["first_day", "final_day"], pa.date32()),
    },
    "scene_files": {"path": _TEXT, "modified_at": _TIME, "content": pa.binary()},
    "band_files": {"path": _TEXT, "modified_at": _TIME, "content": pa.binary()},
    "mask_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "wine_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "archive_faults": {
        "path": _TEXT,
        **dict.fromkeys(["attempt", "status"], _INT),
        "message": _TEXT,
        "seen_at": _TIME,
    },
    "forest_nodes": {
        **dict.fromkeys(["tree_no", "node_no", "band_no"], _INT),
        **dict.fromkeys(["threshold", "soy_share"], _REAL),
    },
    "wine_samples": {
        **dict.fromkeys(["sample_id", "winery_id"], _LONG),
        "tested_at": _TIME,
        **dict.fromkeys(WINE_FEATURES, _REAL),
        "quality": _INT,
    },
    "run_log": {
        **dict.fromkeys(
            ["run_id", "experiment", "entry_kind", "entry_key", "entry_value"], _TEXT
        ),
        "logged_at": _TIME,
    },
    "documents": {"doc_id": _LONG, "text": _TEXT, "source": _TEXT},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "labels": {"doc_id": _LONG, "quality": _INT},
    "conversations": {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT},
}
SCHEMAS["regional_labels"] = SCHEMAS["field_labels"]
SCHEMAS["regional_tiles"] = {
    n: t for n, t in SCHEMAS["raster_tiles"].items() if n not in WINDOW_KEY
}


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_folder(folder, contents):
    """Write files under ``folder`` from a mapping of relative paths to text or bytes."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        target = Path(folder) / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def read_file_contents(data_dir, name):
    return {row["path"]: row["content"] for row in read_rows(data_dir, name)}


def make_file_rows(contents):
    return [
        {"path": p, "modified_at": START_TIME, "content": c}
        for p, c in contents.items()
    ]


def make_tile(
    tile_id,
    col=0,
    row=0,
    size=(4, 4),
    step=PIXEL_SIZE,
    origin=(0.0, 0.0),
    hour=0,
    **columns,
):
    """Build a cloud-free lon/lat tile in a regular grid whose top-left corner is ``origin``."""
    n_cols, n_rows = size
    xmin = origin[0] + col * n_cols * step
    ymax = origin[1] - row * n_rows * step
    return {
        "tile_id": tile_id,
        "cell_name": "001E_00N",
        "interval_no": 662,
        "tile_col": col,
        "tile_row": row,
        "crs": "EPSG:4326",
        "xmin": xmin,
        "ymin": ymax - n_rows * step,
        "xmax": xmin + n_cols * step,
        "ymax": ymax,
        "n_cols": n_cols,
        "n_rows": n_rows,
        "nodata": 0,
        **{band: [1] * (n_cols * n_rows) for band in BANDS},
        "loaded_at": START_TIME + timedelta(hours=hour),
        **columns,
    }


def make_ring(points, scale=1.0):
    return [{"x": x * scale, "y": y * scale} for x, y in [*points, points[0]]]


def make_box(xmin, ymin, xmax, ymax, scale=1.0):
    return make_ring([(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)], scale)


def make_polygon(*rings):
    return {"type": "Polygon", "polygons": [list(rings)]}


def make_feature(feature_id, geometry, class_code=1):
    return {"feature_id": feature_id, "class_code": class_code, "geometry": geometry}


def _run_sql_to_arrow(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql(data_dir, sql):
    return _run_sql_to_arrow(data_dir, sql).to_pylist()


def collect_rows(result):
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def _is_close(actual, expected, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        pairs = [(actual[name], expected.get(name)) for name in actual]
        return actual.keys() == expected.keys() and all(
            _is_close(*p, tolerance) for p in pairs
        )
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*p, tolerance) for p in pairs
        )
    return False


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that two results match within a float tolerance, ignoring row and column order."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    column_names = sorted(expected[0]) if expected else []

    def sort_key(row):
        values = [row.get(name) for name in column_names]
        exact = [
            str(value) for value in values if not isinstance(value, float | list | dict)
        ]
        return exact, [value for value in values if isinstance(value, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame matches the result of a DuckDB query, which must be non-empty."""
    actual, expected = df.toArrow(), _run_sql_to_arrow(data_dir, sql)
    assert expected.num_rows and sorted(actual.column_names) == sorted(
        expected.column_names
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not field.type.num_fields
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            values = actual[name].to_pylist(), expected[name].to_pylist()
            for left, right in zip(*values, strict=True):
                assert _is_close(
                    left, right, tolerance=1e-7
                ), f"{name}: {left} != {right}"
