"""Pure-Python reference implementations that process one pixel, feature or request at a time."""

import hashlib
import json
import math
from contextlib import suppress

from cropweave.schema import BANDS
from tests.support import tiff
from tests.support.awkward import CRS84, PROJ_LON_LAT
from tests.support.tables import read_file_contents, read_rows

LON_LAT_NAMES = ("EPSG:4326", CRS84, PROJ_LON_LAT)
EARTH_RADIUS = 6378137


def decode_images(contents, n_bands):
    """Decode the readable ``.tif`` files that have ``n_bands`` bands, keyed by path."""
    decoded = {
        path: tiff.decode(data)
        for path, data in contents.items()
        if path.endswith(".tif")
    }
    return {
        path: image
        for path, image in decoded.items()
        if image and len(image.bands) == n_bands
    }


def window_grid(image, left, top, n_cols, n_rows):
    (x, y), (pixel_width, pixel_height) = image.corner, image.step
    return {
        "crs": image.crs,
        "xmin": x + left * pixel_width,
        "ymin": y - (top + n_rows) * pixel_height,
        "xmax": x + (left + n_cols) * pixel_width,
        "ymax": y - top * pixel_height,
        "n_cols": n_cols,
        "n_rows": n_rows,
    }


def image_grid(image):
    return window_grid(image, 0, 0, image.bands.shape[2], image.bands.shape[1])


def image_tiles(contents, bands=BANDS, size=(256, 256)):
    """Split each readable image into tiles, replacing nodata values with None."""
    for path, image in decode_images(contents, len(bands)).items():
        for top in range(0, image.bands.shape[1], size[1]):
            for left in range(0, image.bands.shape[2], size[0]):
                window = image.bands[:, top : top + size[1], left : left + size[0]]
                values = [
                    [None if v == image.nodata else int(v) for v in b.flat]
                    for b in window
                ]
                yield {
                    "path": path,
                    "tile_col": left // size[0],
                    "tile_row": top // size[1],
                    **window_grid(image, left, top, window.shape[2], window.shape[1]),
                    **dict(zip(bands, values)),
                }


def valid_pixels(tile):
    """Yield the row, column and eight band values of each valid pixel."""
    pixel_indices = range(tile["n_cols"] * tile["n_rows"])
    for pixel_index, *values in zip(
        pixel_indices, *(tile[band] or [] for band in BANDS)
    ):
        if None not in values and tile.get("nodata") not in values:
            yield *divmod(pixel_index, tile["n_cols"]), values


def clear_pixels(tile):
    return (pixel for pixel in valid_pixels(tile) if pixel[2][-1] in (1, 2))


def centre(tile, row, column):
    return (
        tile["xmin"]
        + (column + 0.5) * ((tile["xmax"] - tile["xmin"]) / tile["n_cols"]),
        tile["ymax"] - (row + 0.5) * ((tile["ymax"] - tile["ymin"]) / tile["n_rows"]),
    )


def get_latest_tiles(tiles):
    ordered = sorted(tiles, key=lambda tile: (tile["loaded_at"], tile["tile_id"]))
    latest = {
        (t["cell_name"], t["interval_no"], t["tile_row"], t["tile_col"]): t
        for t in ordered
    }
    return list(latest.values())


def build_classifier(nodes):
    """Return a function that predicts a class from eight band values using the forest nodes."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    roots = [node for node in nodes if node["node_no"] == 1]

    def score_tree(node, values):
        while node["band_no"] >= 0:
            goes_right = values[node["band_no"]] > node["threshold"]
            node = nodes_by_key[node["tree_no"], 2 * node["node_no"] + goes_right]
        return node["soy_share"]

    return lambda values: int(
        sum(score_tree(root, values) for root in roots) > len(roots) / 2
    )


def find_connected_components(nodes, edges):
    """Yield each connected component of an undirected graph as a list of nodes."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in nodes:
        component, stack = [], [start]
        while stack:
            if (node := stack.pop()) in neighbours:
                component.append(node)
                stack += neighbours.pop(node)
        if component:
            yield component


def is_valid_geometry(geometry):
    def is_valid_point(point):
        x, y = (point["x"], point["y"]) if point else (None, None)
        return None not in (x, y) and abs(x) <= 180 and abs(y) <= 85.06

    def is_valid_ring(ring):
        return (
            ring
            and len(ring) >= 4
            and all(map(is_valid_point, ring))
            and ring[0] == ring[-1]
        )

    if not geometry or geometry["type"] not in ("Polygon", "MultiPolygon"):
        return False
    polygons = geometry["polygons"]
    return bool(polygons) and all(
        rings and all(map(is_valid_ring, rings)) for rings in polygons
    )


def to_web_mercator(lon, lat):
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.asinh(
        math.tan(math.radians(lat))
    )


def get_edges(geometry, transform=lambda x, y: (x, y)):
    rings = [ring for polygon in geometry["polygons"] for ring in polygon]
    transformed = [
        [transform(point["x"], point["y"]) for point in ring] for ring in rings
    ]
    return [(*a, *b) for ring in transformed for a, b in zip(ring, ring[1:])]


def is_inside(edges, x, y):
    crossings = (
        x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for x1, y1, x2, y2 in edges
        if (y1 <= y) != (y2 <= y)
    )
    return sum(crossings) % 2 == 1


def valid_pixels_inside(tile, edges):
    nearby = [
        e
        for e in edges
        if min(e[1::2]) <= tile["ymax"] and max(e[1::2]) >= tile["ymin"]
    ]
    pixels = valid_pixels(tile) if nearby else []
    return [pixel for pixel in pixels if is_inside(nearby, *centre(tile, *pixel[:2]))]


def parse_mask_features(contents):
    """Yield the features with valid geometry from lon/lat GeoJSON FeatureCollections."""
    for path, text in contents.items():
        for index, feature in enumerate(_accepted_features(text)):
            geometry = _parse_geometry(feature)
            if is_valid_geometry(geometry):
                raw_properties = feature.get("properties")
                properties = raw_properties if type(raw_properties) is dict else {}
                code = properties.get("id")
                label = properties.get("label")
                yield {
                    "path": path,
                    "feature_index": index,
                    "class_code": (
                        code if type(code) is int and -(2**31) <= code < 2**31 else None
                    ),
                    "label": label if type(label) is str else None,
                    "geometry": geometry,
                }


def _accepted_features(text):
    with suppress(ValueError, LookupError, TypeError):
        document = json.loads(text)
        is_collection = document["type"] == "FeatureCollection"
        crs = document.get("crs")
        if is_collection and (
            crs is None or crs["properties"]["name"] in LON_LAT_NAMES
        ):
            return document["features"] if type(document["features"]) is list else []
    return []


def _parse_geometry(feature):
    def parse_point(position):
        x, y = (
            float(value) if type(value) in (int, float) else None
            for value in position[:2]
        )
        return {"x": x, "y": y}

    with suppress(ValueError, LookupError, TypeError):
        geometry_type = feature["geometry"]["type"]
        coords = feature["geometry"]["coordinates"]
        polygon_coords = [coords] if geometry_type == "Polygon" else coords
        polygons = [
            [list(map(parse_point, ring)) for ring in rings] for rings in polygon_coords
        ]
        return {"type": geometry_type, "polygons": polygons}
    return None


def get_required_scenes(data_dir):
    """Yield the scenes required by the mask files, in request order."""
    features = parse_mask_features(read_file_contents(data_dir, "mask_files"))
    vertices = (
        edge[:2] for feature in features for edge in get_edges(feature["geometry"])
    )
    cells = sorted({(math.ceil(x), math.ceil(y)) for x, y in vertices})
    for interval in read_rows(data_dir, "composite_intervals"):
        for lon, lat in cells:
            lat_name = f"{abs(lat):02d}{'S' if lat < 0 else 'N'}"
            cell_name = f"{abs(lon):03d}{'W' if lon < 0 else 'E'}_{lat_name}"
            yield {
                "path": f"{lat_name}/{cell_name}/{interval['interval_no']}.tif",
                "interval_no": interval["interval_no"],
                "cell_lon": lon,
                "cell_lat": lat,
            }


def simulate_downloads(data_dir, n_runs=1):
    """Yield the expected log entries for ``n_runs`` download runs, applying the archive faults."""
    scene_files = read_file_contents(data_dir, "scene_files")
    faults = {
        (f["path"], f["attempt"]): f["status"]
        for f in read_rows(data_dir, "archive_faults")
    }
    for scene in get_required_scenes(data_dir):
        path, n_requests = scene["path"], 0
        for run_no in range(1, n_runs + 1):
            status, attempts = None, 0
            while status is None and attempts < 2:
                attempts += 1
                status = faults.get(
                    (path, n_requests + attempts), 200 if path in scene_files else 404
                )
            n_requests += attempts
            yield scene | {
                "run_no": run_no,
                "attempts": attempts,
                "status": status,
                "n_bytes": len(scene_files[path]) if status == 200 else None,
                "sha256": (
                    hashlib.sha256(scene_files[path]).hexdigest()
                    if status == 200
                    else None
                ),
            }
            if status == 200:
                break


def summarise_downloads(log):
    """Aggregate a download log across all runs into one row per path."""
    return [
        {
            "path": path,
            "requests": sum(
                entry["attempts"] for entry in log if entry["path"] == path
            ),
            "status": latest["status"],
            "stored_in_run": latest["run_no"] if latest["status"] == 200 else None,
            "n_bytes": latest["n_bytes"],
        }
        for path, latest in {entry["path"]: entry for entry in log}.items()
    ]


def is_training_key(key):
    """Return whether the MD5 hash split assigns the key to the training set."""
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 100 < 75
