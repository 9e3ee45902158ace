"""SQL expressions for the one-degree grid cells that partition the scene archive.

Cell (lon, lat) spans lon - 1 to lon and lat - 1 to lat: it is named after its north-east corner.
"""

from cropweave.functions.common import struct
from cropweave.functions.geometry import vertices


def vertex_cells(polygons: str = "geometry.polygons") -> str:
    """Return the distinct cells containing a polygon vertex, as ``cell_lon, cell_lat`` structs."""
    cell = struct(cell_lon="int(ceil(point.x))", cell_lat="int(ceil(point.y))")
    return f"array_distinct(transform({vertices(polygons)}, point -> {cell}))"


def _latitude_name(lat: str) -> str:
    return f"format_string('%02d%s', abs({lat}), if({lat} < 0, 'S', 'N'))"


def cell_name(lon: str = "cell_lon", lat: str = "cell_lat") -> str:
    """Format a cell name such as ``051W_17S``. Zero is treated as east and north."""
    return f"format_string('%03d%s_%s', abs({lon}), if({lon} < 0, 'W', 'E'), {_latitude_name(lat)})"


def scene_path(
    lon: str = "cell_lon", lat: str = "cell_lat", interval: str = "interval_no"
) -> str:
    """Where the archive keeps a cell's image of one interval, such as ``17S/051W_17S/666.tif``."""
    parts = f"{_latitude_name(lat)}, {cell_name(lon, lat)}, {interval}"
    return f"format_string('%s/%s/%d.tif', {parts})"


def parse_scene_path(path: str) -> list[str]:
    """Return select expressions for ``cell_name`` and ``interval_no``, null for invalid paths."""
    pattern = r"r'\A([0-9]{2}[NS])/([0-9]{3}[EW]_\1)/(0|-?[1-9][0-9]*)\.tif\z'"
    return [
        f"nullif(regexp_extract({path}, {pattern}, 2), '') AS cell_name",
        f"try_cast(regexp_extract({path}, {pattern}, 3) AS bigint) AS interval_no",
    ]
