"""SQL expressions for the two directly supported CRSs: longitude/latitude and Web Mercator.

Conversion between them is monotonic and independent per axis, so a rectangle in one is a rectangle
in the other. See :mod:`cropweave.functions.projections` for other coordinate systems.
"""

from cropweave.functions.common import double, struct
from cropweave.functions.pixels import PIXEL_HEIGHT, PIXEL_WIDTH
from cropweave.schema import EXTENT_COLUMNS

LON_LAT = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
CRS84 = "urn:ogc:def:crs:OGC:1.3:CRS84"
# Aliases for WGS84 longitude/latitude found in source files.
LON_LAT_NAMES = (LON_LAT, CRS84, "+proj=longlat +datum=WGS84 +no_defs")

# Web Mercator sphere radius in metres, and the projection's latitude limit.
RADIUS = double(6378137)
MAX_LATITUDE = double(85.06)


def is_lon_lat(crs: str = "crs") -> str:
    """Check whether the CRS is any alias of longitude/latitude."""
    return f"{crs} IN {LON_LAT_NAMES!r}"


def is_web_mercator(crs: str = "crs") -> str:
    """Check whether the CRS is Web Mercator."""
    return f"{crs} = '{WEB_MERCATOR}'"


def is_supported_crs(crs: str = "crs") -> str:
    """Check whether the CRS is longitude/latitude or Web Mercator."""
    return f"{crs} IN {(*LON_LAT_NAMES, WEB_MERCATOR)!r}"


def normalise_crs(crs: str = "crs") -> str:
    """Map longitude/latitude aliases to ``LON_LAT``, leaving other values and nulls unchanged."""
    return f"if({is_lon_lat(crs)}, '{LON_LAT}', {crs})"


def mercator_x(lon: str) -> str:
    """Convert longitude to Web Mercator x."""
    return f"({RADIUS} * radians({lon}))"


def mercator_y(lat: str) -> str:
    """Convert latitude to Web Mercator y, mapping the equator to 0 to avoid rounding error."""
    return f"if({lat} = 0, 0D, {RADIUS} * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def mercator_lon(x: str) -> str:
    """Convert Web Mercator x to longitude."""
    return f"degrees({x} / {RADIUS})"


def mercator_lat(y: str) -> str:
    """Convert Web Mercator y to latitude."""
    return f"degrees(atan(sinh({y} / {RADIUS})))"


def to_mercator(point: str) -> str:
    """Project a lon/lat point to Web Mercator."""
    return struct(x=mercator_x(f"{point}.x"), y=mercator_y(f"{point}.y"))


def longitude(x: str) -> str:
    """Convert x in the row's ``crs`` to longitude, or null if the CRS is unsupported."""
    return f"CASE WHEN {is_web_mercator()} THEN {mercator_lon(x)} WHEN {is_lon_lat()} THEN {x} END"


def latitude(y: str) -> str:
    """Convert y in the row's ``crs`` to latitude, or null if the CRS is unsupported."""
    return f"CASE WHEN {is_web_mercator()} THEN {mercator_lat(y)} WHEN {is_lon_lat()} THEN {y} END"


def lon_lat_bounds() -> dict[str, str]:
    """Return a tile's bounds in degrees, keyed by column name."""
    return {
        "west": longitude("xmin"),
        "south": latitude("ymin"),
        "east": longitude("xmax"),
        "north": latitude("ymax"),
    }


def mercator_bounds(degree_bounds: dict[str, str] | None = None) -> dict[str, str]:
    """Return a tile's Web Mercator bounds, keyed by column name.

    Reprojected bounds are null if the tile exceeds the projection's latitude limit.
    ``degree_bounds`` overrides :func:`lon_lat_bounds` for tiles in an unsupported CRS.
    """
    west, south, east, north = (degree_bounds or lon_lat_bounds()).values()
    in_range = f"greatest(abs({south}), abs({north})) <= {MAX_LATITUDE}"
    projected = mercator_x(west), mercator_y(south), mercator_x(east), mercator_y(north)
    return {
        f"merc_{column}": f"if({is_web_mercator()}, {column}, if({in_range}, {expr}, NULL))"
        for column, expr in zip(EXTENT_COLUMNS, projected, strict=True)
    }


def pixel_hectares(row: str = "row_index") -> str:
    """Compute the area in hectares of a pixel in the given row.

    Use spherical area for a supported CRS; otherwise assume a planar grid in metres.
    """
    width = f"radians({longitude(PIXEL_WIDTH)})"
    north = latitude(f"(ymax - {row} * {PIXEL_HEIGHT})")
    south = latitude(f"(ymax - ({row} + 1) * {PIXEL_HEIGHT})")
    height = f"(sin(radians({north})) - sin(radians({south})))"
    spherical_area = f"{RADIUS} * {RADIUS} * {width} * {height}"
    return f"(if({is_supported_crs()}, {spherical_area}, {PIXEL_WIDTH} * {PIXEL_HEIGHT}) / 10000)"
