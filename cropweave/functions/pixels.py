"""SQL expressions for accessing the pixels of a tile row.

The ``pixel`` column holds a pixel's row-major index within its tile.
"""

from cropweave.functions.common import all_of
from cropweave.schema import BANDS, LAND, WATER

PIXEL_WIDTH = "((xmax - xmin) / n_cols)"
PIXEL_HEIGHT = "((ymax - ymin) / n_rows)"

# These expressions expect one row per pixel, with scalar values in the band columns.
IS_VALID = all_of(f"{band} IS NOT NULL" for band in BANDS)
IS_CLEAR = all_of([IS_VALID, f"quality IN ({LAND}, {WATER})"])
NDVI = "try_divide(nir - red, nir + red)"


def element(array: str) -> str:
    """Return the raw value at index ``pixel`` without masking nodata, or null if out of bounds."""
    return f"get({array}, pixel)"


def count_equal(array: str, value: int) -> str:
    """Count the elements equal to ``value``."""
    return f"(size({array}) - size(array_remove({array}, {value})))"


def centre_x(column: str = "column_index") -> str:
    """Return the x coordinate of a pixel column's centre in the tile's CRS."""
    return f"(xmin + ({column} + 0.5D) * {PIXEL_WIDTH})"


def centre_y(row: str = "row_index") -> str:
    """Return the y coordinate of a pixel row's centre in the tile's CRS. Row 0 is the top row."""
    return f"(ymax - ({row} + 0.5D) * {PIXEL_HEIGHT})"
