"""Column names and types shared across the library.

A *tile* is a row with the ``GRID_COLUMNS``, a ``nodata`` value and one row-major integer array per
band. A *shape* is a row with a ``geometry`` in longitude and latitude.
"""

from collections.abc import Iterable

# The bands of a scene, in file order.
REFLECTANCE_BANDS = ("blue", "green", "red", "nir", "swir1", "swir2")
MEASURED_BANDS = (*REFLECTANCE_BANDS, "brightness_temperature")
BANDS = (*MEASURED_BANDS, "quality")

# Values of the quality band.
LAND, WATER, CLOUD = 1, 2, 3

# Crop classes.
OTHER, SOY = 0, 1
CLASSES = (OTHER, SOY)

EXTENT_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
GRID_COLUMNS = ("crs", *EXTENT_COLUMNS, "n_cols", "n_rows")
WINDOW_KEY = ("cell_name", "tile_col", "tile_row")
SCENE_KEY = ("cell_name", "interval_no")
PIXEL_INDEX_COLUMNS = ("row_index", "column_index")

POINT_TYPE = "struct<x: double, y: double>"
POLYGONS_TYPE = f"array<array<array<{POINT_TYPE}>>>"
GEOMETRY_TYPE = f"struct<type: string, polygons: {POLYGONS_TYPE}>"

# The laboratory measurements of a wine sample, in CSV column order.
WINE_FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)


def build_columns_ddl(names: Iterable[str], sql_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {sql_type}" for name in names)
