"""DuckDB statements for the queries in :mod:`cropweave.plans.imagery`."""

from cropweave.plans.common_sql import (
    ALL_TILES,
    CURRENT_TILES,
    IS_LON_LAT,
    PIXELS,
    x_to_lon,
    y_to_lat,
    each,
    lon_to_mercator_x,
    lat_to_mercator_y,
    build_query,
)
from cropweave.schema import REFLECTANCE_BANDS

_COLOURS = ("red", "green", "blue")
_BOUNDS = f"""bounds AS (
    SELECT *, {x_to_lon("xmin")} AS west, {y_to_lat("ymin")} AS south,
              {x_to_lon("xmax")} AS east, {y_to_lat("ymax")} AS north,
           plane = 'degrees' AND ymin >= -85.06::DOUBLE AND ymax <= 85.06::DOUBLE AS on_map
    FROM tiles)"""

CRS_INVENTORY = f"""
SELECT system AS crs,
       coalesce(list(DISTINCT crs ORDER BY crs) FILTER (crs IS NOT NULL), []) AS spellings,
       count(*) AS n_tiles, count(DISTINCT (cell_name, interval_no)) AS n_scenes,
       system IN ('EPSG:4326', 'EPSG:3857') AS placed
FROM (SELECT *, if({IS_LON_LAT}, 'EPSG:4326', coalesce(crs, 'unknown')) AS system FROM raster_tiles)
GROUP BY system"""

TILE_BOUNDS = build_query(
    ALL_TILES,
    _BOUNDS,
    f"""SELECT tile_id, west, south, east, north,
        if(plane = 'metres', xmin, if(on_map, {lon_to_mercator_x("xmin")}, NULL)) AS merc_xmin,
        if(plane = 'metres', ymin, if(on_map, {lat_to_mercator_y("ymin")}, NULL)) AS merc_ymin,
        if(plane = 'metres', xmax, if(on_map, {lon_to_mercator_x("xmax")}, NULL)) AS merc_xmax,
        if(plane = 'metres', ymax, if(on_map, {lat_to_mercator_y("ymax")}, NULL)) AS merc_ymax
    FROM bounds""",
)

SCENE_FOOTPRINTS = build_query(
    ALL_TILES,
    _BOUNDS,
    """SELECT cell_name, interval_no, count(DISTINCT (tile_col, tile_row)) AS n_windows,
        [{x: min(west), y: min(south)}, {x: max(east), y: min(south)},
         {x: max(east), y: max(north)}, {x: min(west), y: max(north)},
         {x: min(west), y: min(south)}] AS footprint
    FROM bounds WHERE plane IS NOT NULL GROUP BY ALL""",
)

TILE_EXPLODE = build_query(
    ALL_TILES,
    PIXELS,
    f"SELECT tile_id, interval_no, row_index, column_index, {each('{0}')} FROM pixels",
)

CLOUD_MASK_TILES = build_query(
    ALL_TILES,
    PIXELS,
    f"""SELECT tile_id, n_cols, n_rows, count_if(is_clear)::INT AS n_clear,
        {each("list(if(is_clear, {0}, NULL) ORDER BY pixel) AS {0}")}
    FROM pixels GROUP BY ALL HAVING n_clear > 0""",
)

NDVI_TILES = build_query(
    ALL_TILES,
    PIXELS,
    """SELECT tile_id, n_cols, n_rows, list(green_index ORDER BY pixel) AS ndvi,
        count(green_index)::INT AS n_values
    FROM (SELECT *, (nir - red) / nullif(nir + red, 0) AS green_index FROM pixels) GROUP BY ALL""",
)

TILE_OVERVIEWS = build_query(
    ALL_TILES,
    PIXELS,
    f"""squares AS (
        SELECT tile_id, factor, row_index // factor AS r, column_index // factor AS c,
               {each("avg({0}) AS {0}", _COLOURS)}
        FROM (SELECT *, unnest([2, 4]) AS factor FROM pixels) GROUP BY ALL)""",
    f"""SELECT tile_id, factor, max(c) + 1 AS n_cols, max(r) + 1 AS n_rows,
        {each("list({0} ORDER BY r, c) AS {0}", _COLOURS)}
    FROM squares GROUP BY ALL""",
)

MOSAIC_RETILE = build_query(
    ALL_TILES,
    PIXELS,
    """winners AS (
        SELECT *, floor((x + 180) * 4096)::BIGINT AS gx, floor((90 - y) * 4096)::BIGINT AS gy
        FROM pixels WHERE is_valid AND plane = 'degrees'
        QUALIFY row_number() OVER (PARTITION BY interval_no, gx, gy
                                   ORDER BY loaded_at DESC, tile_id DESC, pixel) = 1)""",
    """slots AS (
        SELECT *, block_col * 32 + slot % 32 AS gx, block_row * 32 + slot // 32 AS gy
        FROM (SELECT *, unnest(range(1024)) AS slot
              FROM (SELECT DISTINCT interval_no, floor(gx / 32)::BIGINT AS block_col,
                           floor(gy / 32)::BIGINT AS block_row FROM winners)))""",
    f"""SELECT interval_no, block_col, block_row, count(tile_id)::INT AS n_filled,
        {each("list({0} ORDER BY slot) AS {0}")}
    FROM slots LEFT JOIN winners USING (interval_no, gx, gy) GROUP BY ALL""",
)

SEASON_MEDIAN_COMPOSITE = build_query(
    CURRENT_TILES,
    PIXELS,
    f"""SELECT cell_name, tile_col, tile_row, row_index, column_index, count(*)::INT AS n_clear,
        {each("median({0})::DOUBLE AS {0}", REFLECTANCE_BANDS)}
    FROM pixels WHERE is_clear GROUP BY ALL""",
)

SCENE_QUALITY_REPORT = build_query(
    CURRENT_TILES,
    PIXELS,
    """SELECT cell_name, interval_no, count(DISTINCT tile_id) AS n_tiles, count(*) AS n_pixels,
        count(*) FILTER (NOT is_valid) AS n_nodata, count(*) FILTER (is_clear) AS n_clear,
        count(*) FILTER (is_valid AND quality = 3) AS n_cloud,
        count(*) FILTER (is_valid AND quality NOT IN (1, 2, 3)) AS n_other,
        row_number() OVER (PARTITION BY cell_name ORDER BY n_clear DESC, interval_no)::INT
            AS clear_rank
    FROM pixels GROUP BY cell_name, interval_no""",
)
