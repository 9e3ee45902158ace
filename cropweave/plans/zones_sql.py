"""DuckDB statements for the queries in :mod:`cropweave.plans.zones`."""

from cropweave.plans.common_sql import (
    ALL_TILES,
    CURRENT_TILES,
    INSIDE_FIELDS,
    INSIDE_ZONES,
    MEASURED_BAND_LIST,
    PIXELS,
    each,
    build_query,
)

MUNICIPALITY_CLIP = build_query(
    ALL_TILES,
    PIXELS,
    INSIDE_ZONES,
    f"""SELECT zone_id, tile_id, n_cols, n_rows, count(inside.pixel)::INT AS n_inside,
        {each("list(if(inside.pixel IS NULL, NULL, {0}) ORDER BY pixel) AS {0}")}
    FROM (SELECT DISTINCT zone_id, tile_id FROM inside) JOIN pixels USING (tile_id)
        LEFT JOIN inside USING (zone_id, tile_id, pixel)
    GROUP BY ALL""",
)

MUNICIPALITY_BAND_STATISTICS = build_query(
    CURRENT_TILES,
    PIXELS,
    INSIDE_ZONES,
    f"""SELECT zone_id, interval_no, band, count(*) AS n_pixels, min(reading) AS min_value,
        max(reading) AS max_value, avg(reading) AS mean, stddev_pop(reading) AS stddev
    FROM (SELECT * FROM inside JOIN pixels USING (tile_id, pixel))
        UNPIVOT (reading FOR band IN ({MEASURED_BAND_LIST}))
    GROUP BY ALL""",
)

FIELD_NDVI_SERIES = build_query(
    CURRENT_TILES,
    PIXELS,
    INSIDE_FIELDS,
    """means AS (
        SELECT feature_id, interval_no, count(*) AS n_pixels,
               avg((nir - red) / (nir + red)) AS mean_ndvi
        FROM inside JOIN pixels USING (tile_id, pixel)
        WHERE is_clear AND nir + red > 0 GROUP BY ALL)""",
    """SELECT *, lag(interval_no) OVER season AS previous_interval_no,
        lag(mean_ndvi) OVER season AS previous_ndvi
    FROM means WINDOW season AS (PARTITION BY feature_id ORDER BY interval_no)""",
)
