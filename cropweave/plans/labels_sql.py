"""DuckDB statements for the queries in :mod:`cropweave.plans.labels`."""

from cropweave.plans.common_sql import (
    BAND_LIST,
    CONTACTS,
    LABELLED,
    MEASURED_BAND_LIST,
    build_query,
)

TILE_LABEL_INTERSECTIONS = build_query(
    LABELLED,
    CONTACTS,
    "SELECT tile_id, feature_id, class_code FROM contacts JOIN fields USING (feature_id)",
)

LABEL_RASTERIZE = build_query(
    LABELLED,
    CONTACTS,
    """SELECT tile_id, feature_id, n_cols, n_rows,
        list(if(inside.pixel IS NULL, NULL, class_code) ORDER BY pixel) AS label,
        count(inside.pixel)::INT AS n_inside
    FROM contacts JOIN fields USING (feature_id) JOIN pixels USING (tile_id)
        LEFT JOIN inside USING (tile_id, feature_id, pixel)
    WHERE class_code IS NOT NULL GROUP BY ALL""",
)

TRAINING_PIXEL_TABLE = build_query(
    LABELLED,
    f"""SELECT tile_id, feature_id, row_index, column_index, interval_no, label,
        [{BAND_LIST}]::DOUBLE[] AS features
    FROM labelled""",
)

LABEL_CONFLICTS = build_query(
    LABELLED,
    """SELECT soy.feature_id AS soy_feature_id, other.feature_id AS other_feature_id,
        count(*) AS n_pixels, count(DISTINCT tile_id) AS n_tiles
    FROM labelled soy JOIN labelled other USING (tile_id, pixel)
    WHERE soy.label = 1 AND other.label = 0 GROUP BY ALL""",
)

LABEL_IMAGERY_GAPS = build_query(
    LABELLED,
    """SELECT feature_id, interval_no,
        CASE WHEN count(pixel) = 0 THEN 'no_pixels'
             WHEN count(*) FILTER (is_valid) = 0 THEN 'nodata' ELSE 'obscured' END AS reason
    FROM (SELECT feature_id, interval_no FROM fields, composite_intervals)
        LEFT JOIN (SELECT * FROM inside JOIN pixels USING (tile_id, pixel))
        USING (feature_id, interval_no)
    GROUP BY ALL HAVING count(*) FILTER (is_clear) = 0""",
)

CLASS_SPECTRAL_SIGNATURES = build_query(
    LABELLED,
    f"""SELECT label, interval_no, band, count(*) AS n_pixels,
        count(DISTINCT feature_id) AS n_features,
        avg(reading) AS mean, stddev_pop(reading) AS stddev
    FROM labelled UNPIVOT (reading FOR band IN ({MEASURED_BAND_LIST}))
    WHERE is_clear GROUP BY ALL""",
)
