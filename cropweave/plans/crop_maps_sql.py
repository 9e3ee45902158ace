"""DuckDB statements for the queries in :mod:`cropweave.plans.crop_maps`."""

from cropweave.plans.common_sql import (
    ALL_TILES,
    CURRENT_TILES,
    INSIDE_FIELDS,
    INSIDE_ZONES,
    LABELLED,
    PIXELS,
    SCORED,
    x_to_lon,
    y_to_lat,
    lat_to_mercator_y,
    build_query,
)

_SCORED_LABELS = f"""{LABELLED},\n{SCORED},
judged AS (
    SELECT labelled.interval_no, label, score, prediction
    FROM labelled JOIN scored USING (tile_id, pixel))"""

_CLEAR = f"{CURRENT_TILES},\n{PIXELS},\n{SCORED},\nclear AS (SELECT * FROM scored WHERE is_clear)"

STORED_FOREST_SCORE_TILES = build_query(
    ALL_TILES,
    PIXELS,
    SCORED,
    """SELECT tile_id, n_cols, n_rows, list(score ORDER BY pixel) AS score,
        list(prediction ORDER BY pixel) AS prediction,
        (count(*) FILTER (prediction = 1))::INT AS n_soy
    FROM scored GROUP BY ALL""",
)

CONFUSION_MATRIX = build_query(
    _SCORED_LABELS,
    """SELECT prediction, nullif(count(*) FILTER (label = 0), 0) AS label_0,
        nullif(count(*) FILTER (label = 1), 0) AS label_1
    FROM judged GROUP BY ALL""",
)

ACCURACY_BY_INTERVAL = build_query(
    _SCORED_LABELS,
    """SELECT interval_no, count(*) AS n_labelled, avg((label = prediction)::INT) AS accuracy,
        sum(label * prediction) / nullif(sum(prediction), 0) AS soy_precision,
        sum(label * prediction) / nullif(sum(label), 0) AS soy_recall,
        2 * sum(label * prediction) / nullif(sum(label + prediction), 0) AS soy_f1
    FROM judged GROUP BY ALL""",
)

SOY_ROC_CURVE = build_query(
    _SCORED_LABELS,
    """ranked AS (
        SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2
            AS mean_rank
        FROM judged)""",
    """SELECT row_number() OVER falling::INT AS place, score AS threshold,
        sum(sum(label)) OVER falling::BIGINT AS true_positives,
        sum(sum(1 - label)) OVER falling::BIGINT AS false_positives,
        (SELECT (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
                / nullif(sum(label) * sum(1 - label), 0) FROM ranked) AS auc
    FROM judged GROUP BY score WINDOW falling AS (ORDER BY score DESC)""",
)

MUNICIPALITY_SOY_AREA = build_query(
    _CLEAR,
    INSIDE_ZONES,
    f"""measured AS (
        SELECT *, (xmax - xmin) / n_cols / 2 AS dx, (ymax - ymin) / n_rows / 2 AS dy,
               power(6378137, 2) / 10000 * radians({x_to_lon("x + dx")} - {x_to_lon("x - dx")})
               * (sin(radians({y_to_lat("y + dy")})) - sin(radians({y_to_lat("y - dy")}))) AS area
        FROM clear)""",
    """SELECT zone_id, interval_no, zone_name, count(*) AS n_clear, sum(area) AS clear_hectares,
        sum(prediction)::BIGINT AS n_soy, sum(prediction * area) AS soy_hectares
    FROM measured JOIN inside USING (tile_id, pixel) JOIN zones USING (zone_id) GROUP BY ALL""",
)

FIELD_MAJORITY_CLASS = build_query(
    _CLEAR,
    INSIDE_FIELDS,
    """SELECT feature_id, class_code, count(prediction) AS n_clear,
        count(*) FILTER (prediction = 1) AS n_soy, (avg(prediction) > 0.5)::INT AS majority_class,
        coalesce(class_code = 1 - majority_class, false) AS disagrees
    FROM fields
    LEFT JOIN (SELECT * FROM inside JOIN clear USING (tile_id, pixel)) USING (feature_id)
    GROUP BY feature_id, class_code""",
)

CROP_CLASS_CHANGES = build_query(
    _CLEAR,
    """changes AS (
        SELECT cell_name, interval_no, prediction AS to_class, lag(prediction) OVER (
            PARTITION BY cell_name, tile_col, tile_row, row_index, column_index
            ORDER BY interval_no) AS from_class
        FROM clear)""",
    """SELECT cell_name, interval_no, from_class, to_class, count(*) AS n_pixels
    FROM changes WHERE from_class IS NOT NULL GROUP BY ALL""",
)

SOY_WEB_MAP = build_query(
    _CLEAR,
    f"""located AS (
        SELECT *, {x_to_lon("x")} AS lon, {y_to_lat("y")} AS lat, unnest([6, 8, 10]) AS zoom
        FROM clear)""",
    f"""SELECT zoom, floor((lon + 180) * (256 << zoom) / 360)::BIGINT AS map_x,
        floor((1 - if(plane = 'metres', y, {lat_to_mercator_y("lat")}) / (pi() * 6378137))
              * (256 << zoom) / 2)::BIGINT AS map_y,
        count(*) AS n_pixels, sum(prediction)::BIGINT AS n_soy
    FROM located WHERE abs(lat) <= 85.06::DOUBLE GROUP BY ALL""",
)

SMOOTHED_CLASS_TILES = build_query(
    CURRENT_TILES,
    PIXELS,
    SCORED,
    """voters AS (
        SELECT *, unnest([-1, -1, -1, 0, 0, 0, 1, 1, 1]) AS down,
               unnest([-1, 0, 1, -1, 0, 1, -1, 0, 1]) AS across
        FROM scored WHERE is_clear)""",
    """leads AS (
        SELECT t.tile_id,
               [t.n_rows - 1, v.row_index + down, 0][t.tile_row - v.tile_row + 2] AS row_index,
               [t.n_cols - 1, v.column_index + across, 0][t.tile_col - v.tile_col + 2]
                   AS column_index,
               sum(2 * prediction - 1) AS lead
        FROM voters v JOIN tiles t ON t.cell_name = v.cell_name AND t.interval_no = v.interval_no
            AND t.tile_row = v.tile_row + floor((v.row_index + down) / v.n_rows)
            AND t.tile_col = v.tile_col + floor((v.column_index + across) / v.n_cols)
        GROUP BY 1, 2, 3)""",
    """SELECT tile_id, n_cols, n_rows, list(smoothed ORDER BY pixel) AS prediction,
        (count(*) FILTER (smoothed != rough))::INT AS n_changed
    FROM (SELECT *, prediction AS rough,
                 if(is_clear, if(lead = 0, prediction, (lead > 0)::INT), NULL) AS smoothed
          FROM scored LEFT JOIN leads USING (tile_id, row_index, column_index))
    GROUP BY ALL""",
)
