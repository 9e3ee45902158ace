"""DuckDB statements for the queries in :mod:`cropweave.plans.polygons`."""

from cropweave.plans.common_sql import (
    DEFECT,
    FIELDS,
    INTERSECTS_RECTANGLE,
    ZONES,
    crosses_right_of,
    lon_to_mercator_x,
    lat_to_mercator_y,
    side_of,
    build_query,
)

_VERTEX_CELLS = """vertex_cells AS (
    SELECT *, printf('%02d%s', abs(cell_lat), if(cell_lat < 0, 'S', 'N')) AS lat_name,
           printf('%03d%s_', abs(cell_lon), if(cell_lon < 0, 'W', 'E')) || lat_name AS cell_name
    FROM (SELECT ceil(x1)::INT AS cell_lon, ceil(y1)::INT AS cell_lat,
                 count(DISTINCT feature_id) AS n_features
          FROM fields_sides GROUP BY ALL))"""


def _field_intersection_ctes(other_table: str, key: str) -> str:
    """Build CTEs ending in ``meeting``, the intersecting field/shape pairs ``(id, other_id)``."""
    return f"""near AS (
    SELECT a.feature_id AS id, b.{key} AS other_id
    FROM fields_boxes a JOIN {other_table}_boxes b
        ON a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
    WHERE a.plane = 'degrees' AND b.plane = 'degrees'),
edge_pairs AS NOT MATERIALIZED (
    SELECT id, other_id, a, b
    FROM near JOIN (SELECT *, row_number() OVER () AS n FROM fields_sides) a ON a.feature_id = id
        JOIN (SELECT *, row_number() OVER () AS n FROM {other_table}_sides) b ON b.{key} = other_id
    WHERE least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)),
meeting AS (
    SELECT id, other_id FROM edge_pairs
    WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND {side_of("b.x1", "b.y1", "a")} * {side_of("b.x2", "b.y2", "a")} <= 0
        AND {side_of("a.x1", "a.y1", "b")} * {side_of("a.x2", "a.y2", "b")} <= 0
    UNION
    SELECT id, other_id FROM edge_pairs WHERE {crosses_right_of("a.x1", "a.y1", "b")}
    GROUP BY id, other_id, a.n HAVING count(*) % 2 = 1
    UNION
    SELECT id, other_id FROM edge_pairs WHERE {crosses_right_of("b.x1", "b.y1", "a")}
    GROUP BY id, other_id, b.n HAVING count(*) % 2 = 1)"""


LABEL_VALIDATION = build_query(
    f"""checked AS (
        SELECT *, coalesce({DEFECT}, if(class_code IN (0, 1), NULL, 'bad_class')) AS fault
        FROM field_labels)""",
    """grouped AS (
        SELECT *, min(feature_id) OVER (PARTITION BY fault, class_code, geometry.polygons) AS first
        FROM checked)""",
    """SELECT feature_id, coalesce(fault, if(first < feature_id, 'copy', 'ok')) AS status,
        if(status = 'copy', first, NULL) AS copy_of
    FROM grouped""",
)

LABEL_REPROJECT = build_query(
    FIELDS,
    f"""SELECT feature_id, class_code, label,
        [[[{{x: {lon_to_mercator_x("p.x")}, y: {lat_to_mercator_y("p.y")}}} FOR p IN ring] FOR ring IN polygon]
         FOR polygon IN geometry.polygons] AS polygons,
        west AS xmin, south AS ymin, east AS xmax, north AS ymax
    FROM fields JOIN fields_boxes USING (feature_id) WHERE plane = 'metres'""",
)

FIELD_MUNICIPALITY_JOIN = build_query(
    FIELDS,
    ZONES,
    _field_intersection_ctes("zones", "zone_id"),
    """SELECT feature_id, class_code,
        coalesce(list(other_id ORDER BY other_id) FILTER (other_id IS NOT NULL), []) AS zone_ids
    FROM fields LEFT JOIN meeting ON id = feature_id GROUP BY ALL""",
)

LABEL_BLOCK_GROUPS = build_query(
    FIELDS,
    _field_intersection_ctes("fields", "feature_id"),
    """reached AS (
        SELECT feature_id, feature_id AS relative_id FROM fields
        UNION
        SELECT feature_id, other_id FROM reached JOIN meeting ON id = relative_id)""",
    """SELECT feature_id, min(relative_id) AS block_id, count(*) AS block_size
    FROM reached GROUP BY ALL""",
)

DEGREE_CELLS_BY_VERTEX = build_query(
    FIELDS,
    _VERTEX_CELLS,
    """SELECT cell_lon, cell_lat, cell_name, n_features,
        row_number() OVER (ORDER BY cell_lon, cell_lat)::INT AS place
    FROM vertex_cells""",
)

DEGREE_CELLS_FULL_COVER = build_query(
    FIELDS,
    """squares AS (
        SELECT *, xmax - 1 AS xmin, ymax - 1 AS ymin
        FROM (SELECT *, unnest(range(floor(south)::INT, ceil(north)::INT + 2)) AS ymax
              FROM (SELECT *, unnest(range(floor(west)::INT, ceil(east)::INT + 2)) AS xmax
                    FROM fields_boxes WHERE plane = 'degrees')))""",
    f"""SELECT feature_id, xmax::INT AS cell_lon, ymax::INT AS cell_lat,
        bool_or(ceil(x1) = xmax AND ceil(y1) = ymax) AS has_vertex
    FROM squares JOIN fields_sides e USING (feature_id)
    GROUP BY feature_id, xmax, ymax HAVING {INTERSECTS_RECTANGLE}""",
)

MISSING_SCENE_MANIFEST = build_query(
    FIELDS,
    _VERTEX_CELLS,
    """SELECT printf('%s/%s/%d.tif', lat_name, cell_name, interval_no) AS path,
        cell_name, interval_no, first_day, n_features
    FROM (SELECT * FROM vertex_cells, composite_intervals)
        ANTI JOIN raster_tiles USING (cell_name, interval_no)""",
)
