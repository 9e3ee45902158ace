"""Common table expressions from which the DuckDB statements are put together.

They spell the definitions out pixel by pixel and edge by edge, and share no code with the queries.
"""

from cropweave.schema import BANDS, MEASURED_BANDS

BAND_LIST = ", ".join(BANDS)
MEASURED_BAND_LIST = ", ".join(MEASURED_BANDS)
IS_LON_LAT = """crs IN ('EPSG:4326', 'urn:ogc:def:crs:OGC:1.3:CRS84',
    '+proj=longlat +datum=WGS84 +no_defs')"""


def build_query(*parts: str) -> str:
    """Common table expressions followed by the final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def each(template: str, names: tuple[str, ...] = BANDS) -> str:
    """The template once per name, which takes the place of ``{0}``, separated by commas."""
    return ", ".join(template.format(name) for name in names)


def lon_to_mercator_x(lon: str) -> str:
    """Web mercator x of a longitude."""
    return f"(6378137 * radians({lon}))"


def lat_to_mercator_y(lat: str) -> str:
    """Web mercator y of a latitude."""
    return f"if({lat} = 0, 0, 6378137 * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def x_to_lon(x: str) -> str:
    """The longitude of an x in the row's ``plane``."""
    return f"CASE plane WHEN 'degrees' THEN {x} WHEN 'metres' THEN degrees(({x}) / 6378137) END"


def y_to_lat(y: str) -> str:
    """The latitude of a y in the row's ``plane``."""
    return f"""CASE plane WHEN 'degrees' THEN {y}
        WHEN 'metres' THEN degrees(2 * atan(exp(({y}) / 6378137)) - pi() / 2) END"""


_PLANE = f"CASE WHEN {IS_LON_LAT} THEN 'degrees' WHEN crs = 'EPSG:3857' THEN 'metres' END AS plane"

ALL_TILES = f"tiles AS (SELECT *, {_PLANE} FROM raster_tiles)"

CURRENT_TILES = f"""tiles AS (
    SELECT *, {_PLANE} FROM raster_tiles
    QUALIFY row_number() OVER (PARTITION BY cell_name, tile_col, tile_row, interval_no
                               ORDER BY loaded_at DESC, tile_id DESC) = 1)"""

PIXELS = f"""readings AS (
    SELECT * REPLACE ({each("nullif({0}, nodata) AS {0}")}),
           (pixel // n_cols)::INT AS row_index, (pixel % n_cols)::INT AS column_index
    FROM (SELECT * EXCLUDE ({BAND_LIST}), unnest(range(n_cols * n_rows)) AS pixel,
                 {each("unnest({0}) AS {0}")}
          FROM tiles)
    WHERE pixel IS NOT NULL),
pixels AS (
    SELECT *, xmin + (column_index + 0.5) * ((xmax - xmin) / n_cols) AS x,
           ymax - (row_index + 0.5) * ((ymax - ymin) / n_rows) AS y,
           {" AND ".join(f"{band} IS NOT NULL" for band in BANDS)} AS is_valid,
           is_valid AND quality IN (1, 2) AS is_clear
    FROM readings)"""

SCORED = f"""descent AS (
    SELECT tile_id, pixel, [{BAND_LIST}] AS spectrum, n.*
    FROM pixels JOIN forest_nodes n ON n.node_no = 1 WHERE is_valid
    UNION ALL
    SELECT tile_id, pixel, spectrum, n.*
    FROM descent d JOIN forest_nodes n ON n.tree_no = d.tree_no
        AND n.node_no = 2 * d.node_no + (spectrum[d.band_no + 1] > d.threshold)::INT
    WHERE d.band_no >= 0),
scored AS (
    SELECT *, (score > 0.5)::INT AS prediction
    FROM pixels LEFT JOIN (
        SELECT tile_id, pixel, sum(soy_share) / count(*) AS score
        FROM descent WHERE band_no = -1 GROUP BY ALL) USING (tile_id, pixel))"""

DEFECT = """CASE
    WHEN coalesce(geometry.type NOT IN ('Polygon', 'MultiPolygon'), true)
        OR coalesce(len(geometry.polygons), 0) = 0
        OR len([1 FOR p IN geometry.polygons IF coalesce(len(p), 0) = 0]) > 0 THEN 'no_geometry'
    WHEN len([1 FOR p IN flatten(flatten(geometry.polygons))
              IF NOT coalesce(abs(p.x) <= 180 AND abs(p.y) <= 85.06::DOUBLE, false)]) > 0
        THEN 'bad_point'
    WHEN len([1 FOR r IN flatten(geometry.polygons)
              IF r IS NULL OR len(r) < 4 OR r[1] != r[-1]]) > 0 THEN 'bad_ring'
    END"""


def shape_ctes(name: str, table: str, key: str) -> str:
    """The usable shapes as ``name``, with ``name_edges`` and ``name_boxes`` in both planes."""
    return f"""{name} AS (SELECT * FROM {table} WHERE ({DEFECT}) IS NULL),
{name}_sides AS (
    SELECT {key}, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM (SELECT {key}, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM (SELECT {key}, unnest(flatten(geometry.polygons)) AS ring FROM {name}))),
{name}_edges AS (
    SELECT *, 'degrees' AS plane FROM {name}_sides
    UNION ALL
    SELECT {key}, {lon_to_mercator_x("x1")}, {lat_to_mercator_y("y1")}, {lon_to_mercator_x("x2")}, {lat_to_mercator_y("y2")}, 'metres'
    FROM {name}_sides),
{name}_boxes AS (
    SELECT {key}, plane, min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
    FROM {name}_edges GROUP BY ALL)"""


FIELDS = shape_ctes("fields", "field_labels", "feature_id")
ZONES = shape_ctes("zones", "municipalities", "zone_id")


def crosses_right_of(x: str, y: str, edge: str = "e") -> str:
    """True if the edge counts towards the even-odd test of a point."""
    x1, y1, x2, y2 = (f"{edge}.{end}" for end in ("x1", "y1", "x2", "y2"))
    return f"""(({y1} <= {y}) != ({y2} <= {y})
        AND {x} < {x1} + ({y} - {y1}) * ({x2} - {x1}) / ({y2} - {y1}))"""


def side_of(x: str, y: str, edge: str = "e") -> str:
    """1, 0 or -1 for a point left of, on or right of the edge's line."""
    x1, y1, x2, y2 = (f"{edge}.{end}" for end in ("x1", "y1", "x2", "y2"))
    return f"sign(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


_CORNER_SIDES = " + ".join(
    side_of(x, y) for x in ("xmin", "xmax") for y in ("ymin", "ymax")
)

# An aggregate over all edges of one shape against one rectangle.
INTERSECTS_RECTANGLE = f"""(count_if({crosses_right_of("xmax", "ymax")}) % 2 = 1
    OR bool_or(least(x1, x2) <= xmax AND greatest(x1, x2) >= xmin
        AND least(y1, y2) <= ymax AND greatest(y1, y2) >= ymin AND abs({_CORNER_SIDES}) < 4))"""


def _tile_edges_cte(name: str, key: str) -> str:
    return f"""tile_edges AS (
    SELECT tile_id, {key}, x1, y1, x2, y2
    FROM tiles JOIN {name}_boxes USING (plane) JOIN {name}_edges USING ({key}, plane)
    WHERE west <= xmax AND east >= xmin AND south <= ymax AND north >= ymin
        AND least(y1, y2) <= ymax AND greatest(y1, y2) >= ymin)"""


def _inside_ctes(name: str, key: str) -> str:
    return f"""{_tile_edges_cte(name, key)},
inside AS (
    SELECT tile_id, pixel, {key} FROM pixels JOIN tile_edges e USING (tile_id)
    WHERE {crosses_right_of("x", "y")} GROUP BY ALL HAVING count(*) % 2 = 1)"""


INSIDE_FIELDS = f"{FIELDS},\n{_inside_ctes('fields', 'feature_id')}"
INSIDE_ZONES = f"{ZONES},\n{_inside_ctes('zones', 'zone_id')}"

CONTACTS = f"""contacts AS (
    SELECT tile_id, feature_id FROM tiles JOIN tile_edges e USING (tile_id)
    GROUP BY ALL HAVING {INTERSECTS_RECTANGLE})"""

LABELLED = f"""{ALL_TILES},\n{PIXELS},\n{INSIDE_FIELDS},
labelled AS (
    SELECT pixels.*, feature_id, class_code AS label
    FROM inside JOIN pixels USING (tile_id, pixel) JOIN fields USING (feature_id)
    WHERE is_valid AND class_code IN (0, 1))"""

WORDS = r"""words AS (
    SELECT coalesce(source, '') AS source, unnest(string_split(line, ' ')) AS word
    FROM (SELECT source, unnest(regexp_split_to_array(
                     regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
          FROM documents WHERE text != ''))"""
