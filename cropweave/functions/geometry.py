"""Planar geometry on nested arrays: validity, envelopes, containment and intersection.

* A *box* is a struct of ``xmin, ymin, xmax, ymax`` with inclusive bounds.
* *Lines* are an array of arrays of points: a geometry's rings, or parts of them.
* An *edge* is a struct of ``x1, y1, x2, y2`` with ``y1 <= y2``. Normalising the direction gives
  adjacent polygons bit-identical results along a shared boundary, so no point is assigned to both.

Containment uses the even-odd rule over all rings, so holes and winding order need no special case.
"""

from collections.abc import Callable

from cropweave.functions.common import let, struct
from cropweave.functions.crs import MAX_LATITUDE

TILE_BOX = struct(xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax")


def invalid_reason(geometry: str = "geometry") -> str:
    """Return the validation error ('no_geometry', 'bad_point' or 'bad_ring'), or null if valid."""
    polygons = f"{geometry}.polygons"
    return f"""CASE
        WHEN ({geometry}.type IN ('Polygon', 'MultiPolygon') AND size({polygons}) > 0
              AND forall({polygons}, polygon -> size(polygon) > 0)) IS NOT TRUE
            THEN 'no_geometry'
        WHEN exists(flatten({polygons}), ring -> exists(ring,
                point -> (abs(point.x) <= 180 AND abs(point.y) <= {MAX_LATITUDE}) IS NOT TRUE))
            THEN 'bad_point'
        WHEN exists(flatten({polygons}),
                ring -> (size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)) IS NOT TRUE)
            THEN 'bad_ring'
        END"""


def is_valid_geometry(geometry: str = "geometry") -> str:
    """Check for a polygon or multipolygon with closed rings and in-range lon/lat coordinates."""
    return f"({invalid_reason(geometry)}) IS NULL"


def rings(polygons: str = "geometry.polygons") -> str:
    """Flatten polygons into an array of rings."""
    return f"flatten({polygons})"


def vertices(polygons: str = "geometry.polygons") -> str:
    """Flatten polygons into an array of vertices."""
    return f"flatten({rings(polygons)})"


def map_lines(lines: str, transform_fn: Callable[[str], str]) -> str:
    """Apply ``transform_fn`` to every point of the lines."""
    return (
        f"transform({lines}, line -> transform(line, point -> {transform_fn('point')}))"
    )


def map_polygons(polygons: str, transform_fn: Callable[[str], str]) -> str:
    """Apply ``transform_fn`` to every point, preserving the order of polygons, rings and points."""
    return f"transform({polygons}, polygon -> {map_lines('polygon', transform_fn)})"


def envelope(points: str) -> str:
    """Return the bounding box of an array of points."""
    box = struct(
        xmin="array_min(bounded.x)",
        ymin="array_min(bounded.y)",
        xmax="array_max(bounded.x)",
        ymax="array_max(bounded.y)",
    )
    return let("bounded", points, box)


def longer_side(box: str) -> str:
    """Return the greater of a box's width and height."""
    return f"greatest({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin)"


def rectangle_corners(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return an array of a rectangle's four corners."""
    return f"array({', '.join(struct(x=x, y=y) for x in (xmin, xmax) for y in (ymin, ymax))})"


def rectangle_ring(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return a rectangle as a closed ring, anticlockwise from the south-west corner."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    return f"array({', '.join(struct(x=x, y=y) for x, y in corners)})"


def boxes_intersect(box_a: str, box_b: str) -> str:
    """Check whether two boxes intersect, including at their boundaries."""
    return f"""({box_a}.xmin <= {box_b}.xmax AND {box_b}.xmin <= {box_a}.xmax
        AND {box_a}.ymin <= {box_b}.ymax AND {box_b}.ymin <= {box_a}.ymax)"""


def box_intersection(*boxes: str) -> str:
    """Return the intersection of all the boxes."""

    def combine_bounds(sql_func: str, field: str) -> str:
        return f"{sql_func}({', '.join(f'{box}.{field}' for box in boxes)})"

    return struct(
        xmin=combine_bounds("greatest", "xmin"),
        ymin=combine_bounds("greatest", "ymin"),
        xmax=combine_bounds("least", "xmax"),
        ymax=combine_bounds("least", "ymax"),
    )


def edges_in_y_range(lines: str, ymin: str, ymax: str) -> str:
    """Return the edges overlapping a y range. Other edges cannot affect results in that range."""
    forward_edge = struct(x1="a.x", y1="a.y", x2="b.x", y2="b.y")
    reversed_edge = struct(x1="b.x", y1="b.y", x2="a.x", y2="a.y")
    return f"""flatten(transform({lines}, line -> array_compact(zip_with(
        slice(line, 1, size(line) - 1), slice(line, 2, size(line) - 1),
        (a, b) -> if(a.y <= b.y,
                     if(a.y <= {ymax} AND b.y >= {ymin}, {forward_edge}, NULL),
                     if(b.y <= {ymax} AND a.y >= {ymin}, {reversed_edge}, NULL))))))"""


def crosses_y(edge: str, y: str) -> str:
    """Check whether the edge crosses the scanline at ``y``, excluding its upper endpoint."""
    return f"({edge}.y1 <= {y} AND {y} < {edge}.y2)"


def crossing_x(edge: str, y: str) -> str:
    """Return the x coordinate where an edge spanning ``y`` crosses that scanline."""
    return f"({edge}.x1 + ({y} - {edge}.y1) * ({edge}.x2 - {edge}.x1) / ({edge}.y2 - {edge}.y1))"


def contains_point(edges: str, x: str, y: str) -> str:
    """Test containment by ray casting: an odd number of edges cross strictly right of the point."""
    crosses_ray = f"if({crosses_y('edge', y)}, {x} < {crossing_x('edge', y)}, false)"
    return f"(size(filter({edges}, edge -> {crosses_ray})) & 1) = 1"


def _orientation(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive left of the edge's line, negative right of it, 0 on it."""
    return f"""(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)
        - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"""


def _straddle(edge: str, points: list[tuple[str, str]]) -> str:
    """Check that the points do not all lie strictly on one side of the edge's line."""
    orientations = ", ".join(_orientation(edge, x, y) for x, y in points)
    return f"(least({orientations}) <= 0 AND greatest({orientations}) >= 0)"


def _overlaps_x(edge: str, xmin: str, xmax: str) -> str:
    return f"(least({edge}.x1, {edge}.x2) <= {xmax} AND greatest({edge}.x1, {edge}.x2) >= {xmin})"


def intersects_rectangle(edges: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Check whether a geometry intersects a rectangle, given its edges between ymin and ymax.

    If no edge intersects the rectangle, it is entirely inside or outside the geometry, so testing
    one corner is enough.
    """
    corners = [(x, y) for x in (xmin, xmax) for y in (ymin, ymax)]
    edge_intersects = (
        f"{_overlaps_x('edge', xmin, xmax)} AND {_straddle('edge', corners)}"
    )
    return f"(exists({edges}, edge -> {edge_intersects}) OR {contains_point(edges, xmin, ymin)})"


def _edges_intersect(edge_a: str, edge_b: str) -> str:
    def get_endpoints(edge: str) -> list[tuple[str, str]]:
        return [(f"{edge}.x1", f"{edge}.y1"), (f"{edge}.x2", f"{edge}.y2")]

    xmin, xmax = (
        f"{sql_func}({edge_b}.x1, {edge_b}.x2)" for sql_func in ("least", "greatest")
    )
    return f"""({edge_a}.y1 <= {edge_b}.y2 AND {edge_b}.y1 <= {edge_a}.y2
        AND {_overlaps_x(edge_a, xmin, xmax)}
        AND {_straddle(edge_a, get_endpoints(edge_b))} AND {_straddle(edge_b, get_endpoints(edge_a))})"""


def shapes_intersect(lines: str, other_lines: str, box: str) -> str:
    """Test two geometries for intersection, limiting the search to ``box``.

    Two geometries intersect if and only if their edges do or one contains a ring of the other.
    For a complete test, OR the results over a set of boxes covering their envelopes' intersection.
    """

    def any_line_starts_inside(inner_lines: str, outer_edges: str) -> str:
        x, y = "line[0].x", "line[0].y"
        return f"""exists({inner_lines}, line ->
            {x} >= {box}.xmin AND {x} <= {box}.xmax AND {y} >= {box}.ymin AND {y} <= {box}.ymax
            AND {contains_point(outer_edges, x, y)})"""

    def filter_by_x_range(edges: str) -> str:
        return f"filter({edges}, edge -> {_overlaps_x('edge', f'{box}.xmin', f'{box}.xmax')})"

    edges_intersect = f"exists({filter_by_x_range('ours')}, one -> exists(rivals, two -> {_edges_intersect('one', 'two')}))"
    predicate = f"""{any_line_starts_inside(lines, 'theirs')} OR {any_line_starts_inside(other_lines, 'ours')}
        OR {let('rivals', filter_by_x_range('theirs'), edges_intersect)}"""
    y_range = (f"{box}.ymin", f"{box}.ymax")
    inner_expr = let("theirs", edges_in_y_range(other_lines, *y_range), predicate)
    return let("ours", edges_in_y_range(lines, *y_range), inner_expr)
