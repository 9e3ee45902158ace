"""Vectorisation of pixel patches into simplified polygons with holes.

An outline is built from its *corners*. Traversing a pixel's boundary with the interior on the left,
each horizontal edge gets weight 1 at its start and -1 at its end. Summed over a set of pixels, the
weights cancel everywhere except at the corners of the combined outline. A plain aggregation
therefore dissolves all tile borders, and each task receives only the vertices it needs to trace.

Simplification replaces stair-step edges with diagonals. It never moves a boundary across a pixel
centre, so rasterising an outline reproduces its patch exactly and rings never cross.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cropweave.functions import arrays, crs, geometry, pixels
from cropweave.functions.common import computed_once, let, struct
from cropweave.functions.projections import to_lon_lat
from cropweave.operators.materialize import checkpoint_frame, prepare_join_side
from cropweave.operators.patches import BOTTOM, FIRST_PIXEL, TOP, find_patch_pieces
from cropweave.operators.reprojection import systems_in_use
from cropweave.schema import EXTENT_COLUMNS, POLYGONS_TYPE, SCENE_KEY

# A part consists of the pixels of a patch that share a CRS and resolution.
_PART_KEY = ["patch", "lattice"]
_CORNERS_PER_STEP = 500_000


def trace_patch_outlines(
    tiles: DataFrame, crs_definitions: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the first pixel, name, ``n_pixels`` and ``geometry`` of each soy patch of any size.

    The geometry is in lon/lat, with outer rings anticlockwise and holes clockwise. It is a
    multipolygon if the patch's tiles differ in CRS or are not spatially adjacent. If some tiles
    cannot be reprojected, ``problem`` gives the reason; if none can, the geometry is null.
    """
    pieces = (
        find_patch_pieces(tiles, keep=["crs", *EXTENT_COLUMNS], whole_outline=True)
        .selectExpr(
            "*", f"{pixels.PIXEL_WIDTH} AS step_x", f"{pixels.PIXEL_HEIGHT} AS step_y"
        )
        .selectExpr(
            "*",
            f"xxhash64({crs.normalise_crs()}, float(step_x), float(step_y)) AS lattice",
        )
    )
    first_pixel = F.struct(*FIRST_PIXEL).alias("first")
    parts = pieces.groupBy(*SCENE_KEY, *_PART_KEY).agg(
        F.min(F.struct(first_pixel, "crs", "xmin", "ymax", "step_x", "step_y")).alias(
            "origin"
        ),
        expr("sum(n_pixels) AS n_pixels"),
    )
    parts = checkpoint_frame(
        parts.select(*SCENE_KEY, *_PART_KEY, "n_pixels", "origin.*")
    )
    traced_schema = f"patch bigint, lattice bigint, polygons {POLYGONS_TYPE}"
    traced = parts.join(
        _corners_by_part(pieces, parts).mapInArrow(_trace_parts, traced_schema),
        _PART_KEY,
    )

    systems = systems_in_use(parts, crs_definitions)

    def pixel_to_lon_lat(point: str) -> str:
        coords_sql = struct(
            x=f"xmin + {point}.x * step_x", y=f"ymax - {point}.y * step_y"
        )
        return let("place", coords_sql, to_lon_lat("place", systems.methods))

    has_null_vertex_sql = (
        f"exists({geometry.vertices('drawn')}, point -> point IS NULL)"
    )
    lon_lat_sql = geometry.map_polygons("polygons", pixel_to_lon_lat)
    polygons_sql = let("drawn", lon_lat_sql, f"if({has_null_vertex_sql}, NULL, drawn)")
    reprojected = systems.add_to(traced).selectExpr(
        "*", computed_once(located=polygons_sql)
    )
    collect_parts_sql = (
        "collect_list(struct(first, located)) FILTER (WHERE located IS NOT NULL)"
    )
    problem_sql = (
        "coalesce(problem, 'The tiles lie off the map of their coordinate system')"
    )
    patches = reprojected.groupBy(*SCENE_KEY, "patch").agg(
        expr("min(first) AS first"),
        expr("sum(n_pixels) AS n_pixels"),
        expr(f"flatten(sort_array({collect_parts_sql}).located) AS polygons"),
        expr(f"min({problem_sql}) FILTER (WHERE located IS NULL) AS problem"),
    )
    name_columns_sql = ", ".join(
        [*SCENE_KEY, *(f"first.{index}" for index in FIRST_PIXEL)]
    )
    type_sql = "CASE WHEN size(polygons) = 1 THEN 'Polygon' WHEN size(polygons) > 1 THEN 'MultiPolygon'"
    geometry_sql = struct(type=f"{type_sql} END", polygons="polygons")
    return patches.selectExpr(
        *SCENE_KEY,
        "first.*",
        f"concat_ws('/', {name_columns_sql}) AS patch",
        "n_pixels",
        f"if(size(polygons) > 0, {geometry_sql}, NULL) AS geometry",
        "problem",
    )


def _corners_by_part(pieces: DataFrame, parts: DataFrame) -> DataFrame:
    """Compute each part's ``corners`` as pixel offsets from the top left of its first tile."""
    origins = prepare_join_side(
        parts.selectExpr(*_PART_KEY, "struct(xmin, ymax, step_x, step_y) AS origin")
    )
    x_offset_sql = "bigint(rint((xmin - origin.xmin) / origin.step_x))"
    y_offset_sql = "bigint(rint((origin.ymax - ymax) / origin.step_y))"
    return (
        pieces.join(origins, _PART_KEY)
        .selectExpr("*", "explode(sides) AS code")
        .filter(f"code % 4 IN ({BOTTOM}, {TOP})")
        .selectExpr(
            *_PART_KEY,
            f"{x_offset_sql} + code DIV 4 % n_cols AS x",
            f"{y_offset_sql} + code DIV 4 DIV n_cols + int(code % 4 = {BOTTOM}) AS y",
            f"if(code % 4 = {BOTTOM}, 1, -1) AS weight",
        )
        .selectExpr(
            *_PART_KEY, "y", "stack(2, x, weight, x + 1, -weight) AS (x, weight)"
        )
        .groupBy(*_PART_KEY, "y", "x")
        .agg(expr("sum(weight) AS weight"))
        .filter("weight != 0")
        .groupBy(*_PART_KEY)
        .agg(expr("sort_array(collect_list(struct(y, x, weight))) AS corners"))
    )


def _trace_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in arrays.split_batch(
            batch, arrays.lengths(batch["corners"]), _CORNERS_PER_STEP
        ):
            yield parts.drop_columns("corners").append_column(
                "polygons", _trace_polygons(parts["corners"])
            )


def _trace_polygons(corners: pa.ListArray) -> pa.Array:
    """Build polygons, in pixel coordinates, from each sorted list of corners."""
    *coords, weight = (column.to_numpy() for column in corners.flatten().flatten())
    columns = (arrays.owners(arrays.lengths(corners)), *coords, np.sign(weight))
    part_ids, y, x, sign = (np.repeat(column, np.abs(weight)) for column in columns)
    # Consecutive corners pair up within each row and each column. Where pixels touch only at a
    # point, it counts as two corners, ordered so that the ring turns right and stays simple.
    by_column = np.lexsort(
        (sign * arrays.positions_within(np.abs(weight)), y, x, part_ids)
    )
    successors = np.empty(len(x), np.int64)
    successors[sign > 0] = np.flatnonzero(sign < 0)
    successors[by_column[sign[by_column] < 0]] = by_column[sign[by_column] > 0]

    order, ring_ids = _traverse_rings(successors.tolist())
    points = np.column_stack((x, y))[order].astype(float)
    ring_to_part = part_ids[order][arrays.group_starts(ring_ids)]
    return _assemble_polygons(
        *_simplify(points, ring_ids),
        _find_outer_rings(points, ring_ids, ring_to_part),
        ring_to_part,
    )


def _traverse_rings(successors: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the corner indices in traversal order and the ring ID of each."""
    order, ends = [], [0]
    for corner in range(len(successors)):
        while successors[corner] >= 0:
            order.append(corner)
            successors[corner], corner = -1, successors[corner]
        if len(order) > ends[-1]:
            ends.append(len(order))
    return np.array(order), arrays.owners(np.diff(ends))


def _find_outer_rings(
    points: np.ndarray, ring_ids: np.ndarray, ring_to_part: np.ndarray
) -> np.ndarray:
    """Map each hole to its smallest enclosing outer ring, and each outer ring to itself."""
    x, y = points.T
    next_indices = _ring_neighbours(ring_ids)[1]
    offsets = arrays.offsets(np.bincount(ring_ids))
    area = np.bincount(ring_ids, weights=x[next_indices] * y - x * y[next_indices])
    # A part's first ring is an outer ring, and nearly always its only outer ring.
    first_ring = np.searchsorted(ring_to_part, ring_to_part)
    outer_ids = np.where(area > 0, np.arange(len(area)), first_ring)
    is_multipolygon = np.isin(ring_to_part, ring_to_part[outer_ids != first_ring])
    for candidate in sorted(
        np.flatnonzero(is_multipolygon & (area > 0)), key=lambda r: -area[r]
    ):
        edges = np.arange(offsets[candidate], offsets[candidate + 1])
        for hole in range(
            first_ring[candidate],
            np.searchsorted(first_ring, first_ring[candidate], "right"),
        ):
            hole_x, hole_y = points[offsets[hole]] + 0.5
            crosses_ray = (x[edges] > hole_x) & (
                (y[edges] < hole_y) != (y[next_indices[edges]] < hole_y)
            )
            if area[hole] < 0 and np.count_nonzero(crosses_ray) % 2:
                outer_ids[hole] = candidate
    return outer_ids


def _ring_neighbours(ring_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's previous and next index in its ring. Points must be ordered by ring."""
    offsets = arrays.offsets(np.bincount(ring_ids))
    prev_indices = np.arange(len(ring_ids)) - 1
    next_indices = np.arange(len(ring_ids)) + 1
    prev_indices[offsets[:-1]], next_indices[offsets[1:] - 1] = (
        offsets[1:] - 1,
        offsets[:-1],
    )
    return prev_indices, next_indices


def _turn_directions(points: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    prev_indices, next_indices = _ring_neighbours(ring_ids)
    (in_x, in_y), (out_x, out_y) = (points - points[prev_indices]).T, (
        points[next_indices] - points
    ).T
    return np.sign(in_x * out_y - in_y * out_x)


def _simplify(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace both corners of each one-pixel step with its midpoint, then drop collinear points.

    A segment between two steps also keeps its midpoint, which is collinear if both go the same way.
    """
    prev_indices, next_indices = _ring_neighbours(ring_ids)
    turn = _turn_directions(points, ring_ids)
    is_step = (np.abs(points[next_indices] - points).sum(1) == 1) & (
        turn != turn[next_indices]
    )
    use_midpoint = is_step | (is_step[prev_indices] & is_step[next_indices])
    smoothed = np.where(
        use_midpoint[:, None], (points + points[next_indices]) / 2, points
    )
    candidates = np.flatnonzero(use_midpoint | ~is_step[prev_indices])
    vertex_indices = candidates[
        _turn_directions(smoothed[candidates], ring_ids[candidates]) != 0
    ]
    return smoothed[vertex_indices], ring_ids[vertex_indices]


def _assemble_polygons(
    points: np.ndarray,
    ring_ids: np.ndarray,
    outer_ids: np.ndarray,
    ring_to_part: np.ndarray,
) -> pa.Array:
    """Close the rings, group them into polygons (outer ring first) and group polygons by part."""
    n_points = np.bincount(ring_ids)
    order = np.lexsort((outer_ids != np.arange(len(outer_ids)), outer_ids))
    starts = arrays.offsets(n_points)[order]
    counts = n_points[order]
    positions = arrays.positions_within(counts + 1) % np.repeat(counts, counts + 1)
    x, y = points[np.repeat(starts, counts + 1) + positions].T

    nested = pa.StructArray.from_arrays([x, y], names=["x", "y"])
    polygon_ids, n_rings = np.unique(outer_ids, return_counts=True)
    for sizes in (counts + 1, n_rings, np.bincount(ring_to_part[polygon_ids])):
        nested = pa.ListArray.from_arrays(
            pa.array(arrays.offsets(sizes), pa.int32()), nested
        )
    return nested
