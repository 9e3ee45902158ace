"""Intersection tests between two groups of geometries that avoid comparing every pair.

Edges are rows of ``x1, y1, x2, y2`` with ``y1 <= y2``. The exact predicates use the same arithmetic
as :mod:`cropweave.functions.geometry`, so their results always match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cropweave.functions import arrays

_FEW_PAIRS = 4096
# Margin in degrees that allows for floating-point error when pruning candidate edges.
_TOLERANCE = 1e-11


class Group(NamedTuple):
    """Geometries stored as ``edges``, each edge's geometry index (``owns``) and a point per ring."""

    edges: np.ndarray
    owns: np.ndarray
    ring_points: np.ndarray

    @classmethod
    def of(cls, geometries: pa.Array) -> "Group":
        """Build a group from geometries, each given as a list of closed rings."""
        ring_sizes = arrays.lengths(geometries.flatten())
        points = np.column_stack(
            [axis.to_numpy() for axis in geometries.flatten().flatten().flatten()]
        )
        ring_ids = arrays.owners(ring_sizes)
        edge_starts = np.flatnonzero(ring_ids[1:] == ring_ids[:-1])
        geometry_ids = arrays.owners(arrays.lengths(geometries))[ring_ids[edge_starts]]
        ring_starts = arrays.offsets(ring_sizes)[:-1]
        return cls(
            _edges(points[edge_starts], points[edge_starts + 1]),
            geometry_ids,
            points[ring_starts],
        )

    def meets(self, other: "Group") -> bool:
        """Check whether any geometry in this group intersects one in ``other``.

        Two geometries intersect if and only if their edges do or one contains a ring of the other.
        """
        return (
            _any_edges_intersect(self.edges, other.edges)
            or self._holds_any(other.ring_points)
            or other._holds_any(self.ring_points)
        )

    def _holds_any(self, points: np.ndarray) -> bool:
        """Check whether any geometry contains any of the points.

        Points not separated by an edge lie in the same geometries, so testing one is enough.
        """
        stack = [points]
        while stack:
            subset = stack.pop()
            if self._holds(*subset[0]):
                return True
            if np.ptp(subset, axis=0).any() and _any_edges_intersect(
                _edges(subset, subset[:1]), self.edges
            ):
                stack += _bisect_rows(subset)
        return False

    def _holds(self, x: float, y: float) -> bool:
        spans_y = (self.edges[:, 1] <= y) & (y < self.edges[:, 3])
        x1, y1, x2, y2 = self.edges[spans_y].T
        crosses_ray = x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        return bool((np.bincount(self.owns[spans_y][crosses_ray]) % 2).any())


def _edges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    is_upward = starts[:, 1:] <= ends[:, 1:]
    return np.hstack(
        (np.where(is_upward, starts, ends), np.where(is_upward, ends, starts))
    )


def _any_edges_intersect(left_edges: np.ndarray, right_edges: np.ndarray) -> bool:
    """Check whether any edge in one set intersects an edge in the other.

    Bisect the sets until they are clearly disjoint or small enough to compare pairwise.
    """
    stack = [(left_edges, right_edges)]
    while stack:
        left_edges, right_edges = stack.pop()
        left_edges = _filter_candidate_edges(left_edges, right_edges)
        smaller, larger = sorted(
            (left_edges, _filter_candidate_edges(right_edges, left_edges)), key=len
        )
        if len(smaller) * len(larger) > _FEW_PAIRS:
            stack += [(smaller, half) for half in _bisect_rows(larger)]
        elif (_straddles(smaller, larger) & _straddles(larger, smaller).T).any():
            return True
    return False


def _bisect_rows(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows at the midpoint of the column with the largest range.

    If all rows are identical, deduplicate them to a single row.
    """
    values = rows[:, np.ptp(rows, axis=0).argmax()]
    is_low = (values <= (values.min() + values.max()) / 2) & (values < values.max())
    return [rows[is_low], rows[~is_low]] if is_low.any() else [rows[:1]]


def _filter_candidate_edges(edges: np.ndarray, other_edges: np.ndarray) -> np.ndarray:
    """Prune edges that cannot intersect ``other_edges`` using a separating axis test.

    The axes tested are x, y and the normal of the first edge in ``other_edges``.
    """
    if not len(other_edges):
        return edges[:0]
    x1, y1, x2, y2 = other_edges[0]
    angle = np.arctan2(y2 - y1, x2 - x1)
    for axis_x, axis_y in ((1, 0), (0, 1), (-np.sin(angle), np.cos(angle))):
        proj, other_proj = (
            axis_x * rows[:, 0::2] + axis_y * rows[:, 1::2]
            for rows in (edges, other_edges)
        )
        low = np.minimum(*proj.T)
        high = np.maximum(*proj.T)
        edges = edges[
            (low <= other_proj.max() + _TOLERANCE)
            & (high >= other_proj.min() - _TOLERANCE)
        ]
    return edges


def _straddles(lines: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Check, for each (line, edge) pair, whether the edge straddles or touches the line.

    Edges entirely below or to the left of the line segment's bounding box are excluded.
    """
    (x1, y1, x2, y2), (u1, v1, u2, v2) = lines.T[:, :, None], edges.T
    start_side, end_side = (
        (x2 - x1) * (v - y1) - (y2 - y1) * (u - x1) for u, v in ((u1, v1), (u2, v2))
    )
    may_overlap = (y1 <= v2) & (np.minimum(x1, x2) <= np.maximum(u1, u2))
    return (
        may_overlap
        & (np.minimum(start_side, end_side) <= 0)
        & (np.maximum(start_side, end_side) >= 0)
    )
