"""Scanline rasterisation into run-length encoded masks, and tiles built from those masks.

A run is a half-open range [start, stop) of row-major positions within a single pixel row.
The ``runs`` column is a struct of the sorted arrays ``start`` and ``stop``. A shape needs only a
few runs per row, so a mask's storage and compute cost scale with its perimeter, not its area.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from cropweave.functions import arrays
from cropweave.functions.batches import Fields, TileBatch, TileFunction
from cropweave.schema import EXTENT_COLUMNS, build_columns_ddl


def compute_interior_runs() -> TileFunction:
    """Compute the ``runs`` of pixels whose centres lie inside the shape bounded by ``lines``.

    Uses the even-odd rule: each edge crossing of a row's centre line toggles between outside and
    inside. Every row has an even number of crossings, so their sorted positions pair up into runs.
    """

    def rasterize(tiles: TileBatch) -> Fields:
        start, stop = np.sort(_crossing_positions(tiles)).reshape(-1, 2).T
        start, stop = start[start < stop], stop[start < stop]
        n_runs = np.diff(np.searchsorted(start, tiles.starts), append=len(start))
        offsets = np.repeat(tiles.starts, n_runs)
        bounds = [
            arrays.to_lists((pos - offsets).astype(np.int32), n_runs)
            for pos in (start, stop)
        ]
        return {"runs": pa.StructArray.from_arrays(bounds, names=["start", "stop"])}

    output_schema = "runs struct<start: array<int>, stop: array<int>>"
    return TileFunction(
        rasterize, [*EXTENT_COLUMNS, "lines"], output_schema, cost=_max_crossings
    )


def rasterise_runs(value_col: str) -> TileFunction:
    """Burn an integer column's value into a ``label`` tile within the runs; count ``n_inside``."""

    def burn(tiles: TileBatch) -> Fields:
        inside = _is_inside(tiles)
        label = tiles.to_tiles(tiles.spread(tiles.column(value_col)), inside)
        return {"label": label, "n_inside": tiles.count(inside)}

    return TileFunction(burn, ["runs", value_col], "label array<int>, n_inside int")


def clip_to_runs(bands: Sequence[str]) -> TileFunction:
    """Set nodata and all pixels outside the runs to null in each band; count ``n_inside``."""

    def clip(tiles: TileBatch) -> Fields:
        inside = _is_inside(tiles)
        clipped = {
            b: tiles.to_tiles(tiles.readings(b), inside & tiles.is_valid([b]))
            for b in bands
        }
        return {"n_inside": tiles.count(inside), **clipped}

    output_schema = f"n_inside int, {build_columns_ddl(bands, 'array<int>')}"
    return TileFunction(clip, ["runs", "nodata", *bands], output_schema)


def _is_inside(tiles: TileBatch) -> np.ndarray:
    starts, stops = tiles.rows["runs"].flatten()
    offsets = np.repeat(tiles.starts, arrays.lengths(starts))
    start, stop = (offsets + bounds.flatten().to_numpy() for bounds in (starts, stops))
    return arrays.runs_to_mask(start, stop, tiles.sizes.sum())


def _max_crossings(tiles: TileBatch) -> np.ndarray:
    lines = tiles.rows["lines"]
    point_offsets = arrays.offsets(arrays.lengths(lines.flatten()))
    return np.diff(point_offsets[arrays.offsets(arrays.lengths(lines))]) * tiles.heights


def _crossing_positions(tiles: TileBatch) -> np.ndarray:
    """Return the batch position of the first pixel at or to the right of each crossing.

    Division is only used to find a coordinate's row or column. Ties are then resolved by comparing
    against that pixel's centre, which avoids rounding error.
    """
    xmin, ymin, xmax, ymax = map(tiles.column, EXTENT_COLUMNS)
    pixel_width = (xmax - xmin) / tiles.widths
    pixel_height = (ymax - ymin) / tiles.heights
    lines = tiles.rows["lines"].flatten()
    x, y = (axis.to_numpy() for axis in lines.flatten().flatten())
    line = arrays.owners(arrays.lengths(lines))
    tile = arrays.owners(arrays.lengths(tiles.rows["lines"]))[line]

    row = np.clip(
        (ymax[tile] - y) / pixel_height[tile], 0, tiles.heights[tile] - 1
    ).astype(int)
    rows_above = row + (ymax[tile] - (row + 0.5) * pixel_height[tile] >= y)
    edge = np.flatnonzero((line[:-1] == line[1:]) & (rows_above[:-1] != rows_above[1:]))
    # Interpolate from the lower vertex so adjacent shapes get bit-identical shared-edge crossings.
    downward = y[edge] > y[edge + 1]
    n_crossed = np.abs(rows_above[edge] - rows_above[edge + 1])
    low = np.repeat(edge + downward, n_crossed)
    high = np.repeat(edge + ~downward, n_crossed)

    tile = tile[low]
    row = rows_above[high] + arrays.positions_within(n_crossed)
    scanline_y = ymax[tile] - (row + 0.5) * pixel_height[tile]
    cross_x = x[low] + (scanline_y - y[low]) * (x[high] - x[low]) / (y[high] - y[low])
    col = np.clip(
        (cross_x - xmin[tile]) / pixel_width[tile], 0, tiles.widths[tile] - 1
    ).astype(int)
    columns_left = col + (xmin[tile] + (col + 0.5) * pixel_width[tile] < cross_x)
    return tiles.starts[tile] + row * tiles.widths[tile] + columns_left
