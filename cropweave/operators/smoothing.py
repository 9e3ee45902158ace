"""Remove isolated pixels from a crop map with a majority filter that works across tile borders.

Each tile sends its border pixels to its eight neighbours (a halo exchange). A single shuffle groups
each tile with its halo, so a group never has more than nine rows.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.functions.batches import MISSING, Fields, TileBatch, TileFunction
from cropweave.functions.common import aliased, struct
from cropweave.schema import OTHER, SCENE_KEY, SOY

_NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))
_TILE_COLUMNS = ("tile_id", "n_cols", "n_rows")


def majority_filter(tiles: DataFrame) -> DataFrame:
    """Assign each classified pixel the majority class of its 3x3 neighbourhood.

    ``tiles`` must contain one ``prediction`` class tile per window and interval. Null pixels do not
    vote and stay null. Ties keep the original class. ``n_changed`` counts changed pixels per tile.
    """
    parts = ", ".join(_halo_slice_sql(dy, dx) for dy, dx in _NEIGHBOUR_OFFSETS)
    target_tile = ["bigint(tile_row) - part.down", "bigint(tile_col) - part.across"]
    centre_aggs = {
        name: f"max({name}) FILTER (WHERE part.down = 0 AND part.across = 0)"
        for name in _TILE_COLUMNS
    }
    with_halo = (
        tiles.selectExpr("*", f"explode(array({parts})) AS part")
        .groupBy(*SCENE_KEY, *map(expr, target_tile))
        .agg(*map(expr, aliased(centre_aggs | {"parts": "collect_list(part)"})))
        .filter("tile_id IS NOT NULL")
    )
    vote = TileFunction(
        _majority_vote, ["parts"], "prediction array<int>, n_changed int"
    )
    return vote.add_to(with_halo).select(*_TILE_COLUMNS, "prediction", "n_changed")


def _halo_slice_sql(dy: int, dx: int) -> str:
    """Build SQL for the pixels sent by a tile ``dy`` tiles below and ``dx`` right of its target."""
    row = "n_rows - 1" if dy < 0 else "0"
    start = f"({row}) * n_cols + {'n_cols - 1' if dx < 0 else '0'}"
    if dy:
        cells = f"slice(prediction, {start} + 1, {'1' if dx else 'n_cols'})"
    elif dx:
        cells = f"transform(sequence({start}, n_cols * n_rows - 1, n_cols), at -> prediction[at])"
    else:
        cells = "prediction"
    return struct(down=str(dy), across=str(dx), cells=cells)


def _majority_vote(tiles: TileBatch) -> Fields:
    strides = tiles.widths + 2
    offsets = arrays.offsets(strides * (tiles.heights + 2))
    tile, row, column, classes = _unpack_cells(tiles)
    votes = np.zeros(offsets[-1], np.int8)
    padded_index = offsets[tile] + (row + 1) * strides[tile] + column + 1
    votes[padded_index] = np.select([classes == SOY, classes == OTHER], [1, -1])

    (row, column), stride = tiles.pixel_index(), tiles.spread(strides)
    index = tiles.spread(offsets[:-1]) + (row + 1) * stride + column + 1
    centre = votes[index]
    vote_sum = sum(votes[index + dy * stride + dx] for dy, dx in _NEIGHBOUR_OFFSETS)
    changed = centre * vote_sum < 0
    prediction = np.where((centre > 0) != changed, SOY, OTHER).astype(np.int32)
    return {
        "prediction": tiles.to_tiles(prediction, centre != 0),
        "n_changed": tiles.count(changed),
    }


def _unpack_cells(tiles: TileBatch) -> tuple[np.ndarray, ...]:
    """Return each cell's tile, row, column and class. Halo cells lie just outside the tile."""
    dy, dx, cells = tiles.rows["parts"].flatten().flatten()
    n_cells = arrays.lengths(cells)
    tile = np.repeat(arrays.owners(arrays.lengths(tiles.rows["parts"])), n_cells)
    dy = np.repeat(dy.to_numpy(), n_cells)
    dx = np.repeat(dx.to_numpy(), n_cells)
    width = tiles.widths[tile]
    height = tiles.heights[tile]

    row, column = np.divmod(arrays.positions_within(n_cells), np.where(dx, 1, width))
    in_bounds = row < np.where(dy, 1, height)
    row = np.select([dy < 0, dy > 0], [-1, height], row)
    column = np.select([dx < 0, dx > 0], [-1, width], column)
    return (
        tile[in_bounds],
        row[in_bounds],
        column[in_bounds],
        arrays.flatten(cells, n_cells, MISSING)[in_bounds],
    )
