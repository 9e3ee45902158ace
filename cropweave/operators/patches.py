"""Connected-component labelling of soy pixels across tile borders.

Each tile is first split into its local connected components, called *pieces*. Only the pieces and
their pixel sides on the tile border are shuffled and merged into patches.

A pixel side is encoded as ``4 * pixel + side``, with sides numbered anticlockwise from the bottom.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from cropweave.functions import arrays
from cropweave.functions.batches import TileBatch, steps
from cropweave.operators.components import connected_components, label_components
from cropweave.operators.materialize import checkpoint_frame
from cropweave.schema import PIXEL_INDEX_COLUMNS, SCENE_KEY, SOY

BOTTOM, RIGHT, TOP, LEFT = range(4)
FIRST_PIXEL = ("tile_row", "tile_col", *PIXEL_INDEX_COLUMNS)
# Borders are partitioned into blocks of 2^5 by 2^5 tiles, so most patches merge within one task.
_NEIGHBOURHOOD_BITS = 5
_PIECE_SCHEMA = "row_index int, column_index int, n_pixels bigint, sides array<int>"


def find_patch_pieces(
    tiles: DataFrame, keep: Sequence[str] = (), whole_outline: bool = False
) -> DataFrame:
    """Return one row per piece: its tile, first pixel, ``n_pixels``, ``sides`` and ``patch`` id.

    ``tiles`` must contain one ``prediction`` class tile per window and interval. Soy pixels in a
    scene are connected if they share a side (4-connectivity). ``sides`` lists the pixel sides on
    the tile border or, with ``whole_outline``, on the piece's entire boundary.
    """

    def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_pieces(batch, whole_outline) for batch in steps(batches))

    tile_columns = [*SCENE_KEY, "tile_row", "tile_col", "n_cols", "n_rows", *keep]
    schema = StructType(
        [*tiles.select(*tile_columns).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    extracted = tiles.select(*tile_columns, "prediction").mapInArrow(
        find_pieces, schema
    )
    pieces = checkpoint_frame(
        extracted.withColumn("piece", monotonically_increasing_id())
    )
    patches = connected_components(_link_adjacent_pieces(pieces)).toDF("piece", "patch")
    return pieces.join(patches, "piece", "left").selectExpr(
        "* EXCEPT (piece, patch)", "coalesce(patch, piece) AS patch"
    )


def summarise_patches(pieces: DataFrame) -> DataFrame:
    """Return one row per patch: its scene, first pixel, ``n_pixels`` and ``n_tiles``."""
    patches = pieces.groupBy(*SCENE_KEY, "patch").agg(
        F.min(struct(*FIRST_PIXEL)).alias("first"),
        expr("sum(n_pixels) AS n_pixels"),
        expr("count(DISTINCT tile_row, tile_col) AS n_tiles"),
    )
    return patches.select(*SCENE_KEY, "first.*", "n_pixels", "n_tiles")


def _link_adjacent_pieces(pieces: DataFrame) -> DataFrame:
    """Return graph edges between pieces on opposite sides of the same tile border segment."""
    on_border = f"""CASE side WHEN {BOTTOM} THEN y = n_rows - 1 WHEN {RIGHT} THEN x = n_cols - 1
        WHEN {TOP} THEN y = 0 ELSE x = 0 END"""
    is_vertical = f"side IN ({LEFT}, {RIGHT})"
    segments = (
        pieces.selectExpr("*", "explode(sides) AS code")
        .selectExpr(
            "*",
            "code % 4 AS side",
            "code div 4 div n_cols AS y",
            "code div 4 % n_cols AS x",
        )
        .filter(on_border)
        .selectExpr(
            *SCENE_KEY,
            f"bigint(tile_col) + int(side = {RIGHT}) AS border_col",
            f"bigint(tile_row) + int(side = {BOTTOM}) AS border_row",
            f"if({is_vertical}, -1 - y, x) AS along",
            "piece",
        )
    )
    block = [
        f"shiftright({name}, {_NEIGHBOURHOOD_BITS})"
        for name in ("border_col", "border_row")
    ]
    return (
        segments.selectExpr(
            "*", f"xxhash64({', '.join([*SCENE_KEY, *block])}) AS neighbourhood"
        )
        .repartition("neighbourhood")
        .groupBy("neighbourhood", *SCENE_KEY, "border_col", "border_row", "along")
        .agg(expr("min(piece) AS a"), expr("max(piece) AS b"))
        .filter("a != b")
        .select("neighbourhood", "a", "b")
        .distinct()
    )


def _extract_pieces(tiles: TileBatch, whole_outline: bool) -> pa.RecordBatch:
    is_soy = tiles.readings("prediction") == SOY
    positions = np.flatnonzero(is_soy)
    tile = arrays.owners(tiles.sizes)[positions]
    pixel = positions - tiles.starts[tile]
    width = tiles.widths[tile]
    height = tiles.heights[tile]
    row, column = np.divmod(pixel, width)

    on_border = np.stack(
        [row == height - 1, column == width - 1, row == 0, column == 0], 1
    )
    neighbours = np.stack(
        [positions + width, positions + 1, positions - width, positions - 1], 1
    )
    is_connected = ~on_border & is_soy.take(neighbours, mode="clip")
    node, side = np.nonzero(is_connected[:, :TOP])
    node_ids = np.cumsum(is_soy) - 1
    root = label_components(len(positions), node, node_ids[neighbours[node, side]])
    first_node, piece, n_pixels = np.unique(
        root, return_inverse=True, return_counts=True
    )

    node, side = np.nonzero(~is_connected if whole_outline else on_border)
    side_codes = (4 * pixel[node] + side)[np.argsort(piece[node], kind="stable")]
    n_sides = np.bincount(piece[node], minlength=len(first_node))
    return (
        tiles.rows.drop_columns("prediction")
        .take(tile[first_node])
        .append_column("row_index", pa.array(row[first_node], pa.int32()))
        .append_column("column_index", pa.array(column[first_node], pa.int32()))
        .append_column("n_pixels", pa.array(n_pixels, pa.int64()))
        .append_column("sides", arrays.to_lists(side_codes.astype(np.int32), n_sides))
    )
