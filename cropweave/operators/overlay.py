"""Overlay polygons on raster tiles.

Geometry is computed on the distinct tile *grids* only: a window imaged in twelve intervals is
rasterised once, without reading any bands. The result is one *mask* per grid and shape, which
stores the covered pixels run-length encoded. The bands are joined in afterwards, with a broadcast
join if the masks are small and a single shuffle otherwise.

Every function passes all columns of ``shapes`` except ``geometry`` through to the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, xxhash64

from cropweave.functions import crs, geometry
from cropweave.functions.common import computed_once, double, let, struct
from cropweave.functions.runs import rasterise_runs, clip_to_runs, compute_interior_runs
from cropweave.operators.box_join import ShapeIndex, join_boxes_to_shapes
from cropweave.operators.deliveries import (
    DELIVERY_KEY,
    DELIVERY_ORDER,
    greatest_per_key,
)
from cropweave.operators.materialize import prepare_sized_join_side, spread
from cropweave.schema import BANDS, EXTENT_COLUMNS, GRID_COLUMNS

MASKS_PER_LIST = 4096
# Padding in degrees for candidate bounding boxes, so that no pair is lost to floating-point error.
_EPSILON = double(1e-9)
_HAS_PIXELS = "size(runs.start) > 0"


@dataclass(frozen=True)
class Masks:
    """Materialised mask ``rows``, ready to be joined to tiles on the ``key`` columns.

    When the rows are too large to broadcast, their join key hashes usually still fit. The hashes
    are then used to filter out tiles without a mask before the shuffle.
    """

    rows: DataFrame
    key: Sequence[str]
    key_hashes: DataFrame | None = None
    is_broadcast: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str] = GRID_COLUMNS) -> "Masks":
        """Materialise the mask rows and choose a join strategy based on their size."""
        df, can_broadcast = prepare_sized_join_side(df)
        if can_broadcast:
            return cls(df, key, is_broadcast=True)
        hashes, can_broadcast = prepare_sized_join_side(
            df.select(xxhash64(*key).alias("_hash")).distinct()
        )
        return cls(df, key, hashes if can_broadcast else None)

    def sift(self, tiles: DataFrame) -> DataFrame:
        """Pre-filter the tiles with a semi join on ``key_hashes``, if available."""
        if self.key_hashes is None:
            return tiles
        return tiles.join(self.key_hashes, xxhash64(*self.key) == col("_hash"), "semi")

    def join_to(self, tiles: DataFrame, how: str) -> DataFrame:
        """Join the tiles to the mask rows with an inner or semi join."""
        return self.sift(tiles).join(self.rows, list(self.key), how)


def filter_usable_shapes(shapes: DataFrame) -> DataFrame:
    """Return the shapes with a valid geometry."""
    return shapes.filter(geometry.is_valid_geometry())


def to_outlines(shapes: DataFrame) -> DataFrame:
    """Return the valid shapes, replacing ``geometry`` with its rings as ``lines``."""
    # An extra shuffle of every outline is only worthwhile if most cores would otherwise be idle.
    n_cores = shapes.sparkSession.sparkContext.defaultParallelism
    repartitioned = spread(filter_usable_shapes(shapes), enough_files=ceil(n_cores / 2))
    return repartitioned.selectExpr(
        "* EXCEPT (geometry)", f"{geometry.rings()} AS lines"
    )


def index_shapes(shapes: DataFrame) -> ShapeIndex:
    """Validate and index the shapes once, for reuse by :func:`pixel_masks` across tile batches."""
    return ShapeIndex.of(to_outlines(shapes))


def pixel_masks(tiles: DataFrame, shapes: DataFrame | ShapeIndex) -> Masks:
    """Build a mask per grid in a supported CRS and valid shape covering a pixel centre of it."""
    return Masks.of(rasterize(placed_candidates(tiles, shapes)))


def current_masks(tiles: DataFrame, shapes: DataFrame) -> Masks:
    """Like :func:`pixel_masks`, but keyed by the ``tile_id`` of each tile's latest delivery.

    Deduplication and mask matching use only key columns, so a single join then fetches the bands.
    """
    keys = tiles.select(*DELIVERY_KEY, *DELIVERY_ORDER, *GRID_COLUMNS)
    latest = greatest_per_key(keys, DELIVERY_KEY, DELIVERY_ORDER).select(
        "tile_id", *GRID_COLUMNS
    )
    masks = rasterize(placed_candidates(tiles, shapes)).hint("merge")
    return Masks.of(
        latest.join(masks, list(GRID_COLUMNS)).drop(*GRID_COLUMNS), ["tile_id"]
    )


def contact_masks(tiles: DataFrame, shapes: DataFrame, with_runs: bool = True) -> Masks:
    """Build a mask per grid in a supported CRS and valid shape that intersect, even at a point."""
    edges = geometry.edges_in_y_range("lines", "ymin", "ymax")
    intersects = let(
        "edges", edges, geometry.intersects_rectangle("edges", *EXTENT_COLUMNS)
    )
    candidates = compute_interior_runs().add_to(placed_candidates(tiles, shapes))
    matches = candidates.filter(f"{_HAS_PIXELS} OR {intersects}").drop("lines")
    return Masks.of(matches if with_runs else matches.drop("runs"))


def placed_candidates(tiles: DataFrame, shapes: DataFrame | ShapeIndex) -> DataFrame:
    """Join grids in a supported CRS to nearby shapes, reprojecting ``lines`` to the grid's CRS."""
    bounds = crs.lon_lat_bounds()
    bbox = struct(
        xmin=f"{bounds['west']} - {_EPSILON}",
        ymin=f"{bounds['south']} - {_EPSILON}",
        xmax=f"{bounds['east']} + {_EPSILON}",
        ymax=f"{bounds['north']} + {_EPSILON}",
    )
    grids = tiles.filter(crs.is_supported_crs()).select(*GRID_COLUMNS).distinct()
    boxes = grids.selectExpr("*", computed_once(box=bbox))
    is_indexed = isinstance(shapes, ShapeIndex)
    pairs = (
        shapes.join(boxes)
        if is_indexed
        else join_boxes_to_shapes(boxes, to_outlines(shapes))
    )
    reprojected = geometry.map_lines("lines", crs.to_mercator)
    return pairs.withColumn(
        "lines", expr(f"if({crs.is_web_mercator()}, {reprojected}, lines)")
    )


def rasterize(candidates: DataFrame) -> DataFrame:
    """Replace ``lines`` with the ``runs`` of interior pixels, dropping pairs that have none."""
    return compute_interior_runs().add_to(candidates).filter(_HAS_PIXELS).drop("lines")


def filter_covered_tiles(
    tiles: DataFrame, masks: Masks, avoid_shuffle: bool = False
) -> DataFrame:
    """Return each tile that has a mask, once. Use this to skip expensive work on the others.

    With ``avoid_shuffle``, tiles are never shuffled, so the result also includes unmatched tiles
    that only a shuffle could filter out.
    """
    if avoid_shuffle and not masks.is_broadcast:
        return masks.sift(tiles)
    return masks.join_to(tiles, "left_semi")


def join_tiles_to_masks(tiles: DataFrame, masks: Masks) -> DataFrame:
    """Return one row per tile and matching mask."""
    return masks.join_to(tiles, "inner")


def clip_tiles(
    tiles: DataFrame, masks: Masks, keep: Sequence[str], bands: Sequence[str] = BANDS
) -> DataFrame:
    """Return one row per tile and mask, with ``n_inside`` and the bands clipped to the mask.

    Masks are batched into lists before the join, because a direct join would hold one copy of the
    tile per mask in memory at once.
    """
    key = ", ".join(masks.key)
    list_no = f"row_number() OVER (PARTITION BY _key_hash ORDER BY {key}) DIV {MASKS_PER_LIST}"
    mask = F.struct(*masks.rows.drop(*masks.key).columns)
    # With a floating-point key, Spark would shuffle once for the window and again for the groupBy.
    hashed = masks.rows.withColumn("_key_hash", xxhash64(*masks.key))
    numbered = hashed.selectExpr("*", f"{list_no} AS list_no")
    grouped = numbered.groupBy("_key_hash", *masks.key, "list_no")
    batched = Masks.of(grouped.agg(collect_list(mask).alias("masks")), masks.key)
    return clip_to_runs(bands).expand(
        join_tiles_to_masks(tiles, batched), keep, each="masks"
    )


def label_tiles(
    tiles: DataFrame, masks: Masks, value: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per tile and mask, with a ``label`` tile set to ``value`` inside the mask."""
    return rasterise_runs(value).expand(join_tiles_to_masks(tiles, masks), keep)


def explode_runs(masks: DataFrame) -> DataFrame:
    """Explode ``runs`` into one row per run, with its ``start``, ``stop`` and ``row_index``."""
    exploded = masks.selectExpr("*", "posexplode(runs.start) AS (run_no, start)")
    return exploded.selectExpr(
        "* EXCEPT (runs, run_no)",
        "runs.stop[run_no] AS stop",
        "int(start div n_cols) AS row_index",
    )


def explode_run_pixels(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per pixel, adding ``pixel`` and ``column_index``."""
    pixels = runs.selectExpr("*", "explode(sequence(start, stop - 1)) AS pixel")
    return pixels.selectExpr(
        "* EXCEPT (start, stop)", "pixel - row_index * n_cols AS column_index"
    )


def masked_pixels(tiles: DataFrame, masks: Masks) -> DataFrame:
    """Return one row per tile, mask and pixel inside the mask.

    The bands remain arrays, to be read with :func:`cropweave.operators.tiles.read_bands`. Spark
    fuses that read into the same loop and never copies the arrays.
    """
    return explode_run_pixels(explode_runs(join_tiles_to_masks(tiles, masks)))
