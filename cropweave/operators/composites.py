"""Multi-image operations: mosaics, temporal composites and change detection."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays, crs
from cropweave.functions.batches import MISSING, Fields, TileBatch
from cropweave.operators.deliveries import DELIVERY_ORDER
from cropweave.operators.fragments import BLOCK, Placement, Stack, Stacking
from cropweave.schema import (
    BANDS,
    CLASSES,
    EXTENT_COLUMNS,
    PIXEL_INDEX_COLUMNS,
    REFLECTANCE_BANDS,
    SCENE_KEY,
    WINDOW_KEY,
    build_columns_ddl,
)

_PIXEL_COLUMNS = ("n_cols", "n_rows", "nodata", *BANDS)
_LOCATION_SCHEMA = (
    "cell_name string, tile_col int, tile_row int, row_index int, column_index int"
)

# The latest interval takes precedence, then the latest delivery within that interval.
_LATEST_STACKING = Stacking(
    WINDOW_KEY, ("interval_no", *DELIVERY_ORDER), REFLECTANCE_BANDS, opaque=True
)
_SEASON_STACKING = Stacking(
    WINDOW_KEY, ("interval_no",), REFLECTANCE_BANDS, opaque=False
)

_METRIC_QUANTILES = {"{band}_min": 0, "{band}_median": 0.5, "{band}_max": 1}
SEASON_METRICS = tuple(
    name.format(band=band) for band in REFLECTANCE_BANDS for name in _METRIC_QUANTILES
)


def mosaic(
    tiles: DataFrame, pixels_per_degree: int = 4096, block_size: int = 32
) -> DataFrame:
    """Mosaic the valid pixels of lon/lat tiles into square blocks on a global grid.

    Each interval and grid position uses the latest valid pixel, so older deliveries fill gaps.
    """
    stacking = Stacking(
        ("interval_no",), DELIVERY_ORDER, BANDS, opaque=True, block_size=block_size
    )

    def map_to_global_grid(batch: TileBatch) -> Placement:
        xmin, ymin, xmax, ymax = map(batch.column, EXTENT_COLUMNS)
        row, column = batch.pixel_index()
        lon = batch.spread(xmin) + (column + 0.5) * batch.spread(
            (xmax - xmin) / batch.widths
        )
        lat = batch.spread(ymax) - (row + 0.5) * batch.spread(
            (ymax - ymin) / batch.heights
        )
        grid_row, grid_col = (
            np.floor(d * pixels_per_degree).astype(int) for d in (90 - lat, lon + 180)
        )
        return Placement(batch.is_valid(), grid_row, grid_col)

    def fill_blocks(stack: Stack) -> Fields:
        sizes = np.full(len(stack.block_starts), block_size**2)
        fields = {
            **stack.columns(["interval_no", *BLOCK], stack.block_starts),
            "n_filled": np.bincount(stack.place // block_size**2).astype(np.int32),
        }
        for band in BANDS:
            values = np.full(sizes.sum(), MISSING, np.int32)
            values[stack.place] = stack.values(band)
            fields[band] = arrays.to_lists(values, sizes, values != MISSING)
        return fields

    required_columns = [
        "interval_no",
        *DELIVERY_ORDER,
        *EXTENT_COLUMNS,
        *_PIXEL_COLUMNS,
    ]
    lon_lat_tiles = tiles.filter(crs.is_lon_lat()).select(*required_columns)
    output_schema = f"""{build_columns_ddl(["interval_no", *BLOCK], "bigint")}, n_filled int,
        {build_columns_ddl(BANDS, "array<int>")}"""
    return stacking.reduce(
        stacking.cut(lon_lat_tiles, map_to_global_grid), fill_blocks, output_schema
    )


def median_composite(tiles: DataFrame) -> DataFrame:
    """Compute per-pixel median reflectances over clear observations. Expects current tiles."""
    return _season_quantiles(tiles, {"{band}": 0.5})


def season_metrics(tiles: DataFrame) -> DataFrame:
    """Compute per-pixel ``SEASON_METRICS`` over clear observations. Expects current tiles."""
    return _season_quantiles(tiles, _METRIC_QUANTILES)


def _season_quantiles(tiles: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute ``n_clear`` and each band's ``quantiles``, which are keyed by column name template."""

    def compute_quantiles(stack: Stack) -> Fields:
        _, pixel_indices, n_clear = np.unique(
            stack.place, return_index=True, return_counts=True
        )
        starts = arrays.offsets(n_clear)[:-1]
        fields = {
            **stack.columns(WINDOW_KEY, stack.fragment[pixel_indices]),
            **stack.grid_index(pixel_indices),
            "n_clear": n_clear.astype(np.int32),
        }
        for band in REFLECTANCE_BANDS:
            sorted_values = np.sort(stack.place * 2**16 + stack.values(band)) % 2**16
            for template, quantile in quantiles.items():
                position = starts + quantile * (n_clear - 1)
                neighbours = np.int64([np.floor(position), np.ceil(position)])
                fields[template.format(band=band)] = sorted_values[neighbours].mean(
                    axis=0
                )
        return fields

    names = [
        template.format(band=band)
        for band in REFLECTANCE_BANDS
        for template in quantiles
    ]
    output_schema = (
        f"{_LOCATION_SCHEMA}, n_clear int, {build_columns_ddl(names, 'double')}"
    )
    return _SEASON_STACKING.reduce(
        _pack_season_observations(tiles), compute_quantiles, output_schema
    )


def interpolate_gaps(tiles: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Return each pixel's reflectances for all intervals from its first to last clear observation.

    Intervals without a clear observation are linearly interpolated between the nearest earlier
    and later observations and flagged as ``filled``. Expects current tiles.
    """
    calendar = np.unique(np.int64(intervals))

    def pair_observations(stack: Stack) -> Fields:
        interval_no = stack.rows["interval_no"].to_numpy()[stack.fragment]
        indices = np.lexsort((interval_no, stack.place))
        is_last = np.diff(stack.place[indices], append=-1) != 0
        next_indices = np.where(is_last, indices, np.roll(indices, -1))
        return {
            **stack.columns(WINDOW_KEY, stack.fragment[indices]),
            **stack.grid_index(indices),
            "seen": interval_no[indices],
            "next_seen": interval_no[next_indices] + is_last,
            "first": np.searchsorted(calendar, interval_no[indices]),
            "stop": np.searchsorted(calendar, interval_no[next_indices] + is_last),
            **{band: stack.values(band)[indices] for band in REFLECTANCE_BANDS},
            **{
                f"next_{band}": stack.values(band)[next_indices]
                for band in REFLECTANCE_BANDS
            },
        }

    pair_schema = f"""{_LOCATION_SCHEMA}, {build_columns_ddl(["seen", "next_seen", "first", "stop"], "bigint")},
        {build_columns_ddl([*REFLECTANCE_BANDS, *(f"next_{band}" for band in REFLECTANCE_BANDS)], "int")}"""
    intervals_sql = f"CAST(array({', '.join(map(str, calendar))}) AS array<bigint>)"
    weight_sql = "double(interval_no - seen) / (next_seen - seen)"
    return (
        _SEASON_STACKING.reduce(
            _pack_season_observations(tiles), pair_observations, pair_schema
        )
        .filter("first < stop")
        .selectExpr("*", "explode(sequence(int(first), int(stop) - 1)) AS position")
        .selectExpr("*", f"{intervals_sql}[position] AS interval_no")
        .selectExpr(
            *WINDOW_KEY,
            *PIXEL_INDEX_COLUMNS,
            "interval_no",
            "interval_no != seen AS filled",
            *(
                f"{band} + (next_{band} - {band}) * {weight_sql} AS {band}"
                for band in REFLECTANCE_BANDS
            ),
        )
    )


def _pack_season_observations(tiles: DataFrame) -> DataFrame:
    return _SEASON_STACKING.cut(
        tiles.select(*WINDOW_KEY, "interval_no", *_PIXEL_COLUMNS),
        _clear_pixel_placement,
    )


def count_class_transitions(tiles: DataFrame) -> DataFrame:
    """Count class transitions per scene, comparing each pixel with its previous valid prediction.

    Expects current tiles with a class raster in the ``prediction`` column.
    """
    stacking = Stacking(WINDOW_KEY, ("interval_no",), ("prediction",), opaque=False)

    def locate_classified_pixels(batch: TileBatch) -> Placement:
        return Placement(batch.is_valid(["prediction"]), *batch.pixel_index())

    def count_transitions(stack: Stack) -> Fields:
        newest_first = np.argsort(stack.place, kind="stable")
        is_same_location = np.diff(stack.place[newest_first]) == 0
        later = newest_first[:-1][is_same_location]
        earlier = newest_first[1:][is_same_location]
        classes = stack.values("prediction")
        shape = (stack.rows.num_rows, len(CLASSES), len(CLASSES))
        transitions = (stack.fragment[later], classes[earlier], classes[later])
        counts = np.bincount(np.ravel_multi_index(transitions, shape))
        fragment, from_class, to_class = np.unravel_index(np.flatnonzero(counts), shape)
        return {
            **stack.columns(SCENE_KEY, fragment),
            "from_class": from_class.astype(np.int32),
            "to_class": to_class.astype(np.int32),
            "n": counts[counts > 0],
        }

    predictions = tiles.select(
        *WINDOW_KEY, "interval_no", "n_cols", "n_rows", "prediction"
    )
    counts_schema = (
        "cell_name string, interval_no bigint, from_class int, to_class int, n bigint"
    )
    partial_counts = stacking.reduce(
        stacking.cut(predictions, locate_classified_pixels),
        count_transitions,
        counts_schema,
    )
    return partial_counts.groupBy(*SCENE_KEY, "from_class", "to_class").agg(
        expr("sum(n) AS n_pixels")
    )


def pack_clear_observations(tiles: DataFrame) -> DataFrame:
    """Pack the clear pixels of any deliveries into fragments for incremental storage."""
    return _LATEST_STACKING.cut(
        tiles.select(*WINDOW_KEY, *_LATEST_STACKING.order, *_PIXEL_COLUMNS),
        _clear_pixel_placement,
    )


def drop_outdated(observations: DataFrame) -> DataFrame:
    """Drop superseded pixels from the output of :func:`pack_clear_observations`."""
    return _LATEST_STACKING.flatten(observations)


def get_latest_pixels(observations: DataFrame) -> DataFrame:
    """Return each pixel's latest delivery and reflectances from :func:`pack_clear_observations`."""

    def unpack(stack: Stack) -> Fields:
        return {
            **stack.columns(WINDOW_KEY, stack.fragment),
            **stack.grid_index(slice(None)),
            **stack.columns(["interval_no", "tile_id"], stack.fragment),
            **{band: stack.values(band) for band in REFLECTANCE_BANDS},
        }

    output_schema = f"{_LOCATION_SCHEMA}, interval_no bigint, tile_id bigint, {build_columns_ddl(REFLECTANCE_BANDS, 'int')}"
    return _LATEST_STACKING.reduce(observations, unpack, output_schema)


def _clear_pixel_placement(batch: TileBatch) -> Placement:
    return Placement(batch.is_clear(), *batch.pixel_index())
