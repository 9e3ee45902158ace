"""Conversions between tiles and pixel rows, and map algebra on whole tiles."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import StructType

from cropweave.functions import algebra, crs, pixels
from cropweave.functions.batches import apply_tile_functions
from cropweave.functions.common import aliased, computed_once
from cropweave.schema import BANDS, PIXEL_INDEX_COLUMNS, build_columns_ddl


def tile_pixels(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per pixel, adding ``pixel``, ``row_index`` and ``column_index``.

    The bands remain arrays, to be read with :func:`read_bands`. Spark fuses that read into the same
    loop and scans only the bands that are used.
    """
    return tiles.selectExpr(
        "*", "explode(sequence(0, n_cols * n_rows - 1)) AS pixel"
    ).selectExpr(
        "*", "int(pixel div n_cols) AS row_index", "pixel % n_cols AS column_index"
    )


def read_bands(
    pixel_rows: DataFrame, keep: Sequence[str], bands: Sequence[str] = BANDS
) -> DataFrame:
    """Select the ``keep`` columns, the pixel index and each band's value (null for nodata)."""
    # Evaluate the array lookups once. Spark would otherwise repeat them in a downstream filter, or
    # move them into a downstream UDF and copy the whole tile for every pixel.
    values = computed_once(**{band: pixels.element(band) for band in bands})
    return pixel_rows.selectExpr(
        *keep, *PIXEL_INDEX_COLUMNS, "nodata AS _mark", values
    ).selectExpr(
        *keep,
        *PIXEL_INDEX_COLUMNS,
        *(f"nullif({band}, _mark) AS {band}" for band in bands),
    )


def explode_tiles(
    tiles: DataFrame, keep: Sequence[str], bands: Sequence[str] = BANDS
) -> DataFrame:
    """Return one row per pixel with a column per band, replacing nodata with null."""
    return read_bands(tile_pixels(tiles), keep, bands)


def valid_pixels(tiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per pixel where no band is nodata, with a column per band."""
    return read_bands(tile_pixels(tiles), keep).filter(pixels.IS_VALID)


def clear_pixels(tiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid pixel of clear land or water, with a column per band."""
    return read_bands(tile_pixels(tiles), keep).filter(pixels.IS_CLEAR)


def drop_nodata(pixel_rows: DataFrame, columns: Sequence[str] = BANDS) -> DataFrame:
    """Drop pixel rows where any of ``columns`` is null or NaN."""
    return pixel_rows.dropna(subset=list(columns))


def assemble_tiles(
    pixel_rows: DataFrame, key: Sequence[str], bands: Sequence[str]
) -> DataFrame:
    """Build one tile per key, with null for missing pixels. The inverse of :func:`explode_tiles`.

    The rows must have ``n_cols``, ``n_rows`` and a pixel index that is unique per key, so a group
    is never larger than its tile. ``n_filled`` counts the input rows of each tile.
    """
    tile_key = [*key, "n_cols", "n_rows"]
    values = ["pixel", *bands]
    exprs = {"pixel": "int(row_index * n_cols + column_index)"} | {
        b: f"int({b})" for b in bands
    }
    partials = _collect_lists_per_batch(
        pixel_rows.selectExpr(*tile_key, *aliased(exprs)), tile_key, values
    )
    grouped = partials.groupBy(*tile_key).agg(
        collect_list(struct(*values)).alias("pieces")
    )
    flattened = grouped.selectExpr(
        *tile_key, *(f"flatten(pieces.{name}) AS {name}" for name in values)
    )
    return algebra.densify("pixel", bands).expand(flattened, key)


def _collect_lists_per_batch(
    df: DataFrame, key: list[str], value_columns: list[str]
) -> DataFrame:
    """Collect each of the integer ``value_columns`` into a list, per key and Arrow batch.

    Beyond a few keys, ``collect_list`` sorts all the rows in a task and spills one row per pixel.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(key, use_threads=False)
            lists = groups.aggregate([(name, "list") for name in value_columns])
            lists = lists.select(key + [f"{name}_list" for name in value_columns])
            yield from lists.rename_columns(key + value_columns).to_batches()

    list_schema = StructType.fromDDL(build_columns_ddl(value_columns, "array<int>"))
    return df.mapInArrow(
        aggregate_batches, StructType([*df.select(*key).schema, *list_schema])
    )


def mask_clouds(tiles: DataFrame) -> DataFrame:
    """Mask all bands wherever a pixel is not clear, and add ``n_clear``."""
    return algebra.cloud_masked().add_to(tiles)


def with_ndvi(tiles: DataFrame) -> DataFrame:
    """Add the vegetation index tile ``ndvi`` and ``n_values``, its count of pixels with a value."""
    return algebra.compute_ndvi().add_to(tiles)


def build_overviews(
    tiles: DataFrame, factors: Sequence[int], bands: Sequence[str]
) -> DataFrame:
    """Return one row per tile and ``factor``, averaging the bands over factor-by-factor blocks."""
    unused = set(BANDS).difference(bands)
    return apply_tile_functions(
        tiles.drop(*unused), [algebra.downsample(f, bands) for f in factors]
    )


def with_bounds(tiles: DataFrame) -> DataFrame:
    """Add each tile's bounds in lon/lat and Web Mercator, or null if its CRS is unsupported."""
    return tiles.selectExpr("*", *aliased(crs.lon_lat_bounds() | crs.mercator_bounds()))


def with_checksums(tiles: DataFrame) -> DataFrame:
    """Add ``n_valid`` and ``nir_sum`` over the valid pixels, as a quick check on stored tiles."""
    return algebra.compute_checksums().add_to(tiles)
