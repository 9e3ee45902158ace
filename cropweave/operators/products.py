"""Products that are delivered as one single-band GeoTIFF per band."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cropweave.operators.materialize import checkpoint_frame, prepare_join_side, spread
from cropweave.operators.tiles import explode_tiles
from cropweave.sources import raster

# Files are named <product id>_<band>.tif. A complete product has all the bands below.
PRODUCT_ID_LENGTH = 40
PRODUCT_BANDS = (
    "sr_band1",
    "sr_band2",
    "sr_band3",
    "sr_band4",
    "sr_band5",
    "sr_band7",
    "bt_band6",
    "pixel_qa",
)

_FILE_NAME = "substring_index(path, '/', -1)"


class Stack(NamedTuple):
    """Multi-band ``pixels``, and the files excluded for a grid mismatch (``left_out``)."""

    pixels: DataFrame
    left_out: DataFrame


def with_product_and_band(rows: DataFrame) -> DataFrame:
    """Add ``product`` and ``band`` columns parsed from ``path``."""
    stem = f"left({_FILE_NAME}, length({_FILE_NAME}) - {len(raster.SUFFIX)})"
    return rows.selectExpr(
        "*",
        f"left({stem}, {PRODUCT_ID_LENGTH}) AS product",
        f"substr({stem}, {PRODUCT_ID_LENGTH + 2}) AS band",
    )


def stack_bands(file_table: DataFrame, bands: Sequence[str] = PRODUCT_BANDS) -> Stack:
    """Stack band files into one row per product and pixel, with a column per band.

    A band is null if its file is missing or the pixel is nodata. A product's grid is the most
    common grid among its files. Ties between grids, and between duplicate files for a band, are
    broken by the smallest path. Selection uses headers; only the selected files are tiled.
    """
    band_files = with_product_and_band(file_table).filter(
        col("band").isin(list(bands))
        & expr(f"{_FILE_NAME} = concat(product, '_', band, '{raster.SUFFIX}')")
    )
    readable = raster.filter_readable_images(
        raster.inspect_images(band_files, to_last_block=True), n_bands=1
    )
    headers = checkpoint_frame(
        readable.select("path", "product", "band", "image", "n_bands", "block_height")
    )
    product_grids = (
        headers.groupBy("product", "image")
        .agg(expr("struct(-count(*), min(path)) AS standing"))
        .groupBy("product")
        .agg(expr("min_by(image, standing) AS product_grid"))
    )
    headers_with_grid = headers.join(product_grids, "product")
    selected_files = (
        headers_with_grid.filter("image = product_grid")
        .groupBy("product", "band")
        .agg(expr("min(struct(path, image, n_bands, block_height)) AS file"))
        .select("file.*")
    )
    images = spread(file_table).join(prepare_join_side(selected_files), "path")
    tiles = (
        with_product_and_band(raster.cut_tiles(images, ["cells"]))
        .groupBy("product", "tile_col", "tile_row", "n_cols", "n_rows")
        .agg(
            *(
                expr(f"first(cells) FILTER (WHERE band = '{band}') AS {band}")
                for band in bands
            )
        )
    )
    # Each file's nodata value has already been replaced with null.
    normalised = tiles.selectExpr("*", "int(NULL) AS nodata")
    stacked = explode_tiles(
        normalised, ["product", "tile_col", "tile_row"], bands
    ).selectExpr("product", *raster.IMAGE_PIXEL_INDEX_EXPRS, *bands)
    mismatched_files = headers_with_grid.filter("image != product_grid").selectExpr(
        "path", "product", "band", "image AS file_grid", "product_grid"
    )
    return Stack(stacked, mismatched_files)
