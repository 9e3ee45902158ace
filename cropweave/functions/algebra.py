"""Map algebra operations on whole tiles."""

from collections.abc import Sequence

import numpy as np

from cropweave.functions import arrays
from cropweave.functions.batches import MISSING, Fields, TileBatch, TileFunction
from cropweave.schema import BANDS, build_columns_ddl


def cloud_masked() -> TileFunction:
    """Set non-clear pixels to null in all eight bands and count clear pixels as ``n_clear``."""

    def mask_clouds(batch: TileBatch) -> Fields:
        is_clear = batch.is_clear()
        masked_bands = {
            band: batch.to_tiles(batch.readings(band), is_clear) for band in BANDS
        }
        return {"n_clear": batch.count(is_clear), **masked_bands}

    output_ddl = f"n_clear int, {build_columns_ddl(BANDS, 'array<int>')}"
    return TileFunction(mask_clouds, ["nodata", *BANDS], output_ddl)


def compute_ndvi() -> TileFunction:
    """Compute the ``ndvi`` tile and its non-null pixel count, ``n_values``.

    NDVI is null where red or nir is nodata, or both are 0.
    """

    def ndvi(batch: TileBatch) -> Fields:
        red = batch.readings("red")
        nir = batch.readings("nir")
        is_defined = batch.is_valid(["red", "nir"]) & (nir + red != 0)
        values = (nir - red) / np.where(is_defined, nir + red, 1)
        return {
            "ndvi": batch.to_tiles(values, is_defined),
            "n_values": batch.count(is_defined),
        }

    return TileFunction(
        ndvi, ["nodata", "red", "nir"], "ndvi array<double>, n_values int"
    )


def downsample(factor: int, bands: Sequence[str]) -> TileFunction:
    """Downsample each band by averaging blocks of ``factor`` x ``factor`` pixels.

    The output also includes ``factor`` and the new tile dimensions. Nodata is excluded from the
    mean per band. Blocks on the right and bottom edges may be smaller.
    """

    def average_blocks(batch: TileBatch) -> Fields:
        widths = -(-batch.widths // factor)
        heights = -(-batch.heights // factor)
        row, column = batch.pixel_index()
        block_offsets = batch.spread(arrays.offsets(widths * heights)[:-1])
        block_ids = (
            block_offsets + row // factor * batch.spread(widths) + column // factor
        )
        fields = {
            "factor": np.full_like(widths, factor),
            "n_cols": widths,
            "n_rows": heights,
        }
        for band in bands:
            is_valid = batch.is_valid([band])
            counts = np.bincount(block_ids, is_valid)
            means = np.bincount(
                block_ids, is_valid * batch.readings(band)
            ) / np.maximum(counts, 1)
            fields[band] = arrays.to_lists(means, widths * heights, counts > 0)
        return fields

    output_ddl = f"factor int, n_cols int, n_rows int, {build_columns_ddl(bands, 'array<double>')}"
    return TileFunction(average_blocks, ["nodata", *bands], output_ddl)


def densify(positions_col: str, bands: Sequence[str]) -> TileFunction:
    """Convert sparse bands indexed by ``positions_col`` to dense tiles and add ``n_filled``."""

    def scatter(batch: TileBatch) -> Fields:
        n_filled = arrays.lengths(batch.rows[positions_col])
        indices = (
            np.repeat(batch.starts, n_filled)
            + batch.rows[positions_col].flatten().to_numpy()
        )
        fields = {"n_filled": n_filled}
        for band in bands:
            values = np.full(batch.sizes.sum(), MISSING, np.int32)
            values[indices] = arrays.flatten(batch.rows[band], n_filled, MISSING)
            fields[band] = batch.to_tiles(values, values != MISSING)
        return fields

    return TileFunction(
        scatter,
        [positions_col, *bands],
        f"n_filled int, {build_columns_ddl(bands, 'array<int>')}",
    )


def compute_checksums() -> TileFunction:
    """Compute the count (``n_valid``) and NIR sum (``nir_sum``) of each tile's valid pixels."""

    def sum_valid_pixels(batch: TileBatch) -> Fields:
        is_valid = batch.is_valid()
        nir_sum = batch.total(is_valid * batch.readings("nir"))
        return {"n_valid": batch.count(is_valid), "nir_sum": nir_sum}

    return TileFunction(
        sum_valid_pixels, ["nodata", *BANDS], "n_valid int, nir_sum bigint"
    )
