"""Read and write GeoTIFF files as tile rows.

Reading has two steps: :func:`inspect_images` reads the headers, and :func:`cut_tiles` the pixels. A
task decodes a whole image before emitting any tile, so a corrupt file produces no tiles and each
block is decompressed once. Only images too large for one task are validated up front, and then
decoded in stripes by separate tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cropweave.functions import arrays
from cropweave.operators.materialize import checkpoint_frame, spread
from cropweave.schema import BANDS
from cropweave.sources import files, geotiff
from cropweave.sources.geotiff import GeoTiff, ImageGrid, UnreadableImageError

SUFFIX = ".tif"
TILE_SIZE = 256
IMAGE_CRS_SQL = "concat('EPSG:', image.epsg)"
# Maximum band values a task may hold in memory, enough for eight bands of 4,096 by 4,096 pixels.
WHOLE_IMAGE_VALUES = 2**27
# Target number of band values per decoded stripe and per output Arrow batch.
STRIPE_VALUES = 4_000_000
VALUES_PER_BATCH = 2_000_000
# Select expressions that convert pixel indices in a default-size tile to indices in the image.
IMAGE_PIXEL_INDEX_EXPRS = (
    f"tile_row * {TILE_SIZE} + row_index AS row_index",
    f"tile_col * {TILE_SIZE} + column_index AS column_index",
)

_GRID_TYPE = pa.struct(
    (name, pa.int32() if field_type is int else pa.float64())
    for name, field_type in ImageGrid.__annotations__.items()
)
_HEADER_TYPE = pa.struct(
    [
        ("problem", pa.string()),
        ("n_bands", pa.int32()),
        ("nodata", pa.int32()),
        ("block_height", pa.int32()),
        ("image", _GRID_TYPE),
    ]
)
_WINDOW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("image", _GRID_TYPE),
        ("reason", pa.string()),
        *(
            (name, pa.int32())
            for name in ("tile_col", "tile_row", "n_cols", "n_rows", "nodata")
        ),
    ]
)

Bands = Sequence[str] | Mapping[str, int]


def read_raster(
    spark: SparkSession,
    source: str,
    bands: Bands = BANDS,
    n_bands: int = len(BANDS),
    tile_size: tuple[int, int] = (TILE_SIZE, TILE_SIZE),
) -> DataFrame:
    """Read a file or folder as tiles, keeping only readable images with ``n_bands`` bands."""
    return cut_tiles(
        filter_readable_images(inspect_folder(spark, source), n_bands), bands, tile_size
    )


def inspect_folder(
    spark: SparkSession, source: str, only: DataFrame | None = None
) -> DataFrame:
    """Read and checkpoint the image headers of a file or folder.

    If ``only`` is given, just the paths it contains are inspected.
    """
    files_df = files.list_files(spark, source, SUFFIX)
    if only is not None:
        files_df = files_df.join(only.select("path").hint("merge"), "path", "left_semi")
    return checkpoint_frame(
        inspect_images(files.repartition_by_bytes(checkpoint_frame(files_df)))
    )


def inspect_images(files_df: DataFrame, to_last_block: bool = False) -> DataFrame:
    """Add ``n_bands``, ``nodata`` and ``image`` for each ``.tif`` file, or ``problem`` on error.

    Set ``to_last_block`` to also validate the pixel data of every image. Otherwise only oversized
    images are validated here, and corrupt pixels in the others are detected during decoding.
    """

    @arrow_udf(from_arrow_type(_HEADER_TYPE))
    def inspect_image(sources: pa.Array) -> pa.Array:
        return pa.array(
            (_read_header(source, to_last_block) for source in sources), _HEADER_TYPE
        )

    # Marked nondeterministic so that a downstream filter on the result does not re-read each file.
    header = inspect_image.asNondeterministic()(_source_column(files_df))
    images_df = spread(files_df.where(col("path").endswith(SUFFIX)))
    return images_df.withColumn("header", header).selectExpr(
        "* EXCEPT (header)", "header.*"
    )


def filter_readable_images(images_df: DataFrame, n_bands: int) -> DataFrame:
    """Return the inspected images that have no error and exactly ``n_bands`` bands."""
    return images_df.where(f"problem IS NULL AND n_bands = {n_bands}")


def read_tiles_with_errors(
    images_df: DataFrame, bands: Sequence[str] = BANDS
) -> DataFrame:
    """Read tiles, adding a row with a ``reason`` per unreadable image or band count mismatch."""
    band_error = f"concat('has ', nullif(n_bands, {len(bands)}), ' bands instead of {len(bands)}')"
    errors_df = images_df.selectExpr(
        "path", f"coalesce(problem, {band_error}) AS reason"
    )
    tiles_df = _decode_tiles(
        filter_readable_images(images_df, len(bands)), bands, (TILE_SIZE, TILE_SIZE)
    )
    return tiles_df.unionByName(
        errors_df.where("reason IS NOT NULL"), allowMissingColumns=True
    )


def get_max_tile_sizes(images_df: DataFrame) -> DataFrame:
    """Return ``n_cols`` and ``n_rows`` of each readable image's largest tile at ``TILE_SIZE``."""
    return images_df.selectExpr(
        f"least(image.width, {TILE_SIZE}) AS n_cols",
        f"least(image.height, {TILE_SIZE}) AS n_rows",
    )


def grid_exprs(
    col_offset: str = "0",
    row_offset: str = "0",
    n_cols: str = "image.width",
    n_rows: str = "image.height",
) -> list[str]:
    """Build select expressions for the CRS, bounds and size of ``image``, or of a window of it."""
    return [
        f"{IMAGE_CRS_SQL} AS crs",
        f"image.left + {col_offset} * image.pixel_width AS xmin",
        f"image.top - ({row_offset} + {n_rows}) * image.pixel_height AS ymin",
        f"image.left + ({col_offset} + {n_cols}) * image.pixel_width AS xmax",
        f"image.top - {row_offset} * image.pixel_height AS ymax",
        f"{n_cols} AS n_cols",
        f"{n_rows} AS n_rows",
    ]


def cut_tiles(
    images_df: DataFrame,
    bands: Bands = BANDS,
    tile_size: tuple[int, int] = (TILE_SIZE, TILE_SIZE),
) -> DataFrame:
    """Split readable images into (columns, rows) tiles from the top left; edge tiles are smaller.

    ``bands`` names the bands in file order, or maps names to zero-based indices to read a subset.
    Nodata becomes null. Each tile keeps its file's ``path`` and ``image`` grid. Corrupt images
    produce no tiles.
    """
    return (
        _decode_tiles(images_df, bands, tile_size)
        .where("reason IS NULL")
        .drop("reason")
    )


def _decode_tiles(
    images_df: DataFrame, bands: Bands, tile_size: tuple[int, int]
) -> DataFrame:
    band_map = (
        dict(bands)
        if isinstance(bands, Mapping)
        else {b: i for i, b in enumerate(bands)}
    )
    schema = pa.schema(
        [*_WINDOW_SCHEMA, *((name, pa.list_(pa.int32())) for name in band_map)]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            _read_windows(batch, list(band_map.values()), *tile_size)
            for batch in batches
        )
        for chunk in arrays.chunk_by_size(
            chain.from_iterable(windows), lambda w: w[1].size, VALUES_PER_BATCH
        ):
            yield _build_tile_batch(*zip(*chunk), schema)

    width, height = tile_size
    tiles_df = _split_into_stripes(images_df, height).mapInArrow(
        decode, from_arrow_schema(schema)
    )
    tile_grid_exprs = grid_exprs(
        f"tile_col * {width}", f"tile_row * {height}", "n_cols", "n_rows"
    )
    return tiles_df.selectExpr(
        "path",
        "tile_col",
        "tile_row",
        *tile_grid_exprs,
        *band_map,
        "nodata",
        "image",
        "reason",
    )


def _source_column(files_df: DataFrame) -> str:
    return "content" if "content" in files_df.columns else "location"


def _open_source(source: pa.Scalar) -> pa.NativeFile:
    is_location = pa.types.is_string(source.type) or pa.types.is_large_string(
        source.type
    )
    return (
        files.open_file(source.as_py())
        if is_location
        else pa.BufferReader(source.as_buffer())
    )


def _read_header(source: pa.Scalar, to_last_block: bool) -> dict:
    with _open_source(source) as file:
        try:
            image = GeoTiff(file)
            n_values = image.grid.width * image.grid.height * image.n_bands
            if to_last_block or n_values > WHOLE_IMAGE_VALUES:
                image.verify()
        except UnreadableImageError as error:
            return {"problem": str(error)}
    return {
        "n_bands": image.n_bands,
        "nodata": image.nodata,
        "block_height": min(image.block_height, image.grid.height),
        "image": image.grid._asdict(),
    }


def _split_into_stripes(images_df: DataFrame, tile_height: int) -> DataFrame:
    """Split images into per-task row ranges ``[first, stop)``, decoded ``step`` rows at a time."""
    target_rows = f"greatest(block_height, {STRIPE_VALUES} / image.width / n_bands)"
    source_col = _source_column(images_df)
    with_step_df = images_df.selectExpr(
        "*", f"ceil({target_rows} / {tile_height}) * {tile_height} AS step"
    )
    values_per_row = "(bigint(image.width) * n_bands)"
    fits_in_task = f"{values_per_row} * image.height <= {WHOLE_IMAGE_VALUES}"
    n_rows = f"if({fits_in_task}, image.height, step)"
    start_expr = f"explode(sequence(0L, image.height - 1L, {n_rows})) AS first"
    stripes_df = with_step_df.selectExpr("*", start_expr).selectExpr(
        "path",
        "first",
        f"least(first + {n_rows}, image.height) AS stop",
        "step",
        f"{fits_in_task} AS is_whole",
        f"2 * {values_per_row} * {n_rows} AS n_bytes",
        f"{source_col} AS source",
    )
    # Skip repartitioning when the file content is inline, to avoid shuffling it.
    return (
        stripes_df
        if source_col == "content"
        else files.repartition_by_bytes(stripes_df)
    )


def _read_windows(
    stripes: pa.RecordBatch, bands: list[int], width: int, height: int
) -> Iterator[tuple[dict, np.ndarray]]:
    for stripe, source in zip(
        stripes.drop_columns("source").to_pylist(), stripes["source"]
    ):
        stop, step = stripe["stop"], stripe["step"]
        try:
            with _open_source(source) as file:
                image = GeoTiff(file)
                if stripe["is_whole"]:
                    image.verify(bands_read=bands)
                starts = range(stripe["first"], stop, step)
                chunks = {
                    row: image.read_rows(row, min(row + step, stop), bands)
                    for row in starts
                }
        except UnreadableImageError as error:
            error_row = {"path": stripe["path"], "reason": str(error), "nodata": None}
            yield error_row, np.empty((len(bands), 0), np.uint16)
            continue
        metadata = {
            "path": stripe["path"],
            "image": image.grid._asdict(),
            "nodata": image.nodata,
        }
        for start in starts:
            rows = chunks.pop(start)
            for top, left in product(
                *map(range, (0, 0), rows.shape[1:], (height, width))
            ):
                values = rows[:, top : top + height, left : left + width]
                position = {
                    "tile_col": left // width,
                    "tile_row": (start + top) // height,
                }
                size = {"n_cols": values.shape[2], "n_rows": values.shape[1]}
                yield metadata | position | size, values.reshape(len(bands), -1)


def _build_tile_batch(
    windows: Sequence[dict], values: Sequence[np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    sizes = np.array([tile.shape[1] for tile in values])
    nodata_values = np.repeat(
        [-1 if w["nodata"] is None else w["nodata"] for w in windows], sizes
    )
    bands = np.concatenate(values, axis=1, dtype=np.int32)
    metadata_columns = pa.RecordBatch.from_pylist(list(windows), _WINDOW_SCHEMA).columns
    band_columns = [
        arrays.to_lists(band, sizes, present=band != nodata_values) for band in bands
    ]
    return pa.record_batch([*metadata_columns, *band_columns], schema=schema)


def write_rasters(
    tiles_df: DataFrame, band: str, folder: str, nodata: int, tile_size: int = TILE_SIZE
) -> None:
    """Write one band as a GeoTIFF per ``path`` in a new folder, replacing nulls with ``nodata``.

    Expects all the square tiles of each image, as returned by :func:`cut_tiles`. Tiles are
    compressed map-side, so only compressed bytes are shuffled and streamed to the output files.
    """
    folder = files.qualify_path(tiles_df.sparkSession, folder)
    files.create_folder(folder, exist_ok=False)

    @arrow_udf("binary")
    def deflate(cells: pa.Array, n_cols: pa.Array, n_rows: pa.Array) -> pa.Array:
        widths = n_cols.to_numpy()
        sizes = widths * n_rows.to_numpy()
        flat_tiles = np.split(
            arrays.flatten(cells, sizes, missing=nodata), np.cumsum(sizes)[:-1]
        )
        windows = (
            values.reshape(-1, width) for values, width in zip(flat_tiles, widths)
        )
        return pa.array(
            [geotiff.deflate_tile(w, tile_size, nodata) for w in windows], pa.binary()
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (path, image, n_bytes), group in groupby(
            rows, itemgetter("path", "image", "n_bytes")
        ):
            with files.create_file(files.safe_join(folder, path)) as stream:
                blocks = map(itemgetter("block"), group)
                geotiff.write_image(
                    stream, ImageGrid(**image), nodata, tile_size, blocks, n_bytes
                )
            yield pa.record_batch({"path": [path]})

    (
        tiles_df.withColumn("block", deflate(band, "n_cols", "n_rows"))
        .select("path", "image", "tile_row", "tile_col", "block")
        .selectExpr("*", "sum(length(block)) OVER (PARTITION BY path) AS n_bytes")
        .sortWithinPartitions("path", "tile_row", "tile_col")
        .mapInArrow(write_partition, "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )
