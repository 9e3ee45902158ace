"""Block-level reader and writer for the GeoTIFF subset in which scenes are delivered.

Supported: classic TIFF with one north-up image of unsigned 16-bit samples, in either byte order, in
strips or tiles, interleaved or planar, uncompressed or Deflate-compressed without a predictor.
"""

import struct
import zlib
from collections.abc import Iterable, Sequence
from contextlib import suppress
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Tag(IntEnum):
    """Tag numbers from the TIFF 6.0 and GeoTIFF specifications."""

    WIDTH = 256
    HEIGHT = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    STRIP_OFFSETS = 273
    SAMPLES_PER_PIXEL = 277
    ROWS_PER_STRIP = 278
    STRIP_BYTE_COUNTS = 279
    PLANAR_CONFIGURATION = 284
    PREDICTOR = 317
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_BYTE_COUNTS = 325
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINT = 33922
    GEO_KEYS = 34735
    NODATA = 42113


# Field types, compression codes and GeoKeys from the same specifications.
BYTE, ASCII, SHORT, LONG, DOUBLE = 1, 2, 3, 4, 12
PLAIN, DEFLATE, OLD_DEFLATE = 1, 8, 32946
MODEL_KEY = 1024
RASTER_KEY = 1025
GEOGRAPHIC_KEY = 2048
PROJECTED_KEY = 3072
USER_DEFINED = 32767

_DTYPES = {BYTE: "u1", ASCII: "u1", SHORT: "u2", LONG: "u4", DOUBLE: "f8"}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}


class UnreadableImageError(ValueError):
    """Raised when an image is truncated, corrupt or unsupported. The message gives the reason."""


class ImageGrid(NamedTuple):
    """An image's georeferencing: EPSG code, top-left corner, pixel size and size in pixels."""

    epsg: int
    left: float
    top: float
    pixel_width: float
    pixel_height: float
    width: int
    height: int


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnreadableImageError(message)


def _count_blocks(length: int, block_size: int) -> int:
    return -(-length // block_size)


class GeoTiff:
    """A GeoTIFF reader. Only the header is read on construction; pixels are read on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        _require(self._size > 0, "empty file")
        self._order = _BYTE_ORDERS.get(self._bytes(0, 4))
        _require(self._order is not None, "not a classic TIFF")
        self._tags = self._read_tags()
        self._check_encoding()
        self.n_bands = self._number(Tag.SAMPLES_PER_PIXEL, default=1)
        self.grid = self._read_grid()
        self.nodata = self._read_nodata()
        self._read_layout()

    def verify(self, bands_read: Sequence[int] = ()) -> None:
        """Decode every block not covered by ``bands_read``, and raise if any is corrupt."""
        planes_read = {band % self._n_planes for band in bands_read}
        for block_index in range(self._n_planes * self._down * self._across):
            if block_index // (self._down * self._across) not in planes_read:
                self._block(block_index)

    def read_rows(self, start: int, stop: int, bands: Sequence[int]) -> np.ndarray:
        """Read the image rows in ``[start, stop)`` as an array of shape (bands, rows, columns)."""
        block_rows = range(
            start // self.block_height, _count_blocks(stop, self.block_height)
        )
        row_offset = start - block_rows.start * self.block_height

        def read_plane(plane_index: int) -> np.ndarray:
            bases = [
                (plane_index * self._down + row) * self._across for row in block_rows
            ]
            rows = [
                np.hstack([self._block(base + i) for i in range(self._across)])
                for base in bases
            ]
            return np.vstack(rows)[
                row_offset : row_offset + stop - start, : self.grid.width
            ]

        if self._n_planes > 1:
            return np.stack([read_plane(band)[:, :, 0] for band in bands])
        return read_plane(0).transpose(2, 0, 1)[list(bands)]

    def _bytes(self, offset: int, length: int) -> bytes:
        _require(0 <= offset <= offset + length <= self._size, "file is cut off")
        return self._file.read_at(length, offset)

    def _unpack(self, fmt: str, offset: int) -> int:
        fmt = self._order + fmt
        return struct.unpack(fmt, self._bytes(offset, struct.calcsize(fmt)))[0]

    def _read_tags(self) -> dict[int, list]:
        ifd_offset = self._unpack("I", 4)
        length = 12 * self._unpack("H", ifd_offset)
        _require(self._unpack("I", ifd_offset + 2 + length) == 0, "more than one image")
        known_tags, tags = set(Tag), {}
        entries = struct.iter_unpack(
            self._order + "HHI4s", self._bytes(ifd_offset + 2, length)
        )
        for tag, type_id, count, data in entries:
            is_float = tag in (Tag.PIXEL_SCALE, Tag.TIE_POINT)
            if (
                tag in known_tags
                and type_id in _DTYPES
                and count
                and (is_float or type_id != DOUBLE)
            ):
                dtype = np.dtype(self._order + _DTYPES[type_id])
                if count * dtype.itemsize > len(data):
                    (offset,) = struct.unpack(self._order + "I", data)
                    data = self._bytes(offset, count * dtype.itemsize)
                tags[tag] = np.frombuffer(data, dtype, count).tolist()
        return tags

    def _values(self, tag: Tag, min_count: int = 1) -> list:
        values = self._tags.get(tag, [])
        _require(len(values) >= min_count, f"tag {tag.name} is missing or short")
        return values

    def _number(self, tag: Tag, default: int | None = None) -> int:
        value = default if default and tag not in self._tags else self._values(tag)[0]
        _require(value > 0, f"tag {tag.name} is 0")
        return value

    def _check_encoding(self) -> None:
        bits = self._values(Tag.BITS_PER_SAMPLE)
        formats = self._tags.get(Tag.SAMPLE_FORMAT, [1])
        _require(
            set(bits) == {16} and set(formats) == {1}, "samples are not unsigned 16-bit"
        )
        self._compression = self._number(Tag.COMPRESSION, default=PLAIN)
        _require(
            self._compression in (PLAIN, DEFLATE, OLD_DEFLATE),
            "unsupported compression",
        )
        _require(self._number(Tag.PREDICTOR, default=1) == 1, "unsupported predictor")

    def _read_grid(self) -> ImageGrid:
        pixel_width, pixel_height = map(float, self._values(Tag.PIXEL_SCALE, 2)[:2])
        column, row, _, x, y = self._values(Tag.TIE_POINT, 6)[:5]
        left = x - column * pixel_width
        top = y + row * pixel_height
        is_finite = np.isfinite([left, top, pixel_width, pixel_height]).all()
        _require(
            is_finite and pixel_width > 0 and pixel_height > 0, "image is not north up"
        )

        key_directory = self._values(Tag.GEO_KEYS, 8)
        entries = zip(key_directory[4::4], key_directory[5::4], key_directory[7::4])
        geo_keys = {
            key: value for key, tag_location, value in entries if not tag_location
        }
        epsg = geo_keys.get(PROJECTED_KEY) or geo_keys.get(GEOGRAPHIC_KEY, 0)
        _require(0 < epsg < 2**16 and epsg != USER_DEFINED, "no EPSG code")

        width = self._number(Tag.WIDTH)
        height = self._number(Tag.HEIGHT)
        _require(max(width, height, self.n_bands) < 2**31, "image is too large")
        return ImageGrid(epsg, left, top, pixel_width, pixel_height, width, height)

    def _read_nodata(self) -> int | None:
        with suppress(ValueError):
            nodata = float(bytes(self._tags.get(Tag.NODATA, b"")).rstrip(b"\0"))
            if nodata.is_integer() and -(2**31) <= nodata < 2**31:
                return int(nodata)
        return None

    def _read_layout(self) -> None:
        width, height = self.grid.width, self.grid.height
        if Tag.TILE_OFFSETS in self._tags:
            self._block_width = self._number(Tag.TILE_WIDTH)
            self.block_height = self._number(Tag.TILE_HEIGHT)
            index_tags = (Tag.TILE_OFFSETS, Tag.TILE_BYTE_COUNTS)
        else:
            self._block_width = width
            self.block_height = min(
                self._number(Tag.ROWS_PER_STRIP, default=height), height
            )
            index_tags = (Tag.STRIP_OFFSETS, Tag.STRIP_BYTE_COUNTS)
        planar_config = self._number(Tag.PLANAR_CONFIGURATION, default=1)
        _require(planar_config in (1, 2), "unknown planar configuration")
        self._n_planes = self.n_bands if planar_config == 2 else 1
        self._across = _count_blocks(width, self._block_width)
        self._down = _count_blocks(height, self.block_height)
        n_blocks = self._n_planes * self._down * self._across
        self._offsets, self._byte_counts = (
            self._values(tag, n_blocks) for tag in index_tags
        )

    def _block(self, block_index: int) -> np.ndarray:
        """Decode a strip or tile to shape (rows, columns, samples), dropping padding rows."""
        first_row = block_index // self._across % self._down * self.block_height
        n_rows = min(self.block_height, self.grid.height - first_row)
        n_values = n_rows * self._block_width * self.n_bands // self._n_planes
        data = self._bytes(self._offsets[block_index], self._byte_counts[block_index])
        if self._compression != PLAIN:
            try:
                data = zlib.decompress(data)
            except zlib.error as error:
                raise UnreadableImageError("damaged deflate block") from error
        _require(len(data) >= 2 * n_values, "block is too short")
        values = np.frombuffer(data, self._order + "u2", n_values)
        return values.reshape(n_rows, self._block_width, -1)


def deflate_tile(values: np.ndarray, tile_size: int, nodata: int) -> bytes:
    """Compress one window of a single band, padded to a full tile as TIFF requires."""
    tile = np.full((tile_size, tile_size), nodata, "<u2")
    tile[: values.shape[0], : values.shape[1]] = values
    return zlib.compress(tile.tobytes())


def write_image(
    stream: pa.NativeFile,
    grid: ImageGrid,
    nodata: int,
    tile_size: int,
    tiles: Iterable[bytes],
    n_tile_bytes: int,
) -> None:
    """Write a single-band image, streaming its deflated tiles one at a time in row-major order."""
    padding = b"\0" * (n_tile_bytes % 2)
    ifd_offset = 8 + n_tile_bytes + len(padding)
    stream.write(b"II*\0" + struct.pack("<I", ifd_offset))
    byte_counts = [stream.write(tile) for tile in tiles]

    # Geographic coordinate systems have EPSG codes in the 4000s.
    model_type, crs_key = (
        (2, GEOGRAPHIC_KEY) if 4000 <= grid.epsg < 5000 else (1, PROJECTED_KEY)
    )
    geo_keys = [
        (MODEL_KEY, 0, 1, model_type),
        (RASTER_KEY, 0, 1, 1),
        (crs_key, 0, 1, grid.epsg),
    ]
    fields = [
        (Tag.WIDTH, LONG, [grid.width]),
        (Tag.HEIGHT, LONG, [grid.height]),
        (Tag.BITS_PER_SAMPLE, SHORT, [16]),
        (Tag.COMPRESSION, SHORT, [DEFLATE]),
        (Tag.PHOTOMETRIC, SHORT, [1]),
        (Tag.SAMPLES_PER_PIXEL, SHORT, [1]),
        (Tag.PLANAR_CONFIGURATION, SHORT, [1]),
        (Tag.TILE_WIDTH, LONG, [tile_size]),
        (Tag.TILE_HEIGHT, LONG, [tile_size]),
        (Tag.TILE_OFFSETS, LONG, np.cumsum([8, *byte_counts[:-1]])),
        (Tag.TILE_BYTE_COUNTS, LONG, byte_counts),
        (Tag.SAMPLE_FORMAT, SHORT, [1]),
        (Tag.PIXEL_SCALE, DOUBLE, [grid.pixel_width, grid.pixel_height, 0]),
        (Tag.TIE_POINT, DOUBLE, [0, 0, 0, grid.left, grid.top, 0]),
        (Tag.GEO_KEYS, SHORT, np.ravel([(1, 1, 0, len(geo_keys)), *geo_keys])),
        (Tag.NODATA, ASCII, list(f"{nodata}\0".encode())),
    ]
    stream.write(padding + _encode_ifd(fields, ifd_offset))


def _encode_ifd(fields: Sequence[tuple[int, int, Sequence]], offset: int) -> bytes:
    """Encode an image file directory (IFD) at ``offset``, followed by values too long to inline."""
    entries = struct.pack("<H", len(fields))
    overflow = b""
    overflow_offset = offset + 2 + 12 * len(fields) + 4
    for tag, type_id, values in fields:
        data = np.asarray(values, "<" + _DTYPES[type_id]).tobytes()
        if len(data) > 4:
            data, overflow = (
                struct.pack("<I", overflow_offset + len(overflow)),
                overflow + data,
            )
        entries += struct.pack("<HHI4s", tag, type_id, len(values), data)
    return entries + struct.pack("<I", 0) + overflow
