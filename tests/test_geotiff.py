"""Tests for the GeoTIFF codec, using synthetic images and simulated corruption."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cropweave.sources.geotiff import GeoTiff, UnreadableImageError
from tests.support import tiff

IMAGE = np.random.default_rng(1).integers(0, 65536, (3, 37, 41))


def open_geotiff(content):
    image = GeoTiff(pa.BufferReader(content))
    image.verify()
    return image


@pytest.mark.parametrize(
    ("order", "block", "planar", "deflate"),
    list(product("<>", [None, (16, 32)], [False, True], [False, True])),
)
def test_reads_selected_rows_and_bands_from_every_layout(order, block, planar, deflate):
    image = open_geotiff(
        tiff.encode(IMAGE, order, block, planar=planar, deflate=deflate)
    )
    assert np.array_equal(image.read_rows(0, 37, [0, 1, 2]), IMAGE)
    assert np.array_equal(image.read_rows(13, 34, [2, 0]), IMAGE[[2, 0], 13:34])


@pytest.mark.parametrize(
    ("tags", "problem"),
    [
        ({258: (3, [8, 8, 8])}, "16-bit"),
        ({339: (3, [2, 2, 2])}, "unsigned"),
        ({259: (3, [5])}, "compression"),
        ({317: (3, [2])}, "predictor"),
        ({33550: (12, [1, -1, 0])}, "north up"),
        ({33922: None}, "TIE_POINT"),
        ({34735: (3, [1, 1, 0, 1, 3072, 0, 1, 32767])}, "EPSG"),
        ({256: (4, [0])}, "WIDTH"),
    ],
)
def test_rejects_unsupported_tiff_with_reason(tags, problem):
    with pytest.raises(UnreadableImageError, match=problem):
        open_geotiff(tiff.encode(IMAGE, tags=tags))


def test_rejects_file_truncated_at_any_offset():
    content = tiff.encode(IMAGE[:, :8, :4], deflate=True)
    for length in range(len(content)):
        with pytest.raises(UnreadableImageError):
            open_geotiff(content[:length])


def test_corrupted_headers_raise_only_unreadable_image_error():
    content = tiff.encode(IMAGE[:, :9, :5], block=(16, 16))
    rng = np.random.default_rng(2)
    for _ in range(3000):
        corrupted = bytearray(content)
        for offset in rng.integers(0, 280, 3):
            corrupted[offset] = rng.integers(256)
        try:
            image = open_geotiff(bytes(corrupted))
        except UnreadableImageError:
            continue
        rows = image.read_rows(0, image.grid.height, range(image.n_bands))
        assert rows.shape == (image.n_bands, image.grid.height, image.grid.width)
