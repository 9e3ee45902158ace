"""A GeoTIFF writer for every supported layout, and a simple reference reader."""

import struct
import zlib
from types import SimpleNamespace

import numpy as np

_FORMATS = {1: "B", 2: "B", 3: "H", 4: "I", 12: "d"}


def encode(
    bands,
    order="<",
    block=None,
    rows_per_strip=7,
    planar=False,
    deflate=False,
    epsg=4326,
    corner=(0.0, 0.0),
    step=1 / 4096,
    nodata=0,
    tags=None,
):
    """Encode a (band, row, column) array as GeoTIFF. ``tags`` overrides tags; None removes one."""
    n_bands, height, width = bands.shape
    planes = bands[:, :, :, None] if planar else bands.transpose(1, 2, 0)[None]
    block_cols, block_rows = block or (width, rows_per_strip)
    blocks = []
    for plane in planes:
        for top in range(0, height, block_rows):
            for left in range(0, width, block_cols):
                window = plane[top : top + block_rows, left : left + block_cols]
                if block:
                    padding = [
                        (0, block_rows - window.shape[0]),
                        (0, block_cols - window.shape[1]),
                        (0, 0),
                    ]
                    window = np.pad(window, padding)
                data = window.astype(order + "u2").tobytes()
                blocks.append(zlib.compress(data) if deflate else data)

    counts = [len(data) for data in blocks]
    offsets_tag, counts_tag = (324, 325) if block else (273, 279)
    fields = {
        256: (4, [width]),
        257: (3, [height]),
        258: (3, [16] * n_bands),
        259: (3, [8 if deflate else 1]),
        277: (3, [n_bands]),
        284: (3, [2 if planar else 1]),
        counts_tag: (4, counts),
        33550: (12, [step, step, 0]),
        33922: (12, [0, 0, 0, *corner, 0]),
        34735: (3, [1, 1, 0, 1, 2048 if epsg == 4326 else 3072, 0, 1, epsg]),
        42113: None if nodata is None else (2, list(f"{nodata}\0".encode())),
        **(
            {322: (3, [block_cols]), 323: (3, [block_rows])}
            if block
            else {278: (4, [block_rows])}
        ),
        **(tags or {}),
    }

    def build_header(data_offset):
        fields[offsets_tag] = (
            4,
            [data_offset + sum(counts[:i]) for i in range(len(counts))],
        )
        ifd_fields = sorted((tag, *field) for tag, field in fields.items() if field)
        entries, values = b"", b""
        for tag, field_type, tag_values in ifd_fields:
            data = struct.pack(
                f"{order}{len(tag_values)}{_FORMATS[field_type]}", *tag_values
            )
            if len(data) > 4:
                value_offset = 14 + 12 * len(ifd_fields) + len(values)
                data, values = struct.pack(order + "I", value_offset), values + data
            entries += struct.pack(
                order + "HHI4s", tag, field_type, len(tag_values), data
            )
        prefix = (b"II" if order == "<" else b"MM") + struct.pack(
            order + "HIH", 42, 8, len(ifd_fields)
        )
        return prefix + entries + bytes(4) + values

    return build_header(len(build_header(0))) + b"".join(blocks)


def decode(content):
    """Return the image's ``bands``, georeferencing and nodata value, or None if unreadable."""
    try:
        return _decode(content)
    except (KeyError, IndexError, ValueError, struct.error, zlib.error):
        return None


def _decode(content):
    order = {b"II": "<", b"MM": ">"}[content[:2]]
    (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
    tags = {}
    for i in range(struct.unpack_from(order + "H", content, ifd_offset)[0]):
        tag, field_type, count, offset = struct.unpack_from(
            order + "HHII", content, ifd_offset + 2 + 12 * i
        )
        fmt = f"{order}{count}{_FORMATS[field_type]}"
        is_inline = struct.calcsize(fmt) <= 4
        value_offset = ifd_offset + 10 + 12 * i if is_inline else offset
        tags[tag] = struct.unpack_from(fmt, content, value_offset)

    (width,), (height,), (n_bands,) = tags[256], tags[257], tags[277]
    is_tiled = 324 in tags
    is_planar = tags.get(284) == (2,)
    block_cols, block_rows = (
        (*tags[322], *tags[323]) if is_tiled else (width, *tags[278])
    )
    block_origins = [
        (band, top, left)
        for band in range(n_bands if is_planar else 1)
        for top in range(0, height, block_rows)
        for left in range(0, width, block_cols)
    ]
    depth = 1 if is_planar else n_bands
    image = np.zeros((height, width, n_bands), int)
    offsets_and_counts = (tags[324], tags[325]) if is_tiled else (tags[273], tags[279])
    for (band, top, left), offset, count in zip(
        block_origins, *offsets_and_counts, strict=True
    ):
        (data,) = struct.unpack_from(f"{count}s", content, offset)
        values = np.frombuffer(
            data if tags[259] == (1,) else zlib.decompress(data), order + "u2"
        )
        target = image[
            top : top + block_rows, left : left + block_cols, band : band + depth
        ]
        target[:] = values.reshape(-1, block_cols, depth)[
            : target.shape[0], : target.shape[1]
        ]

    geo_keys = dict(zip(tags[34735][4::4], tags[34735][7::4]))
    return SimpleNamespace(
        bands=image.transpose(2, 0, 1),
        crs=f"EPSG:{geo_keys.get(3072) or geo_keys[2048]}",
        corner=tags[33922][3:5],
        step=tags[33550][:2],
        nodata=int(bytes(tags[42113]).rstrip(b"\0")) if 42113 in tags else None,
    )
