"""Grouping of pixels from overlapping tiles by grid location.

Shuffling one row per pixel would cost far more than the pixel data itself. Instead, the target grid
is divided into square *blocks*, and each tile emits one *fragment* per block it overlaps: a row
whose binary ``pixels`` column packs the pixels' positions in the block and their 16-bit values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from cropweave.functions import arrays
from cropweave.functions.batches import Fields, TileBatch, steps
from cropweave.session import set_default_arrow_batch_size

BLOCK = ("block_col", "block_row")
PLACES_PER_STEP = 2**19
BYTES_PER_COMBINE = 32 * 2**20
_WORD_DTYPE = np.dtype("<u2")


class Placement(NamedTuple):
    """Selection mask and target grid coordinates for the pixels of a tile batch."""

    chosen: np.ndarray
    row: np.ndarray
    column: np.ndarray


class Stack:
    """Fragments of complete blocks, in descending precedence, unpacked into per-pixel arrays.

    ``fragment`` is a pixel's row index in ``rows``. Pixels at the same location share a ``place``.
    """

    def __init__(self, rows: pa.RecordBatch, layout: "Stacking"):
        self.rows, self._layout = rows, layout
        n_words = 1 + len(layout.layers)
        packed = b"".join(rows["pixels"].to_pylist())
        self._records = np.frombuffer(packed, _WORD_DTYPE).reshape(-1, n_words)
        n_bytes = pc.binary_length(rows["pixels"]).to_numpy()
        self.fragment = arrays.owners(n_bytes // (n_words * _WORD_DTYPE.itemsize))
        self.block_starts = layout.block_starts(rows)
        block_indices = arrays.owners(np.diff(self.block_starts, append=rows.num_rows))[
            self.fragment
        ]
        self.place = block_indices * layout.block_size**2 + self._records[:, 0]

    def values(self, layer: str) -> np.ndarray:
        """Return the given layer's value for each pixel."""
        return self._records[:, 1 + self._layout.layers.index(layer)].astype(np.int32)

    def columns(self, names: Sequence[str], fragment_indices: np.ndarray) -> Fields:
        """Return the named columns for the given fragments."""
        return {name: self.rows[name].take(fragment_indices) for name in names}

    def grid_index(self, pixel_indices: np.ndarray | slice) -> Fields:
        """Return the ``row_index`` and ``column_index`` of the given pixels on the target grid."""
        size = self._layout.block_size
        left, top = (
            size * self.rows[name].to_numpy()[self.fragment[pixel_indices]]
            for name in BLOCK
        )
        row, column = np.divmod(self._records[pixel_indices, 0], size)
        return {
            "row_index": (top + row).astype(np.int32),
            "column_index": (left + column).astype(np.int32),
        }

    def visible(self) -> pa.RecordBatch:
        """Return the fragments with only the highest-precedence pixel at each location."""
        indices = np.arange(len(self.place))
        top_indices = np.full(self.place.max() + 1, len(indices))
        np.minimum.at(top_indices, self.place, indices)
        visible_indices = np.flatnonzero(top_indices[self.place] == indices)
        if len(visible_indices) == len(indices):
            return self.rows
        starts = arrays.group_starts(self.fragment[visible_indices])
        metadata = self.rows.drop_columns("pixels").take(
            self.fragment[visible_indices[starts]]
        )
        return metadata.append_column(
            "pixels", _pack(self._records.take(visible_indices, axis=0), starts)
        )


@dataclass(frozen=True)
class Stacking:
    """Stacks tiles with the same ``key`` on one grid; the greatest ``order`` takes precedence.

    If ``opaque``, only the highest-precedence pixel at each location is kept. The rest are dropped
    before the shuffle and while reading a block, so a block can receive any number of tiles.
    Otherwise a task holds all fragments of a block in memory, so ``order`` must bound their number.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    layers: tuple[str, ...]
    opaque: bool
    block_size: int = 32

    def __post_init__(self):
        if not 0 < self.block_size <= 256:
            raise ValueError("A block has from 1 to 256 pixels a side.")

    def cut(
        self, tiles: DataFrame, placement_fn: Callable[[TileBatch], Placement]
    ) -> DataFrame:
        """Split tiles into fragments. Prune unused columns first, as all are sent to Python."""
        # By default, Spark sends a Python worker up to 10,000 tiles per Arrow batch.
        set_default_arrow_batch_size(tiles.sparkSession)
        keep = [*self.key, *self.order]

        def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                self._cut(batch, placement_fn(batch), keep) for batch in steps(batches)
            )
            return self._combine(parts) if self.opaque else parts

        fragment_fields = StructType.fromDDL(
            "block_col bigint, block_row bigint, pixels binary"
        )
        return tiles.mapInArrow(
            split_tiles, StructType([*tiles.select(*keep).schema, *fragment_fields])
        )

    def flatten(self, fragments: DataFrame) -> DataFrame:
        """Compact the fragments of an opaque stacking to at most one pixel per location."""
        return self._by_block(fragments).mapInArrow(
            self._whole_blocks, fragments.schema
        )

    def reduce(
        self,
        fragments: DataFrame,
        kernel: Callable[[Stack], Fields],
        output_schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to batches of complete blocks and return the resulting rows."""

        def reduce_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in self._whole_blocks(batches):
                yield pa.record_batch(kernel(Stack(rows, self)))

        return self._by_block(fragments).mapInArrow(reduce_blocks, output_schema)

    def block_starts(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the start index of each block in a batch of sorted fragments."""
        keys = [
            rows[name].to_numpy(zero_copy_only=False) for name in (*self.key, *BLOCK)
        ]
        return arrays.group_starts(*keys)

    @property
    def _sort_columns(self) -> tuple[str, ...]:
        return (*self.key, *BLOCK, *self.order)

    @property
    def _fragments_per_step(self) -> int:
        return max(PLACES_PER_STEP // self.block_size**2, 1)

    def _by_block(self, fragments: DataFrame) -> DataFrame:
        set_default_arrow_batch_size(fragments.sparkSession)
        shuffled = fragments.repartition(*self.key, *BLOCK)
        return shuffled.sortWithinPartitions(*map(desc, self._sort_columns))

    def _cut(
        self, tiles: TileBatch, placement: Placement, keep: list[str]
    ) -> pa.RecordBatch:
        size = self.block_size
        selected = np.flatnonzero(placement.chosen)
        block_col = placement.column // size
        block_row = placement.row // size
        position = (
            (placement.row - block_row * size) * size
            + placement.column
            - block_col * size
        )
        tile_indices = arrays.owners(tiles.sizes)
        selected = selected[
            np.lexsort(
                (block_col[selected], block_row[selected], tile_indices[selected])
            )
        ]
        starts = arrays.group_starts(
            block_col[selected], block_row[selected], tile_indices[selected]
        )
        words = [position, *map(tiles.readings, self.layers)]
        records = np.column_stack([word.astype(_WORD_DTYPE) for word in words]).take(
            selected, axis=0
        )
        return (
            tiles.rows.select(keep)
            .take(tile_indices[selected[starts]])
            .append_column("block_col", pa.array(block_col[selected[starts]]))
            .append_column("block_row", pa.array(block_row[selected[starts]]))
            .append_column("pixels", _pack(records, starts))
        )

    def _combine(self, parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine map-side, dropping pixels superseded by other fragments in the same task."""
        for chunk in arrays.chunk_by_size(
            parts, lambda part: part.nbytes, BYTES_PER_COMBINE
        ):
            yield from self._whole_blocks(self._take_sorted(chunk))

    def _take_sorted(self, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield sorted fragments in small batches, clearing ``parts`` to avoid holding two copies."""
        rows = pa.concat_batches(parts)
        parts.clear()
        sort_indices = pc.sort_indices(
            rows, [(name, "descending") for name in self._sort_columns]
        )
        for offset in range(0, rows.num_rows, self._fragments_per_step):
            yield rows.take(sort_indices.slice(offset, self._fragments_per_step))

    def _whole_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Regroup sorted fragments into small batches aligned to block boundaries."""
        batch_size, pending = self._fragments_per_step, []
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_size):
                rows = pa.concat_batches([*pending, batch.slice(offset, batch_size)])
                if self.opaque:
                    rows = Stack(rows, self).visible()
                last_block_start = self.block_starts(rows)[-1]
                pending = [rows.slice(last_block_start)]
                if last_block_start:
                    yield rows.slice(0, last_block_start)
        yield from pending


def _pack(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack records into one binary value per group, given each group's start index."""
    offsets = np.append(starts, len(records)) * records.shape[1] * _WORD_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(records.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
