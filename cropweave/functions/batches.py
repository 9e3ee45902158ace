"""Computing on many tiles at once with NumPy.

Spark interprets array lambdas element by element. Where a tile goes in and a tile comes out, an
Arrow batch is several times faster; pixels that are filtered or aggregated stay in Spark SQL.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

from cropweave.functions import arrays
from cropweave.schema import BANDS, LAND, WATER

# Readings run from 0 to 65535, which leaves this value free to stand for nodata.
MISSING = -1
# Few enough for the working arrays to stay in the processor's cache.
PIXELS_PER_BATCH = 2**17


class TileBatch:
    """Tile rows whose pixels are laid end to end, so one array operation serves them all."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.widths, self.heights = self.column("n_cols"), self.column("n_rows")
        self.sizes = self.widths * self.heights
        self.starts = arrays.offsets(self.sizes)[:-1]
        self._readings: dict[str, np.ndarray] = {}

    def column(self, name: str) -> np.ndarray:
        """A numeric column with one value per tile."""
        return pc.fill_null(self.rows[name], MISSING).to_numpy()

    def spread(self, per_tile: np.ndarray) -> np.ndarray:
        """Each tile's value, repeated for all its pixels."""
        return np.repeat(per_tile, self.sizes)

    def pixel_index(self) -> tuple[np.ndarray, np.ndarray]:
        """The row and the column of each pixel within its tile."""
        row_widths = np.repeat(self.widths, self.heights)
        rows = np.repeat(arrays.positions_within(self.heights), row_widths)
        return rows, arrays.positions_within(row_widths)

    def readings(self, band: str) -> np.ndarray:
        """A band's value at each pixel, or ``MISSING``. A ``nodata`` column is honoured."""
        if band not in self._readings:
            values = arrays.flatten(self.rows[band], self.sizes, MISSING)
            if "nodata" in self.rows.schema.names:
                values = np.where(
                    values == self.spread(self.column("nodata")), MISSING, values
                )
            self._readings[band] = values
        return self._readings[band]

    def is_valid(self, bands: Sequence[str] = BANDS) -> np.ndarray:
        """Where none of the bands is nodata."""
        return np.all([self.readings(band) != MISSING for band in bands], axis=0)

    def is_clear(self) -> np.ndarray:
        """Where a pixel is valid and shows land or water."""
        quality = self.readings("quality")
        return self.is_valid() & ((quality == LAND) | (quality == WATER))

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of integers over each tile."""
        return np.add.reduceat(values, self.starts, dtype=np.int64)

    def count(self, condition: np.ndarray) -> np.ndarray:
        """The number of each tile's pixels at which a condition holds."""
        return self.total(condition).astype(np.int32)

    def to_tiles(self, values: np.ndarray, present: np.ndarray) -> pa.Array:
        """One row-major array per tile, null where a value is not ``present``."""
        return arrays.to_lists(values, self.sizes, present)


Fields = dict[str, pa.Array | np.ndarray]
# How much work each tile of a batch is, counted in pixels.
Cost = Callable[[TileBatch], np.ndarray]
_SIZES: Cost = attrgetter("sizes")


def steps(
    batches: Iterable[pa.RecordBatch], cost: Cost = _SIZES
) -> Iterator[TileBatch]:
    """Tile rows again, in batches of a size that is quick to work on."""
    for rows in batches:
        yield from map(
            TileBatch, arrays.split_batch(rows, cost(TileBatch(rows)), PIXELS_PER_BATCH)
        )


@dataclass(frozen=True)
class TileFunction:
    """A ``kernel`` that computes the columns in ``returns`` from a tile's size and ``inputs``."""

    kernel: Callable[[TileBatch], Fields]
    inputs: Sequence[str]
    returns: str
    cost: Cost = _SIZES

    def column(self) -> Column:
        """The results as a struct, around which Spark prunes columns and pushes filters."""
        names = ["n_cols", "n_rows", *self.inputs]

        def apply(*columns: pa.Array) -> pa.Array:
            rows = pa.record_batch(list(columns), names=names)
            results = [
                pa.record_batch(self.kernel(step)) for step in steps([rows], self.cost)
            ]
            return pa.concat_batches(results).to_struct_array()

        apply.__name__ = self.kernel.__name__
        return arrow_udf(apply, self.returns)(*names)

    def add_to(self, tiles: DataFrame) -> DataFrame:
        """The tiles with the results as columns, which replace any of the same name."""
        return apply_tile_functions(tiles, [self])

    def expand(
        self, tiles: DataFrame, keep: Sequence[str], each: str | None = None
    ) -> DataFrame:
        """The columns ``keep``, the tile's size and the results, if those dwarf the inputs.

        A UDF has to answer a whole batch of rows at once; here they are answered a few at a time.
        With ``each``, a list of structs, a tile is repeated for every struct and gains its fields.
        """
        kept = [*keep, "n_cols", "n_rows"]

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for step in steps(
                _explode_batches(batches, each) if each else batches, self.cost
            ):
                yield pa.record_batch(
                    {name: step.rows[name] for name in kept} | self.kernel(step)
                )

        described = (tiles.select("*", inline(each)) if each else tiles).select(*kept)
        schema = StructType([*described.schema, *StructType.fromDDL(self.returns)])
        needed = [name for name in tiles.columns if name in (*kept, *self.inputs, each)]
        return tiles.select(*needed).mapInArrow(apply, schema)


def _explode_batches(
    batches: Iterable[pa.RecordBatch], each: str
) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        owners = arrays.owners(arrays.lengths(rows[each]))
        items = pa.RecordBatch.from_struct_array(rows[each].flatten()).append_column(
            each, owners
        )
        for some in arrays.split_batch(
            items, TileBatch(rows).sizes[owners], PIXELS_PER_BATCH
        ):
            copies = rows.drop_columns(each).take(some[each])
            names = copies.column_names + some.column_names
            yield pa.record_batch(copies.columns + some.columns, names=names)


def apply_tile_functions(
    tiles: DataFrame, functions: Sequence[TileFunction]
) -> DataFrame:
    """One row per tile and function, for functions that return the same columns."""
    replaced = StructType.fromDDL(functions[0].returns).names
    # Unlike struct.*, the generator keeps a later filter from evaluating a function again.
    results = inline(array(*(function.column() for function in functions)))
    return tiles.select(
        *(f"`{name}`" for name in tiles.columns if name not in replaced), results
    )
