"""A binary random forest stored as a table of nodes, and functions to score imagery with it.

Tiles are scored in batches within their partitions, without being exploded and reassembled. Scoring
uses NumPy because, as SQL, twenty trees exceed the JVM's method size limit for compilation.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cropweave.functions import arrays, pixels
from cropweave.functions.batches import Fields, TileBatch, TileFunction
from cropweave.functions.sampling import SEED
from cropweave.operators.materialize import collect_small
from cropweave.schema import BANDS
from cropweave.sources.tables import TABLE_SCHEMAS, create_small_df

LEAF = -1
# A pixel is classified as soy if its score exceeds this threshold.
SOY_THRESHOLD = 0.5
MAX_NODES = 500_000
# Pixels per chunk, small enough for the working arrays to fit in the CPU cache.
_CHUNK_SIZE = 65_536
# Subtrees up to this depth are evaluated in full, which is faster than splitting pixels by branch.
_SHALLOW_DEPTH = 6


class Node(NamedTuple):
    """A tree node. Node n routes a pixel to 2n if its band value <= threshold, else to 2n + 1."""

    band_no: int
    threshold: float
    soy_share: float


Tree = dict[int, Node]


@dataclass(frozen=True)
class Forest:
    """Trees keyed by node number (root = 1). A pixel's score is its leaves' mean ``soy_share``."""

    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "Forest":
        """Load a forest from a table of ``tree_no``, ``node_no`` and the :class:`Node` fields."""
        return cls.from_rows(collect_small(nodes, MAX_NODES, "forest nodes"))

    @classmethod
    def from_rows(cls, rows: Iterable) -> "Forest":
        """Build a forest from records that expose the node table's columns as attributes."""
        trees: dict[int, Tree] = {}
        for row in rows:
            node = Node(row.band_no, row.threshold, row.soy_share)
            trees.setdefault(row.tree_no, {})[row.node_no] = node
        return cls(tuple(trees[tree_no] for tree_no in sorted(trees)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to the node table that :meth:`from_table` loads."""
        nodes = [
            (i, no, *node)
            for i, tree in enumerate(self.trees)
            for no, node in tree.items()
        ]
        return create_small_df(spark, nodes, TABLE_SCHEMAS["forest_nodes"])

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Score pixels given as a (bands, pixels) matrix of values from 0 to 65535."""
        if not self.trees:
            raise ValueError("A forest without trees cannot score pixels.")
        total = np.zeros(values.shape[1])
        for start in range(0, len(total), _CHUNK_SIZE):
            chunk = values[:, start : start + _CHUNK_SIZE].astype(np.uint16)
            for tree in self.trees:
                depth = max(tree).bit_length() - 1
                total[start : start + _CHUNK_SIZE] += _leaf_scores(
                    tree, 1, depth, chunk
                )
        return total / len(self.trees)


def _goes_left(node: Node, values: np.ndarray) -> np.ndarray:
    threshold = int(min(max(node.threshold, -1), 65535) // 1)
    return values[node.band_no] <= threshold


def _leaf_scores(tree: Tree, root: int, depth: int, values: np.ndarray) -> np.ndarray:
    """Return the ``soy_share`` of the leaf that each pixel reaches from ``root``."""
    if depth > _SHALLOW_DEPTH and tree[root].band_no != LEAF:
        left_mask = _goes_left(tree[root], values)
        scores = np.empty(len(left_mask))
        for child, mask in ((2 * root, left_mask), (2 * root + 1, ~left_mask)):
            if mask.any():
                scores[mask] = _leaf_scores(
                    tree, child, depth - 1, values.compress(mask, 1)
                )
        return scores
    shares: list[float] = []
    leaf_indices = _leaf_indices(tree, root, values, shares)
    return np.take(shares, leaf_indices)


def _leaf_indices(
    tree: Tree, node_no: int, values: np.ndarray, shares: list[float]
) -> np.ndarray:
    """Append leaf values to ``shares`` right to left and return each pixel's index (branchless)."""
    node = tree[node_no]
    if node.band_no == LEAF:
        shares.append(node.soy_share)
        return np.uint8(len(shares) - 1)
    right = _leaf_indices(tree, 2 * node_no + 1, values, shares)
    left = _leaf_indices(tree, 2 * node_no, values, shares)
    return right + _goes_left(node, values).view(np.uint8) * (left - right)


# SQL expressions over the output of score_tiles.
PIXEL_SCORE = pixels.element("score")
PIXEL_CLASS = pixels.element("prediction")
IS_SCORED = f"{PIXEL_CLASS} IS NOT NULL"


def score_tiles(
    tiles: DataFrame,
    forest: Forest,
    clear_only: bool = False,
    with_scores: bool = False,
) -> DataFrame:
    """Add a ``prediction`` tile, ``n_scored``, ``n_soy`` and optionally a ``score`` tile.

    Both tiles are null wherever a pixel is invalid or, with ``clear_only``, not clear.
    """

    def forest_scores(batch: TileBatch) -> Fields:
        is_scored = batch.is_clear() if clear_only else batch.is_valid()
        scores = forest.scores(np.stack([batch.readings(band) for band in BANDS]))
        is_soy = is_scored & (scores > SOY_THRESHOLD)
        return {
            "prediction": batch.to_tiles(is_soy.astype(np.int32), is_scored),
            "n_scored": batch.count(is_scored),
            "n_soy": batch.count(is_soy),
        } | ({"score": batch.to_tiles(scores, is_scored)} if with_scores else {})

    output_schema = "prediction array<int>, n_scored int, n_soy int"
    output_schema += ", score array<double>" if with_scores else ""
    return TileFunction(forest_scores, ["nodata", *BANDS], output_schema).add_to(tiles)


def score_sampled_pixels(
    tiles: DataFrame, forest: Forest, fraction: float
) -> DataFrame:
    """Score a random sample of clear pixels, adding ``n_clear``, ``n_sampled`` and ``n_soy``.

    ``n_soy`` counts sampled pixels only. Sampling is seeded by ``tile_id``, so it is deterministic.
    """

    def sampled_scores(batch: TileBatch) -> Fields:
        seeds = arrays.mix64(batch.column("tile_id").view(np.uint64) + np.uint64(SEED))
        draws = arrays.mix64(
            batch.spread(seeds) + arrays.positions_within(batch.sizes).view("u8")
        )
        is_clear = batch.is_clear()
        is_sampled = is_clear & (draws < fraction * 2.0**64)
        sample_indices = np.flatnonzero(is_sampled)
        is_soy = np.zeros_like(is_clear)
        scores = forest.scores(
            np.stack([batch.readings(band)[sample_indices] for band in BANDS])
        )
        is_soy[sample_indices] = scores > SOY_THRESHOLD
        masks = {"n_clear": is_clear, "n_sampled": is_sampled, "n_soy": is_soy}
        return {name: batch.count(mask) for name, mask in masks.items()}

    output_schema = "n_clear int, n_sampled int, n_soy int"
    return TileFunction(
        sampled_scores, ["tile_id", "nodata", *BANDS], output_schema
    ).add_to(tiles)


def predict_pixel_class(forest: Forest) -> Column:
    """Return the predicted class for rows that each hold the eight bands of one valid pixel."""

    @arrow_udf("int")
    def forest_class(*bands: pa.Array) -> pa.Array:
        scores = forest.scores(np.stack([band.to_numpy() for band in bands]))
        return pa.array((scores > SOY_THRESHOLD).astype(np.int32))

    return forest_class(*BANDS)
