"""Connected components of a graph of any size and diameter.

Each task first computes the components of its own edges. This resolves all components within one
partition, so only cross-partition edges go through the large-star/small-star iterations of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in component size. No step collects a component, or a node's neighbours, in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.operators.materialize import (
    checkpoint_frame,
    prepare_join_side,
    checkpoint_and_sum,
)

LINKS_PER_CHUNK = 2_000_000


def label_components(n_nodes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component.

    Nodes are numbered 0 to ``n_nodes - 1``, and edge i connects ``first[i]`` and ``second[i]``.
    """
    root = np.arange(n_nodes)
    while len(first):
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        first, second = root[first], root[second]
        is_unmerged = first != second
        first = first[is_unmerged]
        second = second[is_unmerged]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (bigint ``a``, ``b``) to its ``component``'s smallest node."""
    stars = _local_stars(edges)
    nodes, n_unresolved = _smallest_roots(stars)
    if not n_unresolved:
        return nodes
    cross_edges = (
        stars.join(nodes, "node")
        .filter("root != component")
        .select("root", "component")
    )
    while n_unresolved:
        stars = _local_stars(
            _resolve_min_roots(_large_star(cross_edges.toDF("a", "b")))
        )
        merged, n_unresolved = _smallest_roots(stars)
        cross_edges = stars.filter("node != root")
    return nodes.join(
        merged.toDF("component", "merged"), "component", "left"
    ).selectExpr("node", "coalesce(merged, component) AS component")


def _local_stars(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its smallest reachable ``root``, once per edge chunk containing it."""
    stars = edges.select("a", "b").mapInArrow(
        _stars_by_chunk, "node bigint, root bigint"
    )
    return checkpoint_frame(stars)


def _stars_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_size(batches, len, LINKS_PER_CHUNK):
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = label_components(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _smallest_roots(stars: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's smallest root and the count of multi-root nodes (0 means converged)."""
    nodes = stars.groupBy("node").agg(
        expr("min(root) AS component"), expr("int(min(root) != max(root)) AS is_split")
    )
    nodes, n_unresolved = checkpoint_and_sum(nodes, "is_split")
    return nodes.drop("is_split"), n_unresolved


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Output has ``a > b``."""
    symmetric = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    min_nodes = prepare_join_side(
        symmetric.groupBy("a").agg(expr("least(a, min(b)) AS smallest"))
    )
    return (
        symmetric.filter("b > a")
        .join(min_nodes, "a")
        .selectExpr("b AS a", "smallest AS b")
    )


def _resolve_min_roots(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum (the small-star step)."""
    min_nodes = edges.groupBy("a").agg(expr("min(b) AS smallest"))
    rewired = edges.join(min_nodes, "a").selectExpr(
        "if(b = smallest, a, b) AS a", "smallest AS b"
    )
    return rewired.distinct()
