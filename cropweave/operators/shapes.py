"""Spatial relationships among polygons and degree cells. Polygon edges are straight in lon/lat."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import cells, geometry
from cropweave.functions.common import computed_once, let, struct
from cropweave.functions.contacts import Group
from cropweave.operators.box_join import join_boxes_to_shapes, join_shapes_to_shapes
from cropweave.operators.components import connected_components
from cropweave.operators.materialize import (
    checkpoint_frame,
    prepare_join_side,
    checkpoint_and_sum,
    spread,
)
from cropweave.operators.overlay import filter_usable_shapes
from cropweave.schema import EXTENT_COLUMNS

# Once this many shapes share a point, linking them through it is cheaper than pairwise comparison.
CLIQUE_SIZE = 64
POINTS_PER_BUNDLE = 2**17


def with_canonical_id(features: DataFrame, alike_in: Sequence[str] = ()) -> DataFrame:
    """Add ``first_id``: the smallest feature_id among the valid features with identical polygons.

    Processing only canonical features avoids a cost quadratic in the number of duplicates.
    """
    keyed = features.selectExpr("*", "geometry.polygons AS copy_key")
    key = [*alike_in, "copy_key"]
    groups = keyed.groupBy(*key).agg(
        expr("min(feature_id) AS first_id"), expr("count(*) AS n")
    )
    duplicates = prepare_join_side(groups.filter("n > 1").drop("n"))
    return keyed.join(duplicates, key, "left").selectExpr(
        *features.columns, "coalesce(first_id, feature_id) AS first_id"
    )


def find_intersecting_pairs(
    shapes: DataFrame, others: DataFrame, where: str = "true"
) -> DataFrame:
    """Return the ``id`` and ``other_id`` of valid shapes (``id``, ``geometry``) that intersect.

    Only pairs that satisfy ``where`` are tested. A pair of large shapes may appear more than once.
    """
    lines = f"{geometry.rings()} AS lines"
    sides = [
        spread(side).selectExpr("* EXCEPT (geometry)", lines)
        for side in (shapes, others)
    ]
    candidates = join_shapes_to_shapes(*sides).filter(where)
    intersects = geometry.shapes_intersect("lines", "other_lines", "box")
    return candidates.filter(intersects).select("id", "other_id")


def group_connected_features(features: DataFrame) -> DataFrame:
    """Label each valid feature with the smallest feature_id in its connected component.

    Two features are connected if their shapes intersect.
    """
    shapes = spread(filter_usable_shapes(features).select("feature_id", "geometry"))
    with_ids = checkpoint_frame(with_canonical_id(shapes))
    distinct = with_ids.filter("feature_id = first_id").selectExpr(
        "feature_id AS id", "geometry"
    )
    components = connected_components(_spanning_links(distinct)).toDF(
        "first_id", "block_id"
    )
    return with_ids.join(components, "first_id", "left").selectExpr(
        "feature_id", "coalesce(block_id, first_id) AS block_id"
    )


def _spanning_links(shapes: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as the full intersection graph.

    Shapes that contain a common point intersect. Where many do, they are merged into a *cluster*
    (the ``heap`` column) with one edge each, and only unclustered shapes are compared pairwise.
    """
    probes = _lattice_points(shapes)
    hotspots, n_hotspots = checkpoint_and_sum(
        probes.groupBy("x", "y").count().filter(f"count >= {CLIQUE_SIZE}")
    )
    if not n_hotspots:
        return find_intersecting_pairs(shapes, shapes, where="id < other_id").toDF(
            "a", "b"
        )
    contains = geometry.contains_point(
        geometry.edges_in_y_range(geometry.rings(), "y", "y"), "x", "y"
    )
    hits = checkpoint_frame(
        probes.join(hotspots, ["x", "y"]).filter(contains).select("x", "y", "id")
    )
    min_ids = prepare_join_side(hits.groupBy("x", "y").agg(expr("min(id) AS b")))
    clusters = connected_components(
        hits.join(min_ids, ["x", "y"]).selectExpr("id AS a", "b")
    )
    anchors = hits.groupBy("id").agg(expr("min(struct(x, y)) AS spot"))
    labelled = checkpoint_frame(
        shapes.join(clusters.toDF("id", "heap").join(anchors, "id"), "id", "left")
    )
    unclustered = labelled.filter("heap IS NULL").select("id", "geometry")
    pairs = find_intersecting_pairs(
        unclustered, unclustered, where="id < other_id"
    ).toDF("a", "b")
    return pairs.union(clusters).union(
        _links_to_cliques(labelled.filter("heap IS NOT NULL"), unclustered)
    )


def _links_to_cliques(clustered: DataFrame, unclustered: DataFrame) -> DataFrame:
    """Return edges from each cluster to the other clusters and unclustered shapes it intersects.

    Clusters are split into bundles of bounded size. Bundles are compared as a whole rather than
    shape by shape, and the comparison stops at the first intersection that links their clusters.
    """
    lines = geometry.rings()
    bbox = computed_once(box=geometry.envelope(geometry.vertices()))
    n_bundles = (
        f"ceil(sum(size({geometry.vertices()})) / {POINTS_PER_BUNDLE}) AS n_bundles"
    )
    bundle_counts = prepare_join_side(clustered.groupBy("spot").agg(expr(n_bundles)))
    members = clustered.join(bundle_counts, "spot").selectExpr("*", bbox)
    extent = struct(**{edge: f"{edge[1:]}(box.{edge})" for edge in EXTENT_COLUMNS})
    bundles = members.groupBy(
        "heap", "spot", expr("pmod(xxhash64(id), n_bundles)")
    ).agg(
        expr("min(id) AS id"),
        expr(f"collect_list({lines}) AS shapes"),
        expr(f"{extent} box"),
    )
    bundles = checkpoint_frame(bundles.select("id", "heap", "shapes", "box"))
    all_bundles = bundles.union(
        unclustered.selectExpr("id", "id AS heap", f"array({lines})", bbox)
    )
    ring = geometry.rectangle_ring(*(f"box.{edge}" for edge in EXTENT_COLUMNS))
    envelopes = bundles.selectExpr(
        "id AS other_id", "heap AS other_heap", f"array({ring}) AS lines"
    )
    candidates = join_boxes_to_shapes(
        all_bundles.select("id", "heap", "box"), envelopes
    )
    pairs = (
        candidates.filter("heap != other_heap")
        .join(all_bundles.select("id", "shapes"), "id")
        .join(bundles.selectExpr("id AS other_id", "shapes AS others"), "other_id")
        .select("heap", "other_heap", "shapes", "others")
    )
    return pairs.mapInArrow(_link_intersecting_bundles, "a bigint, b bigint")


def _link_intersecting_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = set()
        for a, b, shapes, others in zip(*batch.columns, strict=True):
            link = tuple(sorted((a.as_py(), b.as_py())))
            if link not in links and Group.of(shapes.values).meets(
                Group.of(others.values)
            ):
                links.add(link)
        if links:
            yield pa.record_batch(list(map(list, zip(*links))), names=["a", "b"])


def _lattice_points(shapes: DataFrame) -> DataFrame:
    """Sample a few points (``x``, ``y``) per shape, on a lattice shared by similar-sized shapes."""

    def explode_axis(axis: str) -> str:
        low, high = f"box.{axis}min", f"box.{axis}max"
        step = f"pow(2, floor(log2(greatest({high} - {low}, 1e-9D) / 2)))"
        indices = f"sequence(floor({low} / step) + 1, floor({high} / step))"
        return f"explode({let('step', step, f'transform({indices}, i -> i * step)')}) AS {axis}"

    with_bbox = shapes.selectExpr(
        "*", computed_once(box=geometry.envelope(geometry.vertices()))
    )
    return with_bbox.selectExpr("*", explode_axis("x")).selectExpr(
        "* EXCEPT (box)", explode_axis("y")
    )


def cells_with_vertices(features: DataFrame) -> DataFrame:
    """Return the degree cells containing vertices of valid features, with ``n_features`` each."""
    vertex_cells = filter_usable_shapes(features).selectExpr(
        f"inline({cells.vertex_cells()})"
    )
    return vertex_cells.groupBy("cell_lon", "cell_lat").agg(
        expr("count(*) AS n_features")
    )


def find_intersecting_cells(features: DataFrame) -> DataFrame:
    """Return the closed degree cells each valid feature intersects, with a ``has_vertex`` flag."""

    def explode_cell_range(axis: str) -> str:
        return f"explode(sequence(int(ceil(box.{axis}min)), int(floor(box.{axis}max)) + 1))"

    edges = geometry.edges_in_y_range("lines", "(cell_lat - 1)", "cell_lat")
    cell_bounds = ("(cell_lon - 1)", "(cell_lat - 1)", "cell_lon", "cell_lat")
    return (
        filter_usable_shapes(features)
        .selectExpr(
            "feature_id",
            computed_once(
                lines=geometry.rings(),
                box=geometry.envelope(geometry.vertices()),
                occupied=cells.vertex_cells(),
            ),
        )
        .selectExpr("*", f"{explode_cell_range('y')} AS cell_lat")
        .selectExpr("* EXCEPT (lines)", f"{edges} AS edges")
        .selectExpr("*", f"{explode_cell_range('x')} AS cell_lon")
        .selectExpr(
            "*", "array_contains(occupied, struct(cell_lon, cell_lat)) AS has_vertex"
        )
        .filter(f"has_vertex OR {geometry.intersects_rectangle('edges', *cell_bounds)}")
        .select("feature_id", "cell_lon", "cell_lat", "has_vertex")
    )
