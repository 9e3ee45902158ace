"""Spatial join on overlapping bounding boxes, implemented as one equi-join on a multi-level grid.

Box sizes vary by orders of magnitude, so no single cell size fits them all. Each row has a home
level at which its box spans few cells, and a pair is joined at the coarser of its two home levels.
A row is a *host* at its home level and a *probe* at the levels it is replicated to. The host's side
(``left_hosts``) is part of the join key, so two probes never match and the cost of a coarse cell is
bounded by its host count times its probe count.

Three techniques keep a large polygon from becoming a hot key:

* it is split across up to ``SHAPE_SPAN`` squared cells;
* each cell gets only the nearby part of its outline;
* the coarsest levels are salted: hosts are replicated to every salt and each probe hashes to one.

Splitting a small polygon gains nothing, as each cell would get most of its outline. It is instead
promoted one level, where one copy is usually enough, unless the cells there hold too many boxes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from cropweave.functions.common import clamp, computed_once, double, let, struct
from cropweave.functions.geometry import (
    boxes_intersect,
    box_intersection,
    envelope,
    longer_side,
)
from cropweave.operators.materialize import (
    checkpoint_frame,
    prepare_join_side,
    materialize_parquet,
)
from cropweave.schema import EXTENT_COLUMNS
from cropweave.session import task_count

FINEST_CELL_DEGREES = 1 / 128
LEVEL_FACTOR = 16
SHAPE_SPAN = 32
# A shape is small if it spans fewer finest-level cells than this, which is twice a cell's extent.
SMALL_SHAPE_SPAN = 4
# Approximate cap on boxes per cell compared with a small shape to avoid replicating its outline.
MAX_BOXES_PER_CELL = 2**13
# Maximum home level for shapes. Cells at this level are 32 degrees wide.
TOP_SHAPE_LEVEL = 3
# Number of salts per level; the last value also applies to all higher levels.
SALTS = (1, 1, 8, 64)
CHAIN_EDGES = 32
# The bounding box of all lon/lat shapes, and a level whose cells are larger than that box.
WORLD = struct(xmin="-180D", ymin="-90D", xmax="180D", ymax="90D")
_WORLD_LEVEL = 4

_CELL_KEY = ("cell_x", "cell_y", "level", "left_hosts", "salt")
_JOIN_COLUMNS = ("box", "other_box", "cell_size", *_CELL_KEY)
# A cell's extent is the 2x2 block of cells that has it in the lower-left corner.
_CELL_EXTENT = struct(
    xmin="cell_x * cell_size",
    ymin="cell_y * cell_size",
    xmax="(cell_x + 2) * cell_size",
    ymax="(cell_y + 2) * cell_size",
)


@dataclass(frozen=True)
class Plane:
    """The key columns that identify a coordinate system, and its approximate units per degree."""

    keys: Sequence[str] = ()
    units_per_degree: str = "1D"

    @property
    def cell_size(self) -> str:
        finest_size = f"{self.units_per_degree} * {double(FINEST_CELL_DEGREES)}"
        return f"({finest_size} * pow({LEVEL_FACTOR}, level))"

    def home_level(self, span: int) -> str:
        """Return SQL for the finest level at which ``box`` is under ``span`` cells on each axis."""
        degrees = f"{longer_side('box')} / {self.units_per_degree}"
        ratio = f"{degrees} / {double(0.999999 * span * FINEST_CELL_DEGREES)}"
        return f"int(ceil(log({LEVEL_FACTOR}, {clamp(ratio, '1D', '1e300D')})))"


LON_LAT_PLANE = Plane()


def join_boxes_to_shapes(
    boxes: DataFrame, shapes: DataFrame, plane: Plane = LON_LAT_PLANE
) -> DataFrame:
    """Join each row with a ``box`` to every shape whose envelope intersects it, exactly once.

    ``shapes`` stores its rings in ``lines``. In the result, ``lines`` is a simplified outline that
    is equivalent to the original within the box.
    """
    left = boxes.selectExpr("*", f"{plane.home_level(span=1)} AS home")
    right = _promote_small_shapes(_with_home_level(shapes, plane), boxes, plane)
    pairs = _join_on_cells(
        _box_cells(left, plane),
        _shape_cells(right, plane, _max_home_level(left)),
        plane,
    )
    return pairs.drop(*_JOIN_COLUMNS)


@dataclass(frozen=True)
class ShapeIndex:
    """A reusable spatial index of lon/lat shapes, split into grid cells once and stored sorted."""

    cells: DataFrame

    @classmethod
    def of(cls, shapes: DataFrame) -> "ShapeIndex":
        """Build an index of shapes that store their rings in ``lines``.

        Each file holds one level of one latitude range. Shapes are range-partitioned by latitude
        before being exploded, so the many resulting cells are written once and never shuffled.
        """
        plane = LON_LAT_PLANE
        n_partitions = task_count(shapes.sparkSession)
        # The hash avoids skew by letting shapes at the same latitude be split across partitions.
        range_keys = expr("array_min(flatten(lines).y)"), xxhash64(*shapes.columns)
        # Checkpoint because Spark reads the input twice, first to sample the range boundaries.
        partitioned = checkpoint_frame(shapes).repartitionByRange(
            n_partitions, *range_keys
        )
        cells = _shape_cells(
            _with_home_level(partitioned, plane), plane, lit(_WORLD_LEVEL)
        )
        partition_cols = ["left_hosts", "level"]
        sorted_cells = cells.sortWithinPartitions(*partition_cols, "cell_y", "cell_x")
        return cls(
            materialize_parquet(
                sorted_cells, "shape-index", partition_by=partition_cols
            )
        )

    def join(self, boxes: DataFrame) -> DataFrame:
        """Join like :func:`join_boxes_to_shapes`, reading only the index cells near the boxes."""
        left = (
            boxes.filter(boxes_intersect("box", WORLD))
            .withColumn("box", expr(box_intersection("box", WORLD)))
            .selectExpr("*", f"{LON_LAT_PLANE.home_level(span=1)} AS home")
        )
        box_cells = prepare_join_side(_box_cells(left, LON_LAT_PLANE))
        bound_exprs = [
            f"coalesce({edge[1:]}(box.{edge}), 0)" for edge in EXTENT_COLUMNS
        ]
        *bounds, max_level = box_cells.selectExpr(
            *bound_exprs, "max(if(left_hosts, level, 0))"
        ).first()
        candidates = self.cells.filter(
            boxes_intersect(
                "other_box", struct(**dict(zip(EXTENT_COLUMNS, map(double, bounds))))
            )
        ).filter(f"NOT left_hosts OR level <= {max_level or 0}")
        return _join_on_cells(box_cells, candidates, LON_LAT_PLANE).drop(*_JOIN_COLUMNS)


def join_shapes_to_shapes(shapes: DataFrame, other_shapes: DataFrame) -> DataFrame:
    """Join lon/lat shapes (``id``, ``lines``) whose envelopes intersect.

    Each pair yields one row per ``box`` in a set that covers the intersection of its envelopes,
    with outlines that are exact within that box. ``other_shapes`` columns are prefixed ``other_``.
    """
    plane = LON_LAT_PLANE
    left = _with_home_level(shapes, plane)
    right = _with_home_level(other_shapes, plane)
    left_replicas = _replicate_by_level_and_salt(
        _with_chains(left), plane, is_left=True, highest_visit=_max_home_level(right)
    )
    right_replicas = _replicate_by_level_and_salt(
        _with_chains(right), plane, is_left=False, highest_visit=_max_home_level(left)
    )
    right_cells = _outline_cells(right_replicas).withColumnsRenamed(
        {name: f"other_{name}" for name in ("id", "lines", "box")}
    )
    box = box_intersection("box", "other_box", _CELL_EXTENT)
    return _join_on_cells(_outline_cells(left_replicas), right_cells, plane).selectExpr(
        "id", "other_id", "lines", "other_lines", computed_once(box=box)
    )


def _box_cells(boxes: DataFrame, plane: Plane) -> DataFrame:
    # Boxes are cheap to replicate to every level; outlines probe only the levels in use.
    replicas = _replicate_by_level_and_salt(
        boxes, plane, is_left=True, highest_visit=lit(TOP_SHAPE_LEVEL)
    )
    # Shapes probe only levels above their home level, so a host box at level 0 can never match.
    return _explode_cells(
        _explode_cells(replicas.filter("level > 0 OR NOT left_hosts"), "y"), "x"
    )


def _shape_cells(shapes: DataFrame, plane: Plane, highest_visit: Column) -> DataFrame:
    replicas = _replicate_by_level_and_salt(
        _with_chains(shapes), plane, False, highest_visit
    )
    return _outline_cells(replicas).withColumnRenamed("box", "other_box")


def _with_home_level(shapes: DataFrame, plane: Plane) -> DataFrame:
    with_box = shapes.selectExpr("*", computed_once(box=envelope("flatten(lines)")))
    home_level = f"least({plane.home_level(SHAPE_SPAN)}, {TOP_SHAPE_LEVEL})"
    return with_box.selectExpr("*", f"{home_level} AS home")


def _promote_small_shapes(
    shapes: DataFrame, boxes: DataFrame, plane: Plane
) -> DataFrame:
    """Set ``home`` to level 1 for small shapes, unless any cell there holds too many boxes."""
    cell_coords = [expr(f"floor(box.{axis}min / {plane.cell_size})") for axis in "xy"]
    box_counts = (
        boxes.withColumn("level", lit(1)).groupBy(*plane.keys, *cell_coords).count()
    )
    within_limit = box_counts.selectExpr(f"max(count) <= {MAX_BOXES_PER_CELL}").scalar()
    is_small = expr(f"{plane.home_level(SMALL_SHAPE_SPAN)} = 0")
    return shapes.withColumn(
        "home", when(is_small & within_limit, 1).otherwise(col("home"))
    )


def _with_chains(shapes: DataFrame) -> DataFrame:
    """Split ``lines`` into short ``chains``, each with its own bounding box."""
    chain = let(
        "points",
        f"slice(line, first_point, {CHAIN_EDGES + 1})",
        struct(points="points", box=envelope("points")),
    )
    chains = f"""flatten(transform(lines, line ->
        transform(sequence(1, size(line) - 1, {CHAIN_EDGES}), first_point -> {chain})))"""
    return shapes.selectExpr("* EXCEPT (lines)", f"{chains} AS chains")


def _max_home_level(rows: DataFrame) -> Column:
    return rows.selectExpr("coalesce(max(home), 0)").scalar()


def _replicate_by_level_and_salt(
    rows: DataFrame, plane: Plane, is_left: bool, highest_visit: Column
) -> DataFrame:
    """Replicate each row for every level and salt at which it is a host or a probe.

    When both rows of a pair have the same home level, the right side is the host.
    """

    def salt_count(level: str) -> str:
        return f"coalesce(get(array{SALTS!r}, {level}), {SALTS[-1]})"

    host = struct(left_hosts=str(is_left), level="home", salt="salt")
    probe = struct(
        left_hosts=str(not is_left),
        level="level",
        salt=f"pmod(hash(box), {salt_count('level')})",
    )
    is_probed = "level >= home" if is_left else "level > home"
    replica_keys = f"""concat(
        transform(sequence(0, {salt_count('home')} - 1), salt -> {host}),
        transform(filter(sequence(0, highest_visit), level -> {is_probed}), level -> {probe}))"""
    return (
        rows.withColumn("highest_visit", highest_visit)
        .selectExpr("* EXCEPT (home, highest_visit)", f"inline({replica_keys})")
        .selectExpr("*", f"{plane.cell_size} AS cell_size")
    )


def _explode_cells(replicas: DataFrame, axis: str) -> DataFrame:
    first, last = (f"floor(box.{axis}{bound} / cell_size)" for bound in ("min", "max"))
    return replicas.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
    )


def _outline_cells(replicas: DataFrame) -> DataFrame:
    """Explode shapes to one row per cell, with ``lines`` that are exact within the cell's extent.

    Chains above or below the extent are dropped. Chains to its left or right are reduced to their
    endpoints, which preserves their crossing parity with any horizontal line.
    """

    def overlaps_extent(axis: str) -> str:
        return f"""chain.box.{axis}max >= cell_{axis} * cell_size
            AND chain.box.{axis}min <= (cell_{axis} + 2) * cell_size"""

    endpoints = "array(chain.points[0], element_at(chain.points, -1))"
    strips = _explode_cells(replicas, "y").withColumn(
        "chains", expr(f"filter(chains, chain -> {overlaps_extent('y')})")
    )
    lines = f"transform(chains, chain -> if({overlaps_extent('x')}, chain.points, {endpoints}))"
    return _explode_cells(strips, "x").selectExpr(
        "* EXCEPT (chains)", f"{lines} AS lines"
    )


def _join_on_cells(left: DataFrame, right: DataFrame, plane: Plane) -> DataFrame:
    """Join on the cell key and deduplicate by keeping every second cell of a pair's overlap."""

    def is_reference_cell(axis: str) -> str:
        first_cell = f"floor(greatest(box.{axis}min, other_box.{axis}min) / cell_size)"
        return f"((cell_{axis} - {first_cell}) & 1) = 0"

    # Size estimates ignore generators, so without the hint Spark may broadcast a large side.
    pairs = left.join(right.drop("cell_size").hint("merge"), [*_CELL_KEY, *plane.keys])
    return pairs.filter(
        f"{boxes_intersect('box', 'other_box')} AND {is_reference_cell('x')} AND {is_reference_cell('y')}"
    )
