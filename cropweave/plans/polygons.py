"""Polygon-only queries: validation, spatial joins and degree cell coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions import cells, crs, geometry
from cropweave.functions.common import computed_once
from cropweave.operators import shapes
from cropweave.operators.manifest import collect_interval_numbers, list_required_scenes
from cropweave.operators.materialize import prepare_join_side
from cropweave.operators.overlay import filter_usable_shapes
from cropweave.schema import CLASSES, SCENE_KEY
from cropweave.sources.tables import read_table


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's validation status and, for duplicates, the canonical feature's ID."""
    bad_class_expr = f"if(class_code IN {CLASSES!r}, NULL, 'bad_class')"
    validated = read_table(spark, data_dir, "field_labels").selectExpr(
        "feature_id",
        "class_code",
        "geometry",
        computed_once(
            status=f"coalesce({geometry.invalid_reason()}, {bad_class_expr})"
        ),
    )
    valid_df = shapes.with_canonical_id(
        validated.filter("status IS NULL"), alike_in=["class_code"]
    )
    invalid_df = validated.filter("status IS NOT NULL").select("feature_id", "status")
    return valid_df.selectExpr(
        "feature_id",
        "if(first_id = feature_id, 'ok', 'copy') AS status",
        "nullif(first_id, feature_id) AS copy_of",
    ).unionByName(invalid_df, allowMissingColumns=True)


def label_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the usable features to Web Mercator and add their envelopes."""
    mercator_expr = geometry.map_polygons("geometry.polygons", crs.to_mercator)
    return (
        filter_usable_shapes(read_table(spark, data_dir, "field_labels"))
        .selectExpr("feature_id", "class_code", "label", f"{mercator_expr} AS polygons")
        .selectExpr(
            "*", f"inline(array({geometry.envelope(geometry.vertices('polygons'))}))"
        )
    )


def field_municipality_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities that each usable feature intersects."""
    fields = filter_usable_shapes(read_table(spark, data_dir, "field_labels"))
    zones = filter_usable_shapes(read_table(spark, data_dir, "municipalities"))
    pairs = shapes.find_intersecting_pairs(
        fields.selectExpr("feature_id AS id", "geometry"),
        zones.selectExpr("zone_id AS id", "geometry"),
    )
    zones_by_feature = (
        pairs.toDF("feature_id", "zone_id")
        .groupBy("feature_id")
        .agg(expr("sort_array(collect_set(zone_id)) AS zone_ids"))
    )
    return fields.join(zones_by_feature, "feature_id", "left").selectExpr(
        "feature_id", "class_code", "coalesce(zone_ids, array()) AS zone_ids"
    )


def label_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching or overlapping features into blocks to hold out from training together."""
    members = shapes.group_connected_features(
        read_table(spark, data_dir, "field_labels")
    )
    sizes = members.groupBy("block_id").agg(expr("count(*) AS block_size"))
    return members.join(
        prepare_join_side(sizes.filter("block_size > 1")), "block_id", "left"
    ).selectExpr("feature_id", "block_id", "coalesce(block_size, 1) AS block_size")


def degree_cells_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the degree cells containing vertices of usable features, numbered from west to east."""
    vertex_cells = shapes.cells_with_vertices(
        read_table(spark, data_dir, "field_labels")
    )
    # The globe has fewer than 65,000 cells, so an unpartitioned window is safe at any scale.
    return vertex_cells.selectExpr(
        "cell_lon",
        "cell_lat",
        f"{cells.cell_name()} AS cell_name",
        "n_features",
        "row_number() OVER (ORDER BY cell_lon, cell_lat) AS place",
    )


def degree_cells_full_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the degree cells each usable feature intersects, even those without its vertices."""
    return shapes.find_intersecting_cells(read_table(spark, data_dir, "field_labels"))


def missing_scene_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scenes to download: those required by the features but missing from the tile table."""
    intervals = read_table(spark, data_dir, "composite_intervals")
    required_scenes = list_required_scenes(
        read_table(spark, data_dir, "field_labels"), collect_interval_numbers(intervals)
    )
    existing_scenes = (
        read_table(spark, data_dir, "raster_tiles").select(*SCENE_KEY).distinct()
    )
    return (
        required_scenes.join(existing_scenes, list(SCENE_KEY), "left_anti")
        .join(intervals, "interval_no")
        .select("path", "cell_name", "interval_no", "first_day", "n_features")
    )
