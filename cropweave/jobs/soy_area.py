"""Ingest scenes and masks, and compute the hectares of soy in each polygon."""

from pyspark.sql import DataFrame, SparkSession

from cropweave.jobs.ingest import ingest_scene_archive
from cropweave.jobs.tile_store import TileStore
from cropweave.ml.forest import Forest
from cropweave.ml.zonal import soy_areas
from cropweave.operators.materialize import checkpoint_frame
from cropweave.operators.reprojection import lay_shapes
from cropweave.session import new_work_path
from cropweave.sources import files
from cropweave.sources.batch_table import BatchTable
from cropweave.sources.geojson import parse_geojson

_POLYGON_KEY = ("mask_path", "feature_index")


def measure_soy_area(
    spark: SparkSession, scenes_path: str, masks_path: str, forest: Forest, store: str
) -> DataFrame:
    """Upsert scenes and masks into a store, and report soy area per stored polygon and interval.

    ``scenes_path`` and ``masks_path`` can each be a folder or a single file. A file replaces the
    data previously loaded from the same path, so ingestion is idempotent. The store contains:

    * ``tiles``: a :class:`TileStore`, which supports every query on the standard tile table;
    * ``features``: the polygons, with the columns of the standard field table;
    * ``scene_quarantine`` and ``mask_quarantine``: rejected inputs with their rejection reasons.
    """
    tiles = store_scenes(spark, scenes_path, store)
    features = store_masks(spark, masks_path, store)
    masks = lay_shapes(tiles, features.select(*_POLYGON_KEY, "geometry")).masks()
    return soy_areas(tiles, masks, forest, by=[*_POLYGON_KEY, "interval_no"])


def store_scenes(spark: SparkSession, scenes_path: str, store: str) -> DataFrame:
    """Upsert scenes into the store, and return all its current tiles."""
    updates, rejected = ingest_scene_archive(
        spark, scenes_path, new_work_path(spark, "deliveries")
    )
    tile_store = TileStore(spark, f"{store}/tiles")
    tile_store.upsert(updates.drop("path"))
    paths = updates.select("path").union(rejected.select("path"))
    _upsert_by_path(f"{store}/scene_quarantine", rejected, paths)
    return tile_store.read()


def store_masks(spark: SparkSession, masks_path: str, store: str) -> DataFrame:
    """Upsert mask files into the store, and return all its features."""
    mask_files = checkpoint_frame(files.list_files(spark, masks_path))
    parsed = parse_geojson(files.read_texts(mask_files))
    features = parsed.features.join(mask_files, "path").selectExpr(
        "xxhash64(path, feature_index) AS feature_id",
        "class_code",
        "label",
        "geometry",
        "modified_at AS drawn_at",
        "path",
        "feature_index",
    )
    _upsert_by_path(f"{store}/mask_quarantine", parsed.refused, mask_files)
    stored = _upsert_by_path(f"{store}/features", features, mask_files)
    return stored.withColumnRenamed("path", "mask_path")


def _upsert_by_path(folder: str, df: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace all stored rows matching ``paths`` with ``df``, and return the updated table."""
    table = BatchTable(df.sparkSession, folder)
    if table.last_batch is not None:
        df = df.unionByName(table.read().join(paths.select("path"), "path", "anti"))
    table.replace(df)
    return table.read()
