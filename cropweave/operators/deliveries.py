"""Deduplication of repeated deliveries of the same image window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, row_number, struct

from cropweave.operators.materialize import (
    fits_broadcast,
    prepare_join_side,
    checkpoint_and_sum,
)
from cropweave.schema import WINDOW_KEY

DELIVERY_KEY = (*WINDOW_KEY, "interval_no")
# The latest delivery takes precedence; the highest tile_id breaks ties.
DELIVERY_ORDER = ("loaded_at", "tile_id")
_ID_BYTES = 16


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    window_spec = Window.partitionBy(*key).orderBy(*map(desc, order))
    ranked = rows.withColumn("_place", row_number().over(window_spec))
    return ranked.filter("_place = 1").drop("_place")


def get_current_tiles(tiles: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Return the latest delivery for each window and interval. Apply other filters afterwards.

    Superseded deliveries are rare and are identified from the key columns alone. As long as their
    IDs can be broadcast, the bands are not shuffled. If the key columns are expensive to read from
    ``tiles``, pass a copy of them as ``keys``.
    """
    keys = tiles if keys is None else keys
    latest = keys.groupBy(*DELIVERY_KEY).agg(
        F.max(struct(*DELIVERY_ORDER)).alias("winner")
    )
    latest_ids = latest.select("winner.tile_id").hint("merge")
    superseded_ids = keys.select("tile_id").join(latest_ids, "tile_id", "left_anti")
    superseded, n_superseded = checkpoint_and_sum(superseded_ids)
    if not n_superseded:
        return tiles
    if not fits_broadcast(superseded, n_superseded * _ID_BYTES):
        return greatest_per_key(tiles, DELIVERY_KEY, DELIVERY_ORDER)
    return tiles.join(broadcast(superseded), "tile_id", "left_anti").select(
        *tiles.columns
    )


def filter_newer_deliveries(
    incoming: DataFrame, stored: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest incoming delivery per key, unless a stored one is at least as recent.

    ``stored`` needs only the key and order columns. Deliveries already stored are excluded.
    ``keys`` may hold a copy of those columns from ``incoming``, as in :func:`get_current_tiles`.
    """
    keys = incoming if keys is None else keys
    columns = [*DELIVERY_KEY, *DELIVERY_ORDER]
    stored_matches = stored.join(
        keys.select(*DELIVERY_KEY).distinct(), list(DELIVERY_KEY), "left_semi"
    )
    candidates = keys.selectExpr(*columns, "false AS is_stored").unionByName(
        stored_matches.selectExpr(*columns, "true AS is_stored")
    )
    latest = greatest_per_key(candidates, DELIVERY_KEY, [*DELIVERY_ORDER, "is_stored"])
    newer_ids = prepare_join_side(latest.filter("NOT is_stored").select("tile_id"))
    return incoming.join(newer_ids, "tile_id", "left_semi").selectExpr(
        *incoming.columns
    )
