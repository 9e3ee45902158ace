"""A persistent table of the latest tile for each window and interval."""

from pyspark.sql import DataFrame, SparkSession

from cropweave.operators.deliveries import (
    DELIVERY_KEY,
    get_current_tiles,
    filter_newer_deliveries,
)
from cropweave.operators.materialize import prepare_join_side
from cropweave.sources.batch_table import BatchTable
from cropweave.sources.tables import tiles_per_row_group


class TileStore:
    """Tile table with idempotent upserts of new, late and reprocessed deliveries in any order.

    The store is partitioned by degree cell. An upsert reads the keys of the affected partitions,
    and rewrites a partition only if it replaces a tile there. Reads are plain scans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        # Stored rows are never stale, so merging only compacts a partition's small files.
        self._table = BatchTable(
            spark, folder, merge=lambda df: df, partition_by="cell_name"
        )

    def upsert(self, deliveries: DataFrame) -> None:
        """Atomically merge a batch of deliveries, each with a unique ``tile_id``."""
        table = self._table
        rows_per_group = tiles_per_row_group(deliveries)
        if table.last_batch is None:
            table.append(get_current_tiles(deliveries), rows_per_group=rows_per_group)
            return
        existing = table.read_unmerged(table.partitions_of(deliveries))
        updates = filter_newer_deliveries(deliveries, existing)
        update_keys = prepare_join_side(updates.select(*DELIVERY_KEY))
        stale_partitions = table.partitions_of(
            existing.join(update_keys, list(DELIVERY_KEY), "semi")
        )
        unchanged = table.read_unmerged(stale_partitions).join(
            update_keys, list(DELIVERY_KEY), "anti"
        )
        if stale_partitions:
            rows_per_group = min(rows_per_group, tiles_per_row_group(unchanged))
        table.append(
            updates.unionByName(unchanged),
            None,
            rows_per_group,
            replacing=stale_partitions,
        )

    def read(self) -> DataFrame:
        """Return the latest tile per window and interval, with all columns."""
        return self._table.read()
