"""Tables updated incrementally from a stream of tile deliveries that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cropweave.ml.forest import Forest
from cropweave.ml.zonal import soy_counts
from cropweave.operators.box_join import ShapeIndex
from cropweave.operators.composites import (
    pack_clear_observations,
    drop_outdated,
    get_latest_pixels,
)
from cropweave.operators.deliveries import (
    DELIVERY_KEY,
    DELIVERY_ORDER,
    get_current_tiles,
    filter_newer_deliveries,
)
from cropweave.operators.labelling import (
    LABELLED_COLUMNS,
    training_shapes,
    valid_masked_pixels,
)
from cropweave.operators.materialize import cached, checkpoint_frame
from cropweave.operators.overlay import index_shapes, pixel_masks
from cropweave.schema import GRID_COLUMNS
from cropweave.sources.batch_table import BatchTable
from cropweave.streaming.runner import start_foreach_batch


def start_training_pixels(
    tiles: DataFrame,
    features: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Label each new tile against static features and append its labelled pixels exactly once."""
    shape_index = index_shapes(training_shapes(features))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = BatchTable(batch_df.sparkSession, f"{output_dir}/pixels")
        if not table.has_batch(batch_id):
            masks = pixel_masks(batch_df, shape_index)
            table.append(
                valid_masked_pixels(batch_df, masks, LABELLED_COLUMNS), batch_id
            )

    return start_foreach_batch(tiles, output_dir, process_batch, trigger_interval)


def read_training_pixels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the pixels labelled so far, each with its eight band values."""
    return BatchTable(spark, f"{output_dir}/pixels").read()


def summarise_training_pixels(labelled_pixels: DataFrame) -> DataFrame:
    """Return the row, tile and feature counts and the sum of ``nir`` per interval and label."""
    subtotals = labelled_pixels.groupBy(
        "interval_no", "label", "tile_id", "feature_id"
    ).agg(expr("count(*) AS n"), expr("sum(nir) AS nir"))
    return subtotals.groupBy("interval_no", "label").agg(
        expr("sum(n) AS n_labelled"),
        expr("count(DISTINCT tile_id) AS n_tiles"),
        expr("count(DISTINCT feature_id) AS n_features"),
        expr("sum(nir) AS nir_sum"),
    )


def start_clear_mosaic(
    tiles: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a mosaic of the latest clear observation of each pixel.

    The mosaic is as large as one interval's imagery, which is too large for a state store. Each
    micro-batch writes its own latest observations, and the table keeps the latest across batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _mosaic_table(batch_df.sparkSession, output_dir).append(
            pack_clear_observations(batch_df), batch_id
        )

    return start_foreach_batch(tiles, output_dir, process_batch, trigger_interval)


def read_clear_mosaic(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the delivery and reflectances of each pixel's latest clear observation, if any."""
    return get_latest_pixels(_mosaic_table(spark, output_dir).read_unmerged())


def _mosaic_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{output_dir}/mosaic", drop_outdated, partition_by="cell_name"
    )


def start_zone_soy_counts(
    tiles: DataFrame,
    zones: DataFrame,
    forest: Forest,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each zone's clear and soy pixel counts over the current tiles.

    A ledger records each applied delivery and its contribution to each zone. A newer delivery adds
    its own counts and reverses those it supersedes, so old tiles are never reread or rescored.
    Each micro-batch reads only the ledger partitions for its own cells.
    """
    zone_index = index_shapes(zones.select("zone_id", "geometry"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = BatchTable(
            batch_df.sparkSession,
            f"{output_dir}/ledger",
            _drop_reversed_entries,
            "cell_name",
        )
        if ledger.has_batch(batch_id):
            return
        # Every scan of a micro-batch loads all columns, even when cached, so checkpoint the keys.
        # This also populates the cache in one pass; concurrent scans would each read the files.
        with cached(batch_df):
            keys = checkpoint_frame(
                batch_df.select(*DELIVERY_KEY, *DELIVERY_ORDER, *GRID_COLUMNS)
            )
            is_first_batch = ledger.last_batch is None
            existing_entries = (
                None
                if is_first_batch
                else ledger.read_unmerged(ledger.partitions_of(keys))
            )
            new_entries = checkpoint_frame(
                _build_ledger_entries(
                    batch_df, keys, existing_entries, zone_index, forest
                )
            )
        # Commit the ledger last: until it commits, a replayed batch computes the same entries.
        _counts_table(batch_df.sparkSession, output_dir).append(
            _sum_zone_counts(new_entries), batch_id
        )
        ledger.append(new_entries, batch_id)

    return start_foreach_batch(tiles, output_dir, process_batch, trigger_interval)


def read_zone_soy_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``n_clear`` and ``n_soy`` for each zone and interval with at least one clear pixel."""
    return _counts_table(spark, output_dir).read().filter("n_clear > 0")


def _counts_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/counts", _sum_zone_counts)


def _sum_counts(entries: DataFrame, *key: str) -> DataFrame:
    return entries.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in ("n_clear", "n_soy"))
    )


def _sum_zone_counts(entries: DataFrame) -> DataFrame:
    return _sum_counts(entries.filter("zone_id IS NOT NULL"), "zone_id", "interval_no")


def _drop_reversed_entries(entries: DataFrame) -> DataFrame:
    """Sum ledger entries per delivery and zone, dropping those cancelled by a reversal."""
    return _sum_counts(entries, *DELIVERY_KEY, *DELIVERY_ORDER, "zone_id").filter(
        "n_clear != 0"
    )


def _build_ledger_entries(
    batch_df: DataFrame,
    keys: DataFrame,
    existing_entries: DataFrame | None,
    zone_index: ShapeIndex,
    forest: Forest,
) -> DataFrame:
    """Build a micro-batch's ledger entries, including reversals of superseded deliveries.

    An entry with a null ``zone_id`` records the delivery itself, with a count of 1.
    """
    delivery_cols = [*DELIVERY_KEY, *DELIVERY_ORDER]
    if existing_entries is None:
        latest_tiles = get_current_tiles(batch_df, keys)
    else:
        latest_tiles = filter_newer_deliveries(batch_df, existing_entries, keys)
    zone_counts = soy_counts(
        latest_tiles, pixel_masks(keys, zone_index), forest, [*delivery_cols, "zone_id"]
    )
    new_entries = zone_counts.unionByName(
        latest_tiles.selectExpr(
            *delivery_cols, "bigint(NULL) AS zone_id", "1L AS n_clear", "0L AS n_soy"
        )
    )
    if existing_entries is None:
        return new_entries
    superseded = _drop_reversed_entries(
        existing_entries.join(latest_tiles, list(DELIVERY_KEY), "left_semi")
    )
    return new_entries.unionByName(
        superseded.selectExpr(
            *delivery_cols, "zone_id", "-n_clear AS n_clear", "-n_soy AS n_soy"
        )
    )
