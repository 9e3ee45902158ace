"""Shared helpers for starting streaming queries and configuring their checkpoints and state."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cropweave.operators.deliveries import greatest_per_key
from cropweave.session import changed_settings
from cropweave.sources.batch_table import BatchTable

# RocksDB keeps state off-heap, and changelog checkpointing persists only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch, checkpointing under ``output_dir``.

    With a ``trigger_interval`` such as '1 minute', the query keeps running; otherwise it processes
    the available data and stops. A batch may be replayed with the same ID after a failure, so all
    handlers write through :class:`BatchTable` to stay idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_sink(
    aggregates: DataFrame,
    key: Sequence[str],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write a streaming aggregation to a table. Each micro-batch writes only its updated keys."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _aggregates_table(batch_df.sparkSession, key, output_dir)
        if table.has_batch(batch_id):
            # Spark commits a batch's state only if all of its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(
                batch_df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
            )

    with changed_settings(aggregates.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_foreach_batch(
            aggregates, output_dir, write_batch, trigger_interval, output_mode="update"
        )


def read_latest_aggregates(
    spark: SparkSession, key: Sequence[str], output_dir: str
) -> DataFrame:
    """Return the latest row for each key written by :func:`start_aggregate_sink`."""
    return _aggregates_table(spark, key, output_dir).read().drop("batch")


def _aggregates_table(
    spark: SparkSession, key: Sequence[str], output_dir: str
) -> BatchTable:
    keep_latest = partial(greatest_per_key, key=key, order=["batch"])
    return BatchTable(spark, f"{output_dir}/totals", keep_latest)
