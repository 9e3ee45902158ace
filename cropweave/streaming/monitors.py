"""Streaming aggregations for word counts, archive faults and training run progress.

None of them sets a watermark, because late rows must always be counted. The state of the last
two grows with the number of faults and runs, so they use the RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cropweave.functions.text import words
from cropweave.sources.batch_table import BatchTable
from cropweave.sources.run_log import EXPECTED_ENTRIES, entry_filter_sql
from cropweave.streaming.runner import (
    read_latest_aggregates,
    start_foreach_batch,
    start_aggregate_sink,
)

_FAULT, _RUN = ("fault_day", "kind"), ("run_id",)
_SECONDS_PER_DAY = 86_400


def start_word_count(
    texts: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain running word counts over a stream's ``text`` column.

    The vocabulary is unbounded, so it is kept out of the state store: each micro-batch writes
    partial counts, and the table sums them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = batch_df.selectExpr(f"explode({words()}) AS word", "1L AS n")
        _word_counts_table(batch_df.sparkSession, output_dir).append(
            _sum_word_counts(occurrences), batch_id
        )

    return start_foreach_batch(
        texts.select("text"), output_dir, process_batch, trigger_interval
    )


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the count ``n`` of each ``word`` across all texts processed so far."""
    return _word_counts_table(spark, output_dir).read()


def _word_counts_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/counts", _sum_word_counts)


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(expr("sum(n) AS n"))


def start_fault_monitor(
    faults: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count failed archive requests per UTC day and kind, deduplicated by path and attempt."""
    day_expr = (
        f"date_from_unix_date(int(floor(unix_seconds(seen_at) / {_SECONDS_PER_DAY})))"
    )
    counts = (
        faults.dropDuplicates(["path", "attempt"])
        .selectExpr(
            "*",
            f"{day_expr} AS fault_day",
            "coalesce(string(status), 'connection') AS kind",
        )
        .groupBy(*_FAULT)
        .agg(expr("count(*) AS n_faults"), expr("count_if(attempt > 1) AS n_retries"))
    )
    return start_aggregate_sink(counts, _FAULT, output_dir, trigger_interval)


def read_fault_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current ``n_faults`` and ``n_retries`` per ``fault_day`` and ``kind``."""
    return read_latest_aggregates(spark, _FAULT, output_dir)


def start_run_monitor(
    entries: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a bitmask of the expected entries that each run has logged."""
    bit_cases = " ".join(
        f"WHEN {entry_filter_sql(*entry)} THEN {1 << i}"
        for i, entry in enumerate(EXPECTED_ENTRIES)
    )
    runs = entries.groupBy(*_RUN).agg(
        expr(
            f"bit_or(CASE WHEN entry_value IS NULL THEN 0 {bit_cases} ELSE 0 END) AS logged"
        ),
        expr("max(logged_at) AS last_logged_at"),
    )
    return start_aggregate_sink(runs, _RUN, output_dir, trigger_interval)


def read_run_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each run's ``missing`` keys, ``finished`` flag and ``last_logged_at`` timestamp."""
    missing_keys_sql = ", ".join(
        f"if((logged & {1 << i}) = 0, '{key}', NULL)"
        for i, (_, key) in enumerate(EXPECTED_ENTRIES)
    )
    return (
        read_latest_aggregates(spark, _RUN, output_dir)
        .selectExpr(
            "*", f"sort_array(array_compact(array({missing_keys_sql}))) AS missing"
        )
        .selectExpr(
            "run_id", "missing", "size(missing) = 0 AS finished", "last_logged_at"
        )
    )
