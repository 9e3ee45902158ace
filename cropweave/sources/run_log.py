"""The run log: an append-only table with one row per logged parameter, metric or artifact."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cropweave.functions.text import finite_number
from cropweave.sources.tables import TABLE_SCHEMAS, create_small_df

# The (kind, key) pairs that a completed training run is expected to have logged.
EXPECTED_ENTRIES = (
    ("param", "alpha"),
    ("param", "l1_ratio"),
    ("metric", "rmse"),
    ("metric", "mae"),
    ("metric", "r2"),
    ("artifact", "model"),
)


@dataclass
class Run:
    """The parameters, metrics and artifacts of a training run. ``run_id`` defaults to a new ID."""

    experiment: str = "default"
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    artifacts: Mapping[str, str] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def log_runs(spark: SparkSession, runs: Iterable[Run], folder: str) -> None:
    """Append the runs' entries to the log in one write."""
    now = datetime.now(UTC)
    entries = [
        (
            run.run_id,
            run.experiment,
            kind,
            key,
            None if value is None else str(value),
            now,
        )
        for run in runs
        for kind, values in (
            ("param", run.params),
            ("metric", run.metrics),
            ("artifact", run.artifacts),
        )
        for key, value in values.items()
    ]
    create_small_df(spark, entries, TABLE_SCHEMAS["run_log"]).hint(
        "rebalance"
    ).write.parquet(folder, mode="append")


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries written to a folder by :func:`log_runs`."""
    return spark.read.schema(TABLE_SCHEMAS["run_log"]).parquet(folder)


def entry_filter_sql(kind: str, key: str) -> str:
    """Build a SQL predicate that matches log entries with the given kind and key."""
    return f"(entry_kind = '{kind}' AND entry_key = '{key}')"


def summarise_runs(entries_df: DataFrame) -> DataFrame:
    """Return a row per run with its experiment, parameters, metrics, ``model_path`` and time span.

    Entries are deduplicated per key by keeping the latest, with ties broken by the greatest string
    value. A non-numeric parameter or metric becomes null, with no fallback to older entries.
    """
    latest_exprs = [
        f"max(struct(logged_at, entry_value)) FILTER (WHERE {entry_filter_sql(kind, key)}) AS {key}"
        for kind, key in EXPECTED_ENTRIES
    ]
    time_span_exprs = ["min(logged_at) AS started_at", "max(logged_at) AS ended_at"]
    runs_df = entries_df.groupBy("run_id").agg(
        *map(expr, ["min(experiment) AS experiment", *latest_exprs, *time_span_exprs])
    )
    value_exprs = [
        (
            f"{key}.entry_value AS {key}_path"
            if kind == "artifact"
            else f"{finite_number(f'{key}.entry_value')} AS {key}"
        )
        for kind, key in EXPECTED_ENTRIES
    ]
    return runs_df.selectExpr(
        "run_id", "experiment", *value_exprs, "started_at", "ended_at"
    )
