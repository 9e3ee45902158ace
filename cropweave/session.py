"""Spark session configuration and the shared folder for intermediate results."""

import pickle
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single job exceeds the default of 100 cached classes, and streams reuse them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Small Arrow batches let the JVM and Python workers run concurrently and reuse memory.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark regenerates the plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tile rows are large, so read fewer than the default 4,096 at a time.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # One megabyte of compressed tiles is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    **SMALL_ARROW_BATCHES,
}
MAX_PARALLEL_JOBS = 4

_UNIT_BYTES = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def build_session(
    app_name: str = "cropweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, using the recommended settings as defaults.

    The library also works with sessions created elsewhere.
    """
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already has a batch size configured."""
    for name, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(name, spark.conf.get(name, value))


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="cropweave-")
        )
    return context.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for rows that are small but expensive to process, such as paths."""
    context = spark.sparkContext
    if _is_local(spark):
        return context.defaultParallelism
    return max(
        context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest configured heap size among the application's JVMs, in bytes."""

    def get_memory_bytes(setting: str) -> int:
        amount, unit = re.search(
            r"(\d+)([kmgt]?)", spark.conf.get(setting, "1g").lower()
        ).groups()
        return int(amount) * _UNIT_BYTES[unit]

    driver_heap = get_memory_bytes("spark.driver.memory")
    return (
        driver_heap
        if _is_local(spark)
        else min(driver_heap, get_memory_bytes("spark.executor.memory"))
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool so short Spark jobs keep the cluster busy."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with cloudpickle, since executors may lack its class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
