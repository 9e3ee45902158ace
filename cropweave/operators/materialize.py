"""DataFrame materialization helpers and size guards for broadcasts and collects."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cropweave.session import (
    changed_settings,
    get_min_heap_bytes,
    new_work_path,
    get_shared_folder,
    task_count,
)

MAX_BROADCAST_BYTES_KEY = "spark.cropweave.maxBroadcastBytes"
# If that key is unset, the broadcast limit is this fraction of the JVM heap, capped at this size.
BROADCAST_HEAP_SHARE = 1 / 32
MAX_BROADCAST_BYTES = 512 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame, purpose: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared folder and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning downstream.
    """
    spark = df.sparkSession
    path = new_work_path(df.sparkSession, purpose)
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Spark recomputes any lost partitions."""
    try:
        yield df.persist(storage_level)
    finally:
        df.unpersist()


def checkpoint_and_sum(df: DataFrame, value_sql: str = "1") -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with the sum of ``value_sql`` over its rows.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 using one leaves the session
    unable to serialise fitted Spark ML models.
    """
    checkpointed = checkpoint_frame(df)
    return (
        checkpointed,
        checkpointed.selectExpr(f"coalesce(sum({value_sql}), 0)").collect()[0][0],
    )


def fits_broadcast(df: DataFrame, n_bytes: int) -> bool:
    """Return whether a DataFrame measuring ``n_bytes`` is within the broadcast limit."""
    spark = df.sparkSession
    default_limit = min(
        int(BROADCAST_HEAP_SHARE * get_min_heap_bytes(spark)), MAX_BROADCAST_BYTES
    )
    return n_bytes <= int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(default_limit)))


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and choose the join strategy from its measured size.

    A small side is broadcast to avoid shuffling the other side. A large one uses a sort-merge
    join, which can spill and whose skewed partitions adaptive query execution (AQE) can split.
    AQE alone would learn the size only after shuffling both sides, and does not handle skew in a
    join that directly follows an aggregation.
    """
    return prepare_sized_join_side(df)[0]


def prepare_sized_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the result of :func:`prepare_join_side` and whether it can be broadcast."""
    checkpointed, n_bytes = checkpoint_and_sum(df, _row_bytes_sql(df.schema))
    can_broadcast = fits_broadcast(df, n_bytes)
    return checkpointed.hint("broadcast" if can_broadcast else "merge"), can_broadcast


def spread(df: DataFrame, enough_files: int | None = None) -> DataFrame:
    """Repartition compute-heavy rows if there are too few input files for full parallelism.

    For rows that are expensive to shuffle, pass a lower threshold as ``enough_files``.
    """
    n_tasks = task_count(df.sparkSession)
    enough_files = n_tasks if enough_files is None else enough_files
    return df.repartition(n_tasks) if 0 < len(df.inputFiles()) < enough_files else df


def collect_small(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a table of bounded size, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}.")
    return rows


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL estimating the size in bytes of a row or struct in Spark's binary format."""
    field_sizes = [
        _variable_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    ]
    return " + ".join([str(8 + 8 * len(schema)), *filter(None, field_sizes)])


def _variable_bytes_sql(value_sql: str, data_type: DataType) -> str | None:
    """Build SQL estimating a value's size beyond its eight-byte slot, or None if fixed-width."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"8 + octet_length({value_sql})"
        case StructType():
            size_sql = _row_bytes_sql(data_type, prefix=f"{value_sql}.")
        case ArrayType():
            size_sql = f"16 + 8L * size({value_sql})"
            if element_size_sql := _variable_bytes_sql("item", data_type.elementType):
                size_sql = f"aggregate({value_sql}, {size_sql}, (total, item) -> total + {element_size_sql})"
        case _:
            return None
    return f"coalesce({size_sql}, 0)"
