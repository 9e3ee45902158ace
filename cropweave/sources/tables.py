"""The standard Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropweave.schema import BANDS, GEOMETRY_TYPE, WINE_FEATURES, build_columns_ddl
from cropweave.session import task_count

VALUES_PER_ROW_GROUP = 2**23
BATCH_BYTES_PER_TASK = 128 * 2**20
# By default, a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

_TILE_SCHEMA = f"""crs string, xmin double, ymin double, xmax double, ymax double, n_cols int, n_rows int,
    nodata int, {build_columns_ddl(BANDS, "array<int>")}, loaded_at timestamp"""
_FEATURE_SCHEMA = f"""feature_id bigint, class_code int, label string, geometry {GEOMETRY_TYPE},
    drawn_at timestamp"""

# Explicit schemas avoid a footer scan on every query and are required for streaming reads.
TABLE_SCHEMAS = {
    "raster_tiles": f"""
        tile_id bigint, cell_name string, interval_no bigint, tile_col int, tile_row int,
        {_TILE_SCHEMA}""",
    "regional_tiles": f"tile_id bigint, interval_no bigint, {_TILE_SCHEMA}",
    "field_labels": _FEATURE_SCHEMA,
    "regional_labels": _FEATURE_SCHEMA,
    "municipalities": f"zone_id bigint, zone_name string, geometry {GEOMETRY_TYPE}",
    "composite_intervals": "interval_no bigint, first_day date, final_day date",
    "scene_files": "path string, modified_at timestamp, content binary",
    "band_files": "path string, modified_at timestamp, content binary",
    "mask_files": "path string, modified_at timestamp, content string",
    "wine_files": "path string, modified_at timestamp, content string",
    "archive_faults": "path string, attempt int, status int, message string, seen_at timestamp",
    "forest_nodes": "tree_no int, node_no int, band_no int, threshold double, soy_share double",
    "wine_samples": f"""
        sample_id bigint, winery_id bigint, tested_at timestamp,
        {build_columns_ddl(WINE_FEATURES, "double")}, quality int""",
    "run_log": """
        run_id string, experiment string, entry_kind string, entry_key string, entry_value string,
        logged_at timestamp""",
    "documents": "doc_id bigint, text string, source string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table stored as either a single file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a stream that picks up files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxBytesPerTrigger=task_count(spark) * BATCH_BYTES_PER_TASK,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_group: int | None = None,
) -> None:
    """Write a new Parquet table, failing if the path already exists.

    Tile tables must set ``rows_per_group`` to cap row group size; see :func:`tiles_per_row_group`.
    """
    writer = df.write.mode("errorifexists")
    if rows_per_group:
        writer = writer.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path, partitionBy=partition_by)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    rows_per_group: int | None = None,
) -> DataFrame:
    """Write a table with :func:`write_parquet` and return a DataFrame that reads it back."""
    write_parquet(df, path, partition_by, rows_per_group)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def tiles_per_row_group(tile_sizes: DataFrame, n_bands: int = len(BANDS)) -> int:
    """Return the number of tiles per Parquet row group, given their ``n_cols`` and ``n_rows``.

    Spark decodes up to 4,096 rows of a row group at once, and a 256x256 tile needs over 10 MB.
    """
    n_pixels = "double(n_cols) * n_rows"
    (typical_pixels,) = tile_sizes.selectExpr(
        f"sum(pow({n_pixels}, 2)) / sum({n_pixels})"
    ).first()
    return ceil(VALUES_PER_ROW_GROUP / n_bands / (typical_pixels or 1))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model terms, via Arrow to avoid Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
