"""File I/O on shared storage, accessed from Spark tasks through PyArrow filesystems.

A *file table* has one row per file with its relative ``path`` and either its ``content`` or its
``location``, a full URI from which tasks read only the bytes they need.
"""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from math import ceil
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cropweave.operators.materialize import checkpoint_frame
from cropweave.session import task_count

BYTES_PER_TASK = 128 * 2**20

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING = pa.schema(
    {
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_PARTIAL_SUFFIX = ".partial"
# Matches in-progress writes and the checksum files that Hadoop stores next to local files.
_INTERNAL_FILE_PATTERN = r"(^|/)\.[^/]+\.(partial|crc)\z"
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a full URI as Spark would, so that tasks and Spark see the same files."""
    path = os.fspath(path).rstrip("/")
    if "://" in path or path.startswith("file:"):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {path!r}.")
    return default_fs.rstrip("/") + path


def safe_join(folder: str, relative_path: str) -> str:
    """Join a relative path to a folder, rejecting absolute paths and path traversal."""
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} is not a path within the folder.")
    return f"{folder}/{relative_path}"


def relative_path_sql(location: str, folder: str) -> str:
    """Build SQL for a location relative to a qualified folder, or its basename if they match."""
    scheme_and_host = "^[^/]*:(//[^/]*)?"
    root = posixpath.normpath(re.sub(scheme_and_host, "", folder) or "/").rstrip("/")
    full_path = f"regexp_replace({location}, '{scheme_and_host}', '')"
    relative_path = f"substr({full_path}, {len(root) + 2})"
    return f"if({relative_path} = '', substring_index({full_path}, '/', -1), {relative_path})"


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    if scheme == "file" or location.startswith("/"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def exists(location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file that is renamed to ``location`` on success."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder, recursive=True)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{_PARTIAL_SUFFIX}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_json(location: str, value: Any) -> None:
    """Write a small JSON document atomically."""
    with create_file(location) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(location: str) -> Any:
    """Read a small JSON document."""
    with open_file(location) as stream:
        return json.loads(stream.read())


def entries(
    folder: str, subfolder: str = "", recursive: bool = False
) -> pa.RecordBatch:
    """List a folder or one of its subfolders, with paths relative to ``folder``."""
    filesystem, root = _resolve_filesystem(folder)
    root = posixpath.normpath(root)
    selector = fs.FileSelector(posixpath.join(root, subfolder), recursive=recursive)
    return _build_listing_batch(filesystem.get_file_info(selector), root)


def _build_listing_batch(found: list[fs.FileInfo], root: str) -> pa.RecordBatch:
    columns = [
        [info.path.removeprefix(root).lstrip("/") for info in found],
        [info.size for info in found],
        [info.mtime for info in found],
        [info.type == fs.FileType.Directory for info in found],
    ]
    return pa.record_batch(columns, schema=_LISTING)


def get_subfolders(listing: pa.RecordBatch) -> list[str]:
    """Return the folder paths in a listing from :func:`entries`."""
    return listing.filter(listing["is_folder"])["path"].to_pylist()


def list_files(spark: SparkSession, source: str, suffix: str = "") -> DataFrame:
    """Return a file table with ``n_bytes`` and ``modified_at`` for a file or a folder tree.

    Listing is distributed: one task lists the top level, then subfolders are listed in parallel.
    Unlike Spark's own listing, this includes empty and hidden files, except for Hadoop checksum
    files and in-progress writes.
    """
    source = qualify_path(spark, source)
    filesystem, path = _resolve_filesystem(source)
    file_type = filesystem.get_file_info(path).type
    if file_type == fs.FileType.NotFound:
        raise FileNotFoundError(source)
    is_folder = file_type == fs.FileType.Directory
    folder = source if is_folder else source.rpartition("/")[0]

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(source)
        if not is_folder:
            yield _build_listing_batch(
                [filesystem.get_file_info(path)], posixpath.dirname(path)
            )
            return
        listing = entries(folder)
        while len(subfolders := get_subfolders(listing)) == 1:
            yield listing.filter(pc.invert(listing["is_folder"]))
            listing = entries(folder, subfolders[0])
        yield listing

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(_LISTING)
            yield from (
                entries(folder, child, recursive=True)
                for child in get_subfolders(batch)
            )

    schema = from_arrow_schema(_LISTING)
    root_df = spark.range(0, 1, numPartitions=1).mapInArrow(list_top_level, schema)
    listing_df = root_df.repartition(task_count(spark), "path").mapInArrow(
        list_recursively, schema
    )
    is_file = ~col("is_folder") & ~col("path").rlike(_INTERNAL_FILE_PATTERN)
    files_df = listing_df.where(is_file & col("path").endswith(suffix)).drop(
        "is_folder"
    )
    return files_df.withColumn("location", concat(lit(f"{folder}/"), "path"))


def repartition_by_bytes(rows: DataFrame, n_bytes: str = "n_bytes") -> DataFrame:
    """Repartition materialized rows based on their total read size, summed from ``n_bytes``."""
    total = rows.selectExpr(f"coalesce(sum({n_bytes}), 0)").collect()[0][0]
    return rows.repartition(
        max(task_count(rows.sparkSession), ceil(total / BYTES_PER_TASK))
    )


def read_texts(files_df: DataFrame) -> DataFrame:
    """Read each listed file in full as ``path`` and ``content``, for non-splittable formats."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, location in zip(*batch.to_pydict().values()):
                with open_file(location) as stream:
                    content = pa.array([stream.read()], pa.binary())
                yield pa.record_batch({"path": [path], "content": content})

    repartitioned_df = repartition_by_bytes(checkpoint_frame(files_df)).select(
        "path", "location"
    )
    contents_df = repartitioned_df.mapInArrow(
        read_partition, "path string, content binary"
    )
    return contents_df.selectExpr("path", "string(content) AS content")


def write_files(contents_df: DataFrame, folder: str) -> None:
    """Write each row's text or binary ``content`` to its ``path`` in a new folder."""
    folder = qualify_path(contents_df.sparkSession, folder)
    create_folder(folder, exist_ok=False)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with create_file(safe_join(folder, path)) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    binary_df = contents_df.selectExpr("path", "binary(content) AS content")
    binary_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def create_folder(location: str, exist_ok: bool) -> None:
    """Create a folder and any missing parents."""
    if not exist_ok and exists(location):
        raise FileExistsError(location)
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path, recursive=True)
