"""Read lines from text files by byte range, so that no file has to fit into one task.

Spark's built-in text source skips file names that start with ``_`` or ``.``, and strips a leading
byte order mark. This module reads every listed file in full.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cropweave.functions import arrays
from cropweave.operators.materialize import checkpoint_frame, checkpoint_and_sum
from cropweave.sources import files

BYTES_PER_RANGE = 4 * 2**20
BYTES_PER_BLOCK = 2**20
_BYTES_PER_LOOK = 4096
_RANGE_BYTES_SQL = "stop - start"
_LINE_FEED = re.compile(rb"\n")
_ANY_LINE_END = re.compile(rb"\r\n?|\n")


def read_text_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Read a file, or all files under a folder, as rows of ``text`` containing complete lines.

    Lines end with LF, CRLF or CR, and line endings are preserved.
    """

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = arrays.iter_records(batches)
        blocks = (block for row in ranges for block in _read_blocks(row, _ANY_LINE_END))
        for chunk in arrays.chunk_by_size(blocks, len, BYTES_PER_BLOCK):
            yield pa.record_batch({"text": chunk})

    ranges_df = files.repartition_by_bytes(
        checkpoint_frame(_split_byte_ranges(spark, source)), _RANGE_BYTES_SQL
    )
    return ranges_df.mapInArrow(read_blocks, "text binary").selectExpr(
        "string(text) AS text"
    )


def read_numbered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read a file, or all files under a folder, as rows of ``path``, ``line_no`` and ``text``.

    Lines end with LF or CRLF and are numbered from 1 in each file. A first pass counts the lines in
    all but the last byte range of each file, to compute line number offsets for subsequent ranges.
    """

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks_per_range = (
                _read_blocks(row, _LINE_FEED) for row in batch.to_pylist()
            )
            counts = [
                sum(block.count(b"\n") for block in blocks)
                for blocks in blocks_per_range
            ]
            yield pa.record_batch(
                {"path": batch["path"], "start": batch["stop"], "n": counts}
            )

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_batches = (
            batch
            for row in arrays.iter_records(batches)
            for batch in _read_numbered_line_batches(row)
        )
        return map(
            pa.concat_batches,
            arrays.chunk_by_size(line_batches, lambda b: b.nbytes, BYTES_PER_BLOCK),
        )

    ranges_df, n_non_final = checkpoint_and_sum(
        _split_byte_ranges(spark, source), "int(stop < n_bytes)"
    )
    if n_non_final:
        non_final_df = files.repartition_by_bytes(
            ranges_df.filter("stop < n_bytes"), _RANGE_BYTES_SQL
        )
        counts_df = non_final_df.mapInArrow(
            count_lines, "path string, start bigint, n bigint"
        )
        line_offsets_df = counts_df.selectExpr(
            "path",
            "start",
            "sum(n) OVER (PARTITION BY path ORDER BY start) AS n_earlier",
        )
        ranges_df = checkpoint_frame(
            ranges_df.join(line_offsets_df, ["path", "start"], "left")
        )
    repartitioned_df = files.repartition_by_bytes(ranges_df, _RANGE_BYTES_SQL)
    lines_df = repartitioned_df.mapInArrow(
        read_lines, "path string, line_no int, text binary"
    )
    return lines_df.selectExpr("path", "line_no", "string(text) AS text")


def _split_byte_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Split each non-empty file into byte ranges with ``start`` and ``stop`` offsets."""
    files_df = files.list_files(spark, source).filter("n_bytes > 0")
    start_expr = f"explode(sequence(0, n_bytes - 1, {BYTES_PER_RANGE})) AS start"
    stop_expr = f"least(start + {BYTES_PER_RANGE}, n_bytes) AS stop"
    return files_df.selectExpr("*", start_expr).selectExpr("*", stop_expr)


def _read_blocks(byte_range: dict, line_end: re.Pattern) -> Iterator[bytes]:
    """Yield blocks of complete lines that start within a byte range."""
    with files.open_file(byte_range["location"]) as file:
        start = _find_line_start(file, byte_range["start"], line_end)
        while start < byte_range["stop"]:
            stop = _find_line_start(
                file, min(start + BYTES_PER_BLOCK, byte_range["stop"]), line_end
            )
            if stop <= start:
                raise OSError(f"{byte_range['path']} has shrunk since it was listed.")
            yield file.read_at(stop - start, start)
            start = stop


def _find_line_start(file: pa.NativeFile, position: int, line_end: re.Pattern) -> int:
    """Return the first line start at or after ``position``, or the file size if there is none."""
    if not position:
        return 0
    for offset in range(position - 1, file.size(), _BYTES_PER_LOOK):
        # Read one extra byte to check whether a trailing CR is part of a CRLF.
        match = line_end.search(file.read_at(_BYTES_PER_LOOK + 1, offset))
        if match and match.start() < _BYTES_PER_LOOK:
            return offset + match.end()
    return file.size()


def _read_numbered_line_batches(byte_range: dict) -> Iterator[pa.RecordBatch]:
    line_offset = byte_range.get("n_earlier") or 0
    for block in _read_blocks(byte_range, _LINE_FEED):
        lines = block.replace(b"\r\n", b"\n").removesuffix(b"\n").split(b"\n")
        line_numbers = pa.array(line_offset + 1 + np.arange(len(lines)), pa.int32())
        paths = pa.repeat(byte_range["path"], len(lines))
        yield pa.record_batch({"path": paths, "line_no": line_numbers, "text": lines})
        line_offset += len(lines)
