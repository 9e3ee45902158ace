"""Find candidate duplicate byte ranges and assign all their occurrences to the same shard.

Each sliding byte *window* has an *anchor* (a minimizer): the minimum hash of its half-length
substrings. Identical windows have the same anchor, and adjacent windows usually share one, so there
is about one anchor per quarter window. A window whose anchor occurs in no other document cannot be
a duplicate. Every other anchor gets a shard key (``home``) from the document and offset of its
first occurrence. A copied passage thus keeps one shard key across many windows, and is shuffled as
one contiguous range.
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.llm import records, texts
from cropweave.llm.records import Exchange, FrequentKeys
from cropweave.session import broadcast

BYTES_PER_SHARD = 2048
# Chunk size for counting anchors, and the count within a chunk at which an anchor is frequent.
ANCHORS_PER_TALLY, MIN_REPEATS = 2**20, 4
# A run is ``count`` consecutive windows of a document with the same key (anchor or shard key).
_RUN_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("start", "u4"), ("count", "u4")]
)


def find_candidate_ranges(docs: DataFrame, window_size: int) -> DataFrame:
    """Return, per ``doc_id``, byte ranges (``stretches``) covering all candidate duplicate windows.

    All occurrences of a window fall in ranges with the same shard key (``home``).
    """
    spark = docs.sparkSession
    (n_bytes,) = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    exchange = Exchange.sized(spark, _RUN_DTYPE, 4 * n_bytes // window_size)
    frequent_keys = broadcast(spark, _assign_frequent_anchor_shards(docs, window_size))

    def salt_anchor_keys(runs: np.ndarray) -> np.ndarray:
        return frequent_keys.value.salted(runs["key"], runs["doc_id"])

    def emit_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (_anchor_runs(rows, window_size) for rows in texts.steps(batches))
        return exchange.send(runs, salt_anchor_keys)

    def emit_shared_runs(buckets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        runs = (_assign_shard_keys(bucket, frequent_keys.value) for bucket in buckets)
        return exchange.send(runs, itemgetter("doc_id"))

    anchors = docs.mapInArrow(emit_anchor_runs, records.PACKED_RECORDS_SCHEMA)
    shared_runs = exchange.receive(
        anchors, emit_shared_runs, records.PACKED_RECORDS_SCHEMA
    )
    output_schema = (
        "doc_id bigint, stretches array<struct<home: bigint, start: int, length: int>>"
    )

    def build_ranges(buckets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return (_merge_adjacent_runs(runs, window_size) for runs in buckets)

    return exchange.receive(shared_runs, build_ranges, output_schema)


def _anchor_runs(rows: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Group each text's windows into runs of consecutive windows with the same anchor."""
    data, bounds = texts.to_utf8_buffer(rows["text"])
    n_windows = np.maximum(np.diff(bounds) - window_size + 1, 0)
    if not n_windows.any():
        return np.empty(0, _RUN_DTYPE)
    anchors = _window_anchors(data, window_size)
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[bounds[:-1][n_windows > 0]] = True
    # Cap the run length: repetitive text, such as a row of dashes, keeps one anchor indefinitely.
    is_run_start[::BYTES_PER_SHARD] = True
    starts = np.flatnonzero(is_run_start)
    doc_indices = arrays.owners(np.diff(np.searchsorted(starts, bounds)))
    offsets = starts - bounds[doc_indices]
    counts = np.minimum(
        np.diff(starts, append=len(anchors)), n_windows[doc_indices] - offsets
    )
    in_bounds = counts > 0
    runs = np.empty(np.count_nonzero(in_bounds), _RUN_DTYPE)
    runs["key"] = arrays.mix64(anchors[starts[in_bounds]])
    runs["doc_id"] = rows["doc_id"].to_numpy()[doc_indices[in_bounds]]
    runs["start"], runs["count"] = offsets[in_bounds], counts[in_bounds]
    return runs


def _window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of the window at each byte offset."""
    n_words = max(window_size // 16, 1)
    word_hashes = texts.uint64_view(data) * texts.GOLDEN_RATIO_64
    word_hashes ^= word_hashes >> 32
    hashes = np.zeros(len(data) - 8 * n_words + 1, np.uint64)
    for offset in range(0, 8 * n_words, 8):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= texts.GOLDEN_RATIO_64
    width = 1
    target_width = window_size - 8 * n_words + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _first_occurrences(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given runs sorted by key, return each key's run count, shard key and cross-document flag."""
    group_starts = arrays.group_starts(runs["key"])
    sizes = np.diff(group_starts, append=len(runs))
    min_doc_ids = np.minimum.reduceat(runs["doc_id"], group_starts)
    is_later_doc = runs["doc_id"] != np.repeat(min_doc_ids, sizes)
    offsets = np.minimum.reduceat(
        np.where(is_later_doc, 2**32 - 1, runs["start"]), group_starts
    )
    shard_keys = arrays.mix64(min_doc_ids.view(np.uint64)) + offsets // BYTES_PER_SHARD
    return sizes, shard_keys, np.logical_or.reduceat(is_later_doc, group_starts)


def _assign_frequent_anchor_shards(docs: DataFrame, window_size: int) -> FrequentKeys:
    def count_repeated_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run_batches = (_anchor_runs(rows, window_size) for rows in texts.steps(batches))
        for runs in map(
            np.concatenate, arrays.chunk_by_size(run_batches, len, ANCHORS_PER_TALLY)
        ):
            runs = runs.take(records.find_duplicate_positions(runs["key"]))
            sizes, shard_keys, _ = _first_occurrences(runs)
            keys = runs["key"][arrays.offsets(sizes)[:-1]]
            columns = {
                "key": keys.view(np.int64),
                "n": sizes,
                "home": shard_keys.view(np.int64),
            }
            yield pa.record_batch(columns).filter(sizes >= MIN_REPEATS)

    partial_counts = docs.mapInArrow(
        count_repeated_anchors, "key bigint, n bigint, home bigint"
    )
    counts = partial_counts.groupBy("key").agg(
        expr("sum(n) AS n"), expr("min(home) AS value")
    )
    return FrequentKeys.collect(counts)


def _assign_shard_keys(runs: np.ndarray, frequent_keys: FrequentKeys) -> np.ndarray:
    """Return the runs whose anchor may occur in another document, re-keyed by shard key."""
    frequent_indices, shard_keys = frequent_keys.find(runs["key"])
    frequent_runs = runs.take(frequent_indices)
    frequent_runs["key"] = shard_keys.view(np.uint64)
    duplicate_indices = records.find_duplicate_positions(runs["key"])
    rare_runs = runs.take(
        duplicate_indices[~np.isin(duplicate_indices, frequent_indices)]
    )
    sizes, shard_keys, is_shared = _first_occurrences(rare_runs)
    rare_runs["key"] = np.repeat(shard_keys, sizes)
    return np.concatenate((frequent_runs, rare_runs[np.repeat(is_shared, sizes)]))


def _merge_adjacent_runs(runs: np.ndarray, window_size: int) -> pa.RecordBatch:
    """Merge a document's adjacent runs with the same shard key into byte ranges."""
    runs = runs.take(np.lexsort((runs["start"], runs["doc_id"])))
    offsets = arrays.offsets(runs["count"])
    starts = arrays.group_starts(
        runs["doc_id"], runs["key"], runs["start"] - offsets[:-1]
    )
    # Split oversized ranges. Only repetitive text keeps one shard key for that long.
    origins = np.repeat(offsets[starts], np.diff(starts, append=len(runs)))
    starts = arrays.group_starts(
        origins, (offsets[:-1] - origins) // (2 * BYTES_PER_SHARD)
    )
    n_windows = np.diff(offsets[np.append(starts, len(runs))])
    ranges = pa.record_batch(
        {
            "home": runs["key"][starts].view(np.int64),
            "start": runs["start"][starts].astype(np.int32),
            "length": (n_windows + window_size - 1).astype(np.int32),
        }
    )
    doc_ids, bounds = np.unique(runs["doc_id"][starts], return_index=True)
    bounds = pa.array(np.append(bounds, len(starts)), pa.int32())
    ranges_per_doc = pa.ListArray.from_arrays(bounds, ranges.to_struct_array())
    return pa.record_batch({"doc_id": doc_ids, "stretches": ranges_per_doc})
