"""Exact substring deduplication across documents using suffix arrays.

:mod:`anchors` routes all occurrences of a byte window to the same shard and filters out text that
cannot be duplicated. Each shard's suffix array groups identical windows, and occurrences outside
the earliest document are marked for removal. Skewed shards, such as one for a passage found in a
third of all documents, are salted into parts. Each part is deduplicated locally, and only its
earliest occurrence of each window goes on to a final comparison across parts.
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.functions.common import computed_once
from cropweave.llm import records, texts
from cropweave.llm.anchors import find_candidate_ranges
from cropweave.llm.records import Exchange
from cropweave.llm.suffix_array import permuted_lcp_array, suffix_array
from cropweave.operators.materialize import materialize_parquet
from cropweave.session import set_default_arrow_batch_size

MIN_BYTES = 50
# Approximate limits on the bytes and text pieces in each part of a shard.
BYTES_PER_PART, PIECES_PER_PART = 2**18, 512
BYTES_PER_ARRAY = 2**20
_RANGE_SCHEMA = "doc_id bigint, start int, stop int, text binary"
_NO_OWNER = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bytes_per_part: int = BYTES_PER_PART
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes per document.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in
    the original text of a document with a smaller ID. ``removed`` lists the merged ranges as
    ``start`` and ``stop``. ``kept`` is binary because a range may split a multibyte character.
    ``bytes_per_part`` only affects how the work is partitioned.

    Null text is treated as empty, and texts are not truncated. Substrings repeated only within one
    document are retained. Rows with the same ID are treated as duplicates and get the same spans.
    Rows with a null ID are not compared with any other row. Other columns are ignored, and empty
    input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    set_default_arrow_batch_size(docs.sparkSession)
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    candidate_ranges = materialize_parquet(
        find_candidate_ranges(docs_with_id, min_bytes), "stretches"
    )
    pieces = (
        docs_with_id.join(candidate_ranges, "doc_id")
        .selectExpr("doc_id", "text", "inline(stretches)")
        .selectExpr(
            "home", "doc_id", "start", "substring(text, start + 1, length) AS text"
        )
        .filter(f"length(text) >= {min_bytes}")
    )
    runs = materialize_parquet(
        _find_repeats_in_shards(
            materialize_parquet(pieces, "pieces"), min_bytes, bytes_per_part
        ),
        "runs",
    )
    resolved = runs.filter("text IS NULL")
    unresolved = runs.filter("text IS NOT NULL")
    duplicate_ranges = resolved.union(_find_repeats_across_parts(unresolved, min_bytes))
    spans = duplicate_ranges.groupBy("doc_id").agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(stop)) AS stops"),
    )
    spans = materialize_parquet(
        spans.selectExpr("doc_id", f"{_merge_ranges_sql('starts', 'stops')} AS spans"),
        "spans",
    )
    return (
        docs.join(spans, "doc_id", "left")
        .selectExpr("doc_id", "text", computed_once(removed="coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "removed",
            f"{_retained_bytes_sql()} AS kept",
        )
    )


def _find_repeats_in_shards(
    pieces: DataFrame, window_size: int, bytes_per_part: int
) -> DataFrame:
    """Return duplicate byte ranges, plus ranges with ``text`` set that need a cross-part check."""
    n_parts = (
        f"greatest(sum(length(text)) / {bytes_per_part}, count(*) / {PIECES_PER_PART})"
    )
    part_counts = pieces.groupBy("home").agg(expr(f"int(ceil({n_parts})) AS n_parts"))
    sharded = pieces.join(
        materialize_parquet(part_counts.filter("n_parts > 1"), "homes"), "home", "left"
    ).selectExpr(
        "xxhash64(home, pmod(xxhash64(doc_id, start), n_parts)) AS shard",
        "n_parts IS NOT NULL AS is_part",
        "doc_id",
        "start",
        "text",
    )

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_shard(batches):
            yield from _find_repeats_in_batch(batch, window_size)

    partitioned = sharded.repartition("shard").sortWithinPartitions("shard")
    return partitioned.mapInArrow(find_shard_repeats, _RANGE_SCHEMA)


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup shard-sorted rows into batches sized for a suffix array, never splitting a shard."""
    pending = []
    for batch in texts.steps(batches):
        last_shard_start = arrays.group_starts(batch["shard"].to_numpy())[-1]
        has_new_shard = (
            pending and pending[-1]["shard"][-1] != batch["shard"][last_shard_start]
        )
        if (
            has_new_shard
            and sum(chunk["text"].nbytes for chunk in pending) >= BYTES_PER_ARRAY
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_shard_start)])
            pending, batch = [], batch.slice(last_shard_start)
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _find_repeats_in_batch(
    pieces: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and unresolved byte ranges in a batch.

    A piece identical to one from an earlier document is marked in full and skips the suffix array.
    """
    pieces = pieces.sort_by("doc_id")
    doc_ids = pieces["doc_id"].to_numpy()
    starts = pieces["start"].to_numpy()
    text_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    is_duplicate = (
        doc_ids > doc_ids[np.unique(text_ids, return_index=True)[1]][text_ids]
    )
    stops = starts + pc.binary_length(pieces["text"]).to_numpy()
    yield _build_range_batch(
        doc_ids[is_duplicate], starts[is_duplicate], stops[is_duplicate]
    )

    pieces = pieces.filter(~is_duplicate)
    doc_ids = doc_ids[~is_duplicate]
    starts = starts[~is_duplicate]
    data, bounds = texts.to_utf8_buffer(pieces["text"])
    has_window = arrays.runs_to_mask(
        bounds[:-1], bounds[1:] - window_size + 1, len(data)
    )
    window_doc_ids = np.where(
        has_window, np.repeat(doc_ids, np.diff(bounds)), _NO_OWNER
    )
    is_repeat = has_window & (
        window_doc_ids > _earliest_owners(data, window_doc_ids, window_size)
    )
    in_split_shard = np.repeat(
        pieces["is_part"].to_numpy(zero_copy_only=False), np.diff(bounds)
    )
    for mask, include_text in (
        (is_repeat, False),
        (has_window & in_split_shard & ~is_repeat, True),
    ):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        run_starts, run_stops = edges[::2], edges[1::2] + window_size - 1
        piece_indices = np.searchsorted(bounds, run_starts, "right") - 1
        shift = starts[piece_indices] - bounds[piece_indices]
        text = (
            [data[a:b].tobytes() for a, b in zip(run_starts, run_stops)]
            if include_text
            else None
        )
        yield _build_range_batch(
            doc_ids[piece_indices], run_starts + shift, run_stops + shift, text
        )


def _earliest_owners(
    data: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return, for each position, the minimum document ID among all occurrences of its window."""
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, order)[order] < window_size)
    min_doc_ids = np.minimum.reduceat(doc_ids[order], group_starts)
    earliest = np.empty_like(doc_ids)
    earliest[order] = np.repeat(min_doc_ids, np.diff(group_starts, append=len(order)))
    return earliest


def _build_range_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    text: list[bytes] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "text": pa.array(text or [None] * len(starts), pa.binary()),
        }
    )


def _find_repeats_across_parts(runs: DataFrame, window_size: int) -> DataFrame:
    """Return unresolved windows that occur in an earlier document in another part.

    Each part contributes at most one document per distinct window.
    """
    record_dtype = np.dtype(
        [("key", "u8"), ("doc_id", "i8"), ("start", "i4"), ("text", f"S{window_size}")]
    )
    (n_windows,) = runs.selectExpr(
        f"coalesce(sum(length(text) - {window_size - 1}), 0)"
    ).first()
    exchange = Exchange.sized(runs.sparkSession, record_dtype, n_windows)

    def extract_windows(batch: pa.RecordBatch) -> np.ndarray:
        data, bounds = texts.to_utf8_buffer(batch["text"])
        counts = np.diff(bounds) - window_size + 1
        row_indices = arrays.owners(counts)
        offsets = arrays.positions_within(counts)
        positions = bounds[row_indices] + offsets
        windows = np.empty(len(row_indices), record_dtype)
        windows["key"] = texts.ngram_hashes(data.astype(np.uint64), window_size)[
            positions
        ]
        windows["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
        windows["start"] = batch["start"].to_numpy()[row_indices] + offsets
        windows["text"] = np.ndarray(
            len(data) - window_size + 1, record_dtype["text"], data, strides=1
        )[positions]
        return windows

    def send_unresolved_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return exchange.send(
            map(extract_windows, texts.steps(batches)), itemgetter("key")
        )

    def find_duplicate_windows(
        buckets: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        for windows in buckets:
            candidates = windows.take(records.find_duplicate_positions(windows["key"]))
            candidates = candidates.take(
                np.lexsort((candidates["doc_id"], candidates["text"]))
            )
            duplicates = np.delete(candidates, _is_in_first_document(candidates))
            yield _build_range_batch(
                duplicates["doc_id"],
                duplicates["start"],
                duplicates["start"] + window_size,
            )

    packed_windows = runs.mapInArrow(
        send_unresolved_windows, records.PACKED_RECORDS_SCHEMA
    )
    return exchange.receive(packed_windows, find_duplicate_windows, _RANGE_SCHEMA)


def _is_in_first_document(windows: np.ndarray) -> np.ndarray:
    """Flag the windows in each text's earliest document. Input must be sorted by text, then ID."""
    group_starts = arrays.group_starts(windows["text"])
    group_sizes = np.diff(group_starts, append=len(windows))
    return windows["doc_id"] == np.repeat(windows["doc_id"][group_starts], group_sizes)


def _merge_ranges_sql(starts: str, stops: str) -> str:
    """Build SQL to merge overlapping or adjacent ranges from separately sorted starts and stops."""
    merged_starts = (
        f"filter({starts}, (start, i) -> coalesce(start > get({stops}, i - 1), true))"
    )
    merged_stops = (
        f"filter({stops}, (stop, i) -> coalesce(stop < get({starts}, i + 1), true))"
    )
    return f"zip_with({merged_starts}, {merged_stops}, (a, b) -> named_struct('start', a, 'stop', b))"


def _retained_bytes_sql() -> str:
    """Build SQL for the bytes of ``text`` outside ``removed``. The string casts are lossless."""
    starts = "array_prepend(removed.stop, 0)"
    stops = "array_append(removed.start, length(text))"
    segments = (
        f"zip_with({starts}, {stops}, (a, b) -> string(substring(text, a + 1, b - a)))"
    )
    return f"binary(concat_ws('', {segments}))"
