"""Helpers for processing Arrow text columns in NumPy and adding kernel outputs to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.types import StructType

from cropweave.functions import arrays
from cropweave.functions.arrays import mix64
from cropweave.session import set_default_arrow_batch_size

# Small enough for the working arrays to fit in the CPU cache.
BYTES_PER_BATCH = 2**18
# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.uint64([2 ** (8 * n) - 1 for n in range(9)])


class WordSpans(NamedTuple):
    """The byte ranges of the words in a batch of texts, and the word count of each text."""

    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and n + 1 offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := pc.fill_null(texts.cast(pa.large_binary()), b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(starts, stops, np.diff(np.searchsorted(starts, offsets)))


def word_hashes(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each full word, ignoring ASCII case."""
    lowered = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    blocks = uint64_view(lowered)
    lengths = words.stops - words.starts
    hashes = mix64(blocks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    idx = np.repeat(long_words, n_extra)
    offset = 8 + 8 * arrays.positions_within(n_extra)
    extra_blocks = (
        blocks[words.starts[idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
    )
    np.add.at(hashes, idx, mix64(mix64(extra_blocks) + offset.view(np.uint64)))
    return mix64(hashes + lengths.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_ngrams]
    return mix64(combined)


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so reused workers don't retain earlier peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def steps(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` bytes of ``text``."""
    release_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        yield from arrays.split_batch(batch, sizes, batch_bytes)


def regex_class_chars(characters: Iterable[str]) -> str:
    """Escape each ASCII character for a regex class; Java matches lists far faster than ranges."""
    return "".join(rf"\x{ord(character):02x}" for character in characters)


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[Column]:
    """Return the columns whose lowercased names are not in ``excluded``, safely quoted."""
    names = [name for name in df.columns if name.lower() not in excluded]
    return [col("`" + name.replace("`", "``") + "`") for name in names]


def with_struct_fields(
    docs: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    # Unlike struct.*, the generator prevents a downstream filter from re-evaluating the struct.
    return docs.select(*columns_except(docs, names), inline(array(struct_col)))


def with_kernel_columns(
    docs: DataFrame,
    kernel: Callable[[pa.Array], dict],
    schema: str,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Apply ``kernel`` to small batches of ``text`` and add its outputs as columns."""
    set_default_arrow_batch_size(docs.sparkSession)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = steps([pa.record_batch({"text": texts})], batch_bytes)
        results = [pa.record_batch(kernel(batch["text"])) for batch in batches]
        return pa.concat_batches(results).to_struct_array()

    return with_struct_fields(
        docs, arrow_udf(apply_kernel, schema)("text"), StructType.fromDDL(schema).names
    )
