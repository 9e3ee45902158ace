"""Bucketed shuffling of many small records, and detection of hot keys that would cause skew.

One Spark row per shingle would cost several times the shingle itself. Instead, a row packs all the
records that one batch sends to one *bucket*. The bucket count scales with the record count, so a
bucket always fits in a task.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cropweave.functions import arrays
from cropweave.functions.sampling import uniform
from cropweave.llm.texts import to_utf8_buffer
from cropweave.operators.materialize import checkpoint_frame
from cropweave.session import task_count

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
RECORDS_PER_BUCKET, BUCKETS_PER_TASK = 2**19, 32
RECORDS_PER_BATCH = 2**19
# Bounds the data collected to the driver and broadcast, at 16 bytes per key.
MAX_FREQUENT_KEYS = 2**20
_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Exchange:
    """A shuffle of structured arrays of dtype ``record``, with buckets distributed across tasks."""

    record: np.dtype
    n_tasks: int
    n_buckets: int

    @classmethod
    def sized(cls, spark: SparkSession, dtype: np.dtype, n_records: int) -> "Exchange":
        """Create an exchange with the fewest size-bounded buckets that split evenly among tasks."""
        min_buckets = max(ceil(n_records / RECORDS_PER_BUCKET), 1)
        n_tasks = max(task_count(spark), ceil(min_buckets / BUCKETS_PER_TASK))
        return cls(dtype, n_tasks, n_tasks * ceil(min_buckets / n_tasks))

    def send(
        self,
        records: Iterable[np.ndarray],
        key_func: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Pack records into ``PACKED_RECORDS_SCHEMA`` rows, bucketed by their 64-bit key."""
        for parts in arrays.chunk_by_size(records, len, RECORDS_PER_BATCH):
            batch = np.concatenate(parts)
            buckets = arrays.mix64(key_func(batch).view(np.uint64)) % np.uint64(
                self.n_buckets
            )
            order = np.argsort(
                buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
            )
            starts = arrays.group_starts(buckets[order])
            offsets = (np.append(starts, len(order)) * batch.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(batch.take(order).view("u1")),
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets[order[starts]].astype(np.int32),
                    "records": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                }
            )

    def receive(
        self,
        packed: DataFrame,
        process_buckets: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed records and run ``process_buckets`` per task, on one array per bucket."""

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buckets = (
                group
                for _, group in groupby(_iter_bucket_chunks(batches), itemgetter(0))
            )
            return process_buckets(
                np.concatenate([chunk for _, chunk in group]).view(self.record)
                for group in buckets
            )

        apply.__name__ = process_buckets.__name__
        partitioned = packed.repartitionById(
            self.n_tasks, "bucket"
        ).sortWithinPartitions("bucket")
        return partitioned.mapInArrow(apply, schema)


def _iter_bucket_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        buckets, (data, offsets) = batch["bucket"].to_numpy(), to_utf8_buffer(
            batch["records"]
        )
        for start, stop in pairwise([*arrays.group_starts(buckets), len(buckets)]):
            yield buckets[start], data[offsets[start] : offsets[stop]]


def find_duplicate_positions(keys: np.ndarray) -> np.ndarray:
    """Return the positions of the keys that occur more than once, ordered by key."""
    order = np.argsort(keys)
    is_repeat = np.zeros(len(keys) + 1, bool)
    is_repeat[1:-1] = np.diff(keys[order]) == 0
    return order[is_repeat[1:] | is_repeat[:-1]]


def count_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys seen at least ``min_count`` times, and their counts. Sorts ``keys`` in place."""
    keys.sort()
    shifted = keys[min_count - 1 :]
    frequent_keys, n_matches = np.unique(
        shifted[shifted == keys[: len(shifted)]], return_counts=True
    )
    return frequent_keys, n_matches + min_count - 1


@dataclass(frozen=True)
class FrequentKeys:
    """A lookup table that maps the most frequent 64-bit hashes of a corpus to values.

    It affects only the partitioning and ordering of records, never whether they are processed. A
    key excluded by the size limit accounts for at most about a millionth of all records.
    """

    keys: np.ndarray
    values: np.ndarray
    # Bitmap prefilter indexed by the keys' low bits, which avoids most binary searches.
    endings: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame) -> "FrequentKeys":
        """Collect the top rows by ``n`` from a DataFrame of ``key``, ``n`` and ``value``.

        A histogram determines the cutoff, so no task sorts all rows. Ties are broken randomly.
        """
        level_expr = (
            f"int({_LEVELS_PER_DOUBLING} * log2(n + {uniform(['key'])})) AS level"
        )
        binned = checkpoint_frame(counts.selectExpr("key", "value", level_expr))
        histogram = sorted(binned.groupBy("level").count().collect(), reverse=True)
        n_top_bins = bisect_right(
            list(accumulate(n for _, n in histogram)), MAX_FREQUENT_KEYS
        )
        cutoff = histogram[n_top_bins].level if n_top_bins < len(histogram) else -1
        table = binned.filter(f"level > {cutoff}").select("key", "value").toArrow()
        keys = table["key"].to_numpy().view(np.uint64)
        bitmap = np.zeros(2 ** (8 * len(keys)).bit_length(), bool)
        bitmap[keys.view(np.int64) & (len(bitmap) - 1)] = True
        order = np.argsort(keys)
        return cls(keys[order], table["value"].to_numpy()[order], bitmap)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the frequent keys in ``keys``, and their values."""
        candidates = np.flatnonzero(
            self.endings[keys.view(np.int64) & (len(self.endings) - 1)]
        )
        slots = np.minimum(
            np.searchsorted(self.keys, keys[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[slots] == keys[candidates]
        return candidates[is_match], self.values[slots[is_match]]

    def salted(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return shuffle keys, salting frequent keys to avoid skew; rare keys stay co-located."""
        frequent_positions = self.find(keys)[0]
        shuffle_keys = keys.copy()
        shuffle_keys[frequent_positions] += salts[frequent_positions].view(np.uint64)
        return shuffle_keys
