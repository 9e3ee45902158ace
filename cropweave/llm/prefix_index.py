"""Inverted index of prefix shingles for candidate generation in a set similarity join.

All sets sort their shingles in one global order, rare before frequent. If a set has ``remaining``
shingles from the first shared shingle onward, the overlap is at most ``remaining``. Each position
therefore has a *reach*: the size of the largest set that could still meet the similarity threshold.
Two sets are candidates only if they share a posting list and each one's size is within the other's
reach. This single test combines the prefix, length and positional filters.

Many texts share only a phrase or a passage. To prune these pairs, a set's prefix and reach are
extended by some extra shingles, and two sets must then share that many more posting lists.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.llm import records, texts
from cropweave.llm.records import Exchange, FrequentKeys
from cropweave.llm.shingles import ShingleSets
from cropweave.session import broadcast

_ENTRY_DTYPE = np.dtype(
    [("shingle", "u8"), ("set_id", "i8"), ("size", "i4"), ("reach", "i4")]
)
# Chunk size for counting shingles, and the count within a chunk that makes a shingle frequent.
SHINGLES_PER_TALLY, MIN_REPEATS = 2**22, 3
# Within one block of a posting list, sizes differ by at most this factor, as do reaches.
BLOCK_RATIO = 1.05
# A set's prefix gets one extra shingle per this many shingles of required overlap.
SHARED_PER_SPARE = 8


def build(
    docs: DataFrame, n_shingles: int, n_words: int, threshold: Fraction
) -> DataFrame:
    """Build the index entries (``shingle``, ``set_id``, ``size``, ``reach``) that may have a match.

    ``n_shingles`` is the total size of all sets.
    """
    spark = docs.sparkSession
    frequent = broadcast(spark, _frequent_shingles(docs, n_words))
    exchange = Exchange.sized(spark, _ENTRY_DTYPE, int(n_shingles * (1 - threshold)))

    def get_shuffle_keys(entries: np.ndarray) -> np.ndarray:
        return frequent.value.salted(entries["shingle"], entries["set_id"])

    def emit_prefix_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefixes = (
            _build_prefix_entries(sets, frequent.value, threshold)
            for sets in _iter_shingle_sets(batches, n_words, 2**19)
        )
        return exchange.send(prefixes, get_shuffle_keys)

    def prune_buckets(buckets: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for entries in buckets:
            retained = _prune_unmatched_entries(entries, frequent.value)
            yield pa.record_batch(
                {name: retained[name].astype(np.int64) for name in _ENTRY_DTYPE.names}
            )

    packed = docs.select("text").mapInArrow(
        emit_prefix_entries, records.PACKED_RECORDS_SCHEMA
    )
    schema = "shingle bigint, set_id bigint, size bigint, reach bigint"
    return exchange.receive(packed, prune_buckets, schema).distinct()


def min_prefix_overlap(size: str, threshold: Fraction) -> str:
    """Return SQL for the prefix overlap required of two similar sets of at least this size."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"(1 + bigint({size}) * {numerator} DIV {denominator * SHARED_PER_SPARE})"


def candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``owner`` pairs ``a < b`` that pass the reach filter in enough posting lists.

    Each list is split into blocks by size and position. A probe skips a block if its min/max stats
    rule out every entry, so a list of frequent shingles late in their sets is never self-joined.
    """
    blocked = entries.selectExpr(
        "*",
        f"hash(int(log({BLOCK_RATIO}, size)), int(log({BLOCK_RATIO}, reach))) AS block",
    )
    block_stats = blocked.groupBy("shingle", "block").agg(
        expr("min(size) AS size"),
        expr("max(reach) AS reach"),
        expr("max(owner) AS owner"),
    )
    probes = entries.selectExpr(
        "shingle", "owner AS a", "size AS a_size", "reach AS a_reach"
    )
    predicate = "a < owner AND size <= a_reach AND a_size <= reach"
    block_hits = (
        probes.join(block_stats, "shingle")
        .filter(predicate)
        .select(*probes.columns, "block")
    )
    matches = (
        block_hits.join(blocked, ["shingle", "block"])
        .filter(predicate)
        .groupBy("a", "owner")
    )
    min_overlap = min_prefix_overlap("min(least(a_size, size))", threshold)
    pairs = matches.agg(expr(f"count(*) >= {min_overlap} AS is_candidate"))
    return pairs.filter("is_candidate").selectExpr("a", "owner AS b")


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], n_words: int, chunk_size: int
) -> Iterator[ShingleSets]:
    """Yield the texts' sets in chunks of about ``chunk_size`` shingles, deduplicated per chunk."""
    parts = (
        ShingleSets.of_texts(batch["text"], n_words) for batch in texts.steps(batches)
    )
    for chunk in arrays.chunk_by_size(
        parts, lambda sets: len(sets.hashes) + len(sets.sizes), chunk_size
    ):
        hashes, sizes = zip(*((sets.hashes, sets.sizes) for sets in chunk), strict=True)
        yield ShingleSets(
            np.concatenate(hashes), np.concatenate(sizes)
        ).without_copies()


def _frequent_shingles(docs: DataFrame, n_words: int) -> FrequentKeys:
    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sets in _iter_shingle_sets(batches, n_words, SHINGLES_PER_TALLY):
            keys, counts = records.count_frequent_keys(sets.hashes, MIN_REPEATS)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_repeated_shingles, "key bigint, n bigint"
    )
    counts = partial_counts.groupBy("key").agg(expr("sum(n) AS n"))
    return FrequentKeys.collect(counts.selectExpr("*", "n AS value"))


def _build_prefix_entries(
    sets: ShingleSets, frequent: FrequentKeys, threshold: Fraction
) -> np.ndarray:
    """Build an index entry for each shingle in each set's extended prefix."""
    set_indices = arrays.owners(sets.sizes)
    frequent_positions, counts = frequent.find(sets.hashes)
    n_frequent = np.bincount(set_indices[frequent_positions], minlength=len(sets.sizes))
    stops = np.cumsum(sets.sizes)
    is_tail = arrays.runs_to_mask(stops - n_frequent, stops, len(set_indices))
    ordered = np.empty_like(sets.hashes)
    ordered[~is_tail] = np.delete(sets.hashes, frequent_positions)
    ordered[is_tail] = sets.hashes[
        frequent_positions[np.lexsort((counts, set_indices[frequent_positions]))]
    ]

    numerator, denominator = threshold.as_integer_ratio()
    n_extra = sets.sizes * numerator // (denominator * SHARED_PER_SPARE)
    lengths = np.minimum(
        sets.sizes * (denominator - numerator) // denominator + 1 + n_extra, sets.sizes
    )
    positions = arrays.positions_within(lengths)
    sizes = np.repeat(sets.sizes, lengths)
    entries = np.empty(len(positions), _ENTRY_DTYPE)
    entries["shingle"] = ordered[np.repeat(stops - sets.sizes, lengths) + positions]
    entries["set_id"] = np.repeat(sets.ids(), lengths)
    entries["size"] = sizes
    reach = (sizes - positions + np.repeat(n_extra, lengths)) * (
        numerator + denominator
    ) // numerator - sizes
    entries["reach"] = np.minimum(reach, np.iinfo(np.int32).max)
    return entries


def _prune_unmatched_entries(entries: np.ndarray, frequent: FrequentKeys) -> np.ndarray:
    """Drop rare-shingle entries that cannot match any other set in their posting list."""
    frequent_positions = frequent.find(entries["shingle"])[0]
    postings = entries.take(records.find_duplicate_positions(entries["shingle"]))
    postings = postings.take(np.lexsort((postings["set_id"], postings["shingle"])))
    postings = postings.take(
        arrays.group_starts(postings["shingle"], postings["set_id"])
    )
    group_starts = arrays.group_starts(postings["shingle"])
    min_other_size = _leave_one_out_min(postings["size"], group_starts)
    max_other_reach = -_leave_one_out_min(-postings["reach"], group_starts)
    may_match = (min_other_size <= postings["reach"]) & (
        postings["size"] <= max_other_reach
    )
    return np.concatenate((entries.take(frequent_positions), postings[may_match]))


def _leave_one_out_min(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum of the other values in its contiguous group.

    Single-element groups get the dtype's maximum.
    """
    groups = arrays.owners(np.diff(group_starts, append=len(values)))
    min_positions = np.lexsort((values, groups))[group_starts]
    minima = values[min_positions][groups]
    masked = values.copy()
    masked[min_positions] = np.iinfo(values.dtype).max
    minima[min_positions] = np.minimum.reduceat(masked, group_starts)
    return minima
