"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction in NumPy.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix
is *S-type* if it sorts before the suffix at the next position, and *L-type* otherwise. An S-type
suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

import numpy as np

from cropweave.functions import arrays

_EMPTY = -1
# Below this many suffixes per batch, a scalar loop is faster than vectorized operations.
_SCALAR_SCAN_THRESHOLD = 48
_BYTES_PER_COMPARISON = 2**22


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = data + np.uint16(1)
    return _sorted_suffixes(symbols)[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at
    the previous position. Bytes are compared only at irreducible positions.
    """
    n = len(data)
    predecessors = np.empty(n, np.int32)
    predecessors[order] = np.append(n, order)[:-1]
    is_irreducible = np.ones(n, bool)
    is_irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        data[:-1] != data[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n)


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end in a unique zero sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    lms_by_symbol = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    initial_order = _induced_sort(symbols, is_s_type, counts, lms_by_symbol)
    lms_ranks = _rank_lms_substrings(
        symbols, lms_positions, initial_order[is_lms[initial_order]]
    )
    return _induced_sort(
        symbols, is_s_type, counts, lms_positions[_sorted_suffixes(lms_ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols shares its last position's type."""
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    lms_order: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the LMS suffixes."""
    n, bucket_ends = len(symbols), np.cumsum(counts)
    n_lms = np.bincount(symbols[lms_order], minlength=len(counts))
    n_l_type = np.bincount(symbols[~is_s_type], minlength=len(counts))
    # The first scan only visits L-type and LMS suffixes, so the others need no slots.
    heads = arrays.offsets(n_l_type + n_lms)
    is_l_type_slot = arrays.runs_to_mask(heads[:-1], heads[:-1] + n_l_type, heads[-1])
    ascending = np.full(heads[-1], _EMPTY, np.int32)
    ascending[~is_l_type_slot] = lms_order
    _scan(ascending, np.roll(symbols * ~is_s_type, 1), heads[:-1])

    descending = np.full(n, _EMPTY, np.int32)
    bucket_starts = bucket_ends - counts
    descending[::-1][
        arrays.runs_to_mask(bucket_starts, bucket_starts + n_l_type, n)
    ] = ascending[is_l_type_slot]
    descending[-1] = n - 1
    _scan(descending, np.roll(symbols * is_s_type, 1), n - bucket_ends)
    return descending[::-1].copy()


def _scan(slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan the slots in order and, for each suffix i, insert suffix i - 1 at its bucket's head.

    Bucket 0 means there is nothing to insert. All slots up to the next empty one are already
    known, so they are processed as one vectorized batch.
    """
    cursor, lookahead = 0, _SCALAR_SCAN_THRESHOLD
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        first_empty = int(batch.argmin())
        if batch[first_empty] == _EMPTY:
            batch = batch[:first_empty]
        if len(batch) < _SCALAR_SCAN_THRESHOLD:
            cursor = _scan_scalar(slots, prev_buckets, heads, cursor)
            lookahead = 4 * _SCALAR_SCAN_THRESHOLD
            continue
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch)
        buckets = prev_buckets.take(batch)
        indices = buckets.nonzero()[0]
        indices = indices.take(buckets.take(indices).argsort(kind="stable"))
        buckets = buckets.take(indices)
        targets = (
            heads.take(buckets)
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        slots[targets] = batch.take(indices) - 1
        heads[buckets] = targets + 1


def _scan_scalar(
    slots: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray, start: int
) -> int:
    """Scan a few slots one at a time and return the position to resume from.

    This is the fallback for sequentially dependent slots, as in a run of one symbol.
    """
    stop = min(start + 4 * _SCALAR_SCAN_THRESHOLD, len(slots))
    slots, prev_buckets, heads = map(memoryview, (slots, prev_buckets, heads))
    for slot in range(start, stop):
        if bucket := prev_buckets[slots[slot]]:
            slots[heads[bucket]] = slots[slot] - 1
            heads[bucket] += 1
    return stop


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive LMS positions, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~is_new[1:]) + 1
    positions = np.repeat(
        lms_order[same_length], lengths[same_length]
    ) + arrays.positions_within(lengths[same_length])
    prev_positions = positions + np.repeat(
        lms_order[same_length - 1] - lms_order[same_length], lengths[same_length]
    )
    is_mismatch = symbols[positions] != symbols[prev_positions]
    is_new[same_length] = np.logical_or.reduceat(
        is_mismatch, arrays.offsets(lengths[same_length])[:-1]
    )
    sorted_ranks = np.cumsum(is_new)
    lms_ranks = np.empty(len(lms_positions), np.min_scalar_type(sorted_ranks[-1]))
    lms_ranks[lms_indices] = sorted_ranks
    return lms_ranks


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing blocks of doubling size."""
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    padded = np.concatenate((data, np.zeros(len(data) + 16, np.uint8)))
    lengths, active, stride = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        16,
    )
    while len(active):
        blocks = np.ndarray(len(data) + 1, f"V{stride}", padded, strides=1)
        left, right = (
            blocks[starts[active] + lengths[active]]
            for starts in (left_starts, right_starts)
        )
        is_mismatch = (left.view(np.uint8) != right.view(np.uint8)).reshape(-1, stride)
        n_matched = is_mismatch.argmax(axis=1)
        n_matched[(n_matched == 0) & ~is_mismatch[:, 0]] = stride
        lengths[active] += n_matched
        active = active[(n_matched == stride) & (lengths[active] < max_lengths[active])]
        if 2 * stride * len(active) <= _BYTES_PER_COMPARISON:
            stride = min(2 * stride, len(data))
    return np.minimum(lengths, max_lengths)
