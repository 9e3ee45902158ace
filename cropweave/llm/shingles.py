"""Vectorized word shingling that represents each text as a set of 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cropweave.functions import arrays
from cropweave.llm import texts

SHINGLE_WORDS = 5
# Number of high hash bits that encode shingle length, with lower values for longer shingles.
# Long shingles are rarer, so sorting by hash puts shingles of common words last.
_LENGTH_BITS = 6


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes stored in one flat array, each sorted in ascending order."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, column: pa.Array, n_words: int = SHINGLE_WORDS) -> "ShingleSets":
        """Hash each text's distinct ``n_words``-word shingles. A shorter text is one shingle."""
        data, bounds = texts.to_utf8_buffer(column)
        words = texts.split_words(data, bounds)
        # Zero padding completes short texts and keeps shingles from crossing text boundaries.
        text_offsets = arrays.offsets(words.counts + n_words)
        padded_hashes = np.zeros(text_offsets[-1], np.uint64)
        is_word = arrays.runs_to_mask(
            text_offsets[:-1], text_offsets[:-1] + words.counts, len(padded_hashes)
        )
        padded_hashes[is_word] = texts.word_hashes(data, words)
        lengths = np.zeros(len(padded_hashes), np.int64)
        lengths[is_word] = words.stops - words.starts
        cumulative_lengths = arrays.offsets(lengths)
        length_prefixes = np.maximum(
            2**_LENGTH_BITS
            - 1
            - (cumulative_lengths[n_words:] - cumulative_lengths[:-n_words]),
            0,
        )
        hashes = texts.ngram_hashes(padded_hashes, n_words) >> _LENGTH_BITS
        hashes |= length_prefixes.view(np.uint64) << 64 - _LENGTH_BITS
        n_shingles = np.maximum(words.counts - n_words + 1, words.counts > 0)
        is_shingle = arrays.runs_to_mask(
            text_offsets[:-1], text_offsets[:-1] + n_shingles, len(hashes)
        )
        return cls.distinct(hashes[is_shingle], n_shingles)

    @classmethod
    def distinct(cls, hashes: np.ndarray, sizes: np.ndarray) -> "ShingleSets":
        """Deduplicate each consecutive group of hashes. The input groups are sorted in place."""
        bounds = arrays.offsets(sizes)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return cls(
            hashes[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))
        )

    @classmethod
    def from_binary(cls, column: pa.Array) -> "ShingleSets":
        """Deserialize sets written by :meth:`to_binary`."""
        data, bounds = texts.to_utf8_buffer(column)
        return cls(data.view(np.uint64), np.diff(bounds) // 8)

    def to_binary(self) -> pa.Array:
        """Serialize each set as one binary value."""
        bounds = (8 * arrays.offsets(self.sizes)).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.hashes)]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)

    def ids(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each set."""
        prefix_sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(arrays.mix64(self.hashes)))
        )
        return np.diff(prefix_sums[arrays.offsets(self.sizes)]).view(np.int64)

    def without_copies(self) -> "ShingleSets":
        """Drop duplicate sets, keeping the first occurrence of each."""
        is_first = np.zeros(len(self.sizes), bool)
        is_first[np.unique(self.ids(), return_index=True)[1]] = True
        return ShingleSets(
            self.hashes[np.repeat(is_first, self.sizes)], self.sizes[is_first]
        )

    def split(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return [
            self.hashes[start:stop]
            for start, stop in pairwise(arrays.offsets(self.sizes))
        ]
