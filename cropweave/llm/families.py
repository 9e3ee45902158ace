"""Vectorized comparison of similar sets that are delta-encoded against a common base set."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cropweave.functions import arrays
from cropweave.llm.shingles import ShingleSets
from cropweave.operators.components import label_components

_SHINGLES_PER_PRODUCT = 4096


class Part:
    """A partition of a family: the common ``base`` and the shingles each set adds or removes."""

    def __init__(self, base: np.ndarray, set_ids: np.ndarray, changes: ShingleSets):
        self.base, self.set_ids = base, set_ids
        self.changes = changes.hashes
        self.owners = arrays.owners(changes.sizes)
        self.signs = np.where(_contains(base, self.changes), -1, 1)
        self.sizes = len(base) + self._total(self.signs)

    @classmethod
    def each(cls, bases: pa.Array, members: pa.Array) -> Iterator["Part"]:
        """Yield one part per row, from its base and its list of ``set_id`` and ``changes``."""
        for base, member_list in zip(
            ShingleSets.from_binary(bases).split(), members, strict=True
        ):
            set_ids, changes = member_list.values.flatten()
            yield cls(base, set_ids.to_numpy(), ShingleSets.from_binary(changes))

    def overlaps(self, other: "Part") -> np.ndarray:
        """Compute pairwise intersection sizes by applying the deltas to the bases' overlap."""
        base_overlap = np.count_nonzero(_contains(self.base, other.base))
        overlaps = (
            base_overlap + self._gain(other.base)[:, None] + other._gain(self.base)
        )
        common_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common_changes), _SHINGLES_PER_PRODUCT):
            chunk = common_changes[start : start + _SHINGLES_PER_PRODUCT]
            overlaps += (self._matrix(chunk) @ other._matrix(chunk).T).astype(np.int64)
        return overlaps

    def _gain(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``shingles`` minus the base's overlap with them."""
        return self._total(self.signs * _contains(shingles, self.changes))

    def _total(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights, len(self.set_ids)).astype(np.int64)

    def _matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Build a (set, shingle) delta matrix: 1 for an added shingle, -1 for a removed one."""
        matrix = np.zeros((len(self.set_ids), len(shingles)), np.float32)
        mask = _contains(shingles, self.changes)
        matrix[self.owners[mask], np.searchsorted(shingles, self.changes[mask])] = (
            self.signs[mask]
        )
        return matrix


def is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return threshold.denominator * overlaps >= threshold.numerator * (
        size_sums - overlaps
    )


def all_links(left: Part, right: Part, threshold: Fraction) -> dict[str, np.ndarray]:
    """Return each pair of distinct, similar sets once, as ``a``, ``b`` and ``similarity``."""
    overlaps = left.overlaps(right)
    size_sums = left.sizes[:, None] + right.sizes
    adjacency = is_similar(overlaps, size_sums, threshold)
    pairs = np.nonzero(
        np.triu(adjacency, 1) if left.set_ids[0] == right.set_ids[0] else adjacency
    )
    similarity = overlaps[pairs] / (size_sums[pairs] - overlaps[pairs])
    return {
        "a": left.set_ids[pairs[0]],
        "b": right.set_ids[pairs[1]],
        "similarity": similarity,
    }


def spanning_links(
    left: Part, right: Part, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return at most one edge per set, preserving the similarity graph's connected components."""
    size_sums = left.sizes[:, None] + right.sizes
    left_idx, right_idx = np.nonzero(
        is_similar(left.overlaps(right), size_sums, threshold)
    )
    ids = np.concatenate((left.set_ids, right.set_ids))
    roots = ids[label_components(len(ids), left_idx, right_idx + len(left.set_ids))]
    return {"a": ids[ids != roots], "b": roots[ids != roots]}


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
