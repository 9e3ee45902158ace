"""Bottom-k sketches of word shingles, as Spark SQL expressions.

A *sketch* holds the k smallest distinct shingle hashes of a text in ascending order. It is a
uniform sample that is consistent across texts, so sketches can be merged to get the sketch of a
union. See Broder, "On the Resemblance and Containment of Documents" (1997), and Beyer et al., "On
Synopses for Distinct-Value Estimation Under Multiset Operations" (2007).

Estimates are exact when the texts have fewer than k shingles. Beyond that, the relative standard
error of a count is about 1 / sqrt(k), and the standard error of a resemblance (Jaccard similarity)
is at most 0.5 / sqrt(k).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions.common import double, let, struct
from cropweave.llm.shingles import SHINGLE_WORDS
from cropweave.llm.texts import with_struct_fields

SKETCH_SIZE = 128
# Texts are sketched in chunks of this many shingles, so that only a few hashes need sorting.
SHINGLES_PER_PART = 256
_NO_HASHES = "CAST(array() AS array<bigint>)"
_MAX_HASH = f"{2**63 - 1}L"


def with_sketch(
    docs: DataFrame, text: str = "text", name: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Add the column ``name`` with the sketch of each document's full ``text``.

    A null or blank text has an empty sketch, and a text of under five words is a single shingle.
    Identical texts and duplicate rows get identical sketches. An existing column called ``name``
    is replaced; all others are preserved regardless of content. Empty input returns no rows.
    """
    return with_struct_fields(docs, expr(struct(**{name: sketch(text, k)})), [name])


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate into one ``sketch`` per group, such as a source or the pages of a book.

    Each task emits only its k smallest hashes per group, regardless of the group's size.
    """
    rank_expr = (
        f"dense_rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY sketch NULLS LAST)"
    )
    hashes = sketches.selectExpr(*keys, "explode_outer(sketch) AS sketch").distinct()
    bottom_k = hashes.selectExpr("*", f"{rank_expr} AS sketch_rank").filter(
        f"sketch_rank <= {k}"
    )
    return bottom_k.groupBy(*keys).agg(
        expr("sort_array(collect_list(sketch)) AS sketch")
    )


def sketch(text: str, k: int = SKETCH_SIZE, n_words: int = SHINGLE_WORDS) -> str:
    """Sketch a text's ``n_words``-word shingles, after lowercasing and splitting on whitespace."""
    last_start = f"greatest(size(words) - {n_words - 1}, 1)"
    starts = f"sequence(part, least(part + {SHINGLES_PER_PART - 1}, {last_start}))"
    hashes = (
        f"transform({starts}, i -> xxhash64(slice(words, i, {n_words})) & {_MAX_HASH})"
    )
    merged = merge(
        "least_so_far",
        f"filter({hashes}, h -> h <= {_hash_threshold('least_so_far', k)})",
        k,
    )
    chunk_starts = f"sequence(1, {last_start}, {SHINGLES_PER_PART})"
    sketch_expr = (
        f"aggregate({chunk_starts}, {_NO_HASHES}, (least_so_far, part) -> {merged})"
    )
    words = rf"regexp_extract_all(lower(coalesce({text}, '')), r'\S+', 0)"
    return let("words", words, f"if(size(words) = 0, {_NO_HASHES}, {sketch_expr})")


def merge(a: str, b: str, k: int = SKETCH_SIZE) -> str:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return f"slice(sort_array(array_union({a}, {b})), 1, {k})"


def resemblance(a: str, b: str, k: int = SKETCH_SIZE) -> str:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    overlap = f"size(array_intersect(array_intersect({a}, {b}), sample))"
    return let(
        "sample", merge(a, b, k), f"coalesce(try_divide({overlap}, size(sample)), 1D)"
    )


def containment(a: str, b: str, k: int = SKETCH_SIZE) -> str:
    """Estimate the fraction of the shingles of ``a`` that also occur in ``b``.

    Only the hashes of ``a`` within the range covered by ``b`` are used. The result is null if there
    are none, e.g. for an empty text or a short text compared with a very long one.
    """
    sample = f"filter({a}, h -> h <= {_hash_threshold(b, k)})"
    return f"try_divide(size(array_intersect({a}, {b})), size({sample}))"


def distinct_count(a: str, k: int = SKETCH_SIZE) -> str:
    """Estimate the number of distinct shingles from a sketch."""
    return f"if(size({a}) < {k}, size({a}), {double((k - 1) * 2**63)} / {_hash_threshold(a, k)})"


def to_hex(a: str) -> str:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return f"lower(array_join(transform({a}, h -> lpad(hex(h), 16, '0')), ''))"


def _hash_threshold(a: str, k: int) -> str:
    """Return the threshold up to which a sketch contains every hash of its text."""
    return f"coalesce(get({a}, {k - 1}), {_MAX_HASH})"
