"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger also scans the full text for
what they miss, such as national phone numbers, mistyped card numbers, IPv6 and emails with "[at]".
"""

import re
from bisect import bisect_left
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from cropweave.functions.common import double
from cropweave.functions.sampling import SEED, uniform
from cropweave.llm import texts
from cropweave.llm.pii_examples import generate_synthetic_examples
from cropweave.llm.pii_patterns import KINDS, find_pattern_spans
from cropweave.llm.tagger import Span, Tagger
from cropweave.llm.tagger_training import N_UPDATES, train_tagger

MAX_TRAINING_ROWS = 5_000
_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: int, stop: int, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_BYTES_PER_BATCH = 2**20
# The pattern that a span of each built-in kind must contain, regardless of formatting.
_REQUIRED_PATTERNS = dict.fromkeys(KINDS, r"(?:[0-9][^0-9]*+){4}") | {
    "email": r"(?i)@|[(\[]at[)\]]"
}


@cache
def starter_tagger() -> Tagger:
    """Return a tagger trained on the built-in synthetic examples, cached per process."""
    return train_tagger(generate_synthetic_examples(), KINDS)


def train_pii_tagger(
    examples: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_updates: int = N_UPDATES,
    seed: int = SEED,
) -> Tagger:
    """Train on a hash-based sample of at most ``max_training_rows`` rows of ``text`` and ``spans``.

    Each span has a ``kind``, which may be custom, and ``start`` and ``stop`` code point offsets.
    Rows with null text or null spans are dropped.
    """
    labelled = examples.selectExpr(
        "text", "spans", f"{uniform(['text'], seed)} AS draw"
    ).dropna()
    fraction = max_training_rows / max(labelled.count(), 1)
    rows = (
        labelled.filter(f"draw < {double(fraction)}")
        .orderBy("draw")
        .take(max_training_rows)
    )
    sample = [
        (row.text, [Span(s.kind, s.start, s.stop) for s in row.spans]) for row in rows
    ]
    kinds = sorted({span.kind for _, spans in sample for span in spans}) or KINDS
    return train_tagger(sample, kinds, n_updates, seed)


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, sorted by start offset.

    Each span has a ``kind``, ``start`` and ``stop`` code point offsets, and a ``by_pattern`` flag.
    Pattern matches are always kept; tagger spans are added only if they overlap no pattern match.

    A null text is treated as empty and has no spans. Texts are processed independently, so
    duplicate rows get the same spans. An existing ``spans`` column is replaced, and empty input
    returns no rows.
    """

    def detect_spans(column: pa.Array) -> dict:
        tagger_spans = map(_filter_plausible_spans, column, tagger.spans(column))
        spans = list(map(_merge_spans, find_pattern_spans(column), tagger_spans))
        return {"spans": pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))}

    return texts.with_kernel_columns(
        docs, detect_spans, f"spans {_SPANS_SQL_TYPE}", _BYTES_PER_BATCH
    )


def _filter_plausible_spans(value: pa.Scalar, tagger_spans: list[Span]) -> list[Span]:
    text = value.as_py() if tagger_spans else ""
    return [
        s
        for s in tagger_spans
        if re.search(_REQUIRED_PATTERNS.get(s.kind, ""), text[s.start : s.stop])
    ]


def _merge_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_stops = [0, *accumulate((span.stop for span in pattern_spans), max)]
    non_overlapping = [
        span
        for span in tagger_spans
        if max_stops[bisect_left(starts, span.stop)] <= span.start
    ]
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: span[1])
