"""Test bottom-k sketches against exact shingle sets."""

import re

import pytest

from cropweave.llm import fingerprints
from cropweave.llm.fingerprints import SKETCH_SIZE, merge_sketches, with_sketch
from cropweave.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    random_text,
    random_words,
)


def compute_sketch_estimates(spark, pairs):
    texts = create_small_df(spark, pairs, "one string, other string")
    sketches = with_sketch(with_sketch(texts, "one", "a"), "other", "b")
    metric_exprs = fingerprints.resemblance("a", "b"), fingerprints.containment(
        "a", "b"
    )
    return sketches.selectExpr(
        *metric_exprs, fingerprints.distinct_count("a")
    ).collect()


def make_overlapping_texts(seed, n_left_only, n_shared, n_right_only):
    """Return two texts with the given numbers of left-only, shared and right-only shingles."""
    words = [
        f"{word}{n}"
        for n, word in enumerate(
            random_words(seed, n_left_only + n_shared + n_right_only + 4)
        )
    ]
    return " ".join(words[: n_left_only + n_shared + 4]), " ".join(words[n_left_only:])


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        make_overlapping_texts(1, 10, 30, 20),
        ("A b", "a\nB"),
        ("a b", "b a"),
        (None, ""),
        ("a", None),
    ]
    expected = [(0.5, 0.75, 40), (1, 1, 1), (0, 0, 1), (1, None, 0), (0, 0, 1)]
    assert compute_sketch_estimates(spark, pairs) == expected


def test_estimates_are_unbiased_for_large_sets(spark):
    estimates = compute_sketch_estimates(
        spark, [make_overlapping_texts(seed, 500, 1500, 1000) for seed in range(40)]
    )
    for values, expected, std_dev in zip(
        zip(*estimates), (0.5, 0.75, 2000), (0.05, 0.05, 180)
    ):
        assert sum(values) / 40 == pytest.approx(expected, abs=std_dev / 2)
        assert values == pytest.approx([expected] * 40, abs=4 * std_dev)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_words(2, 50_000)
    chunks = [
        (1, " ".join(words[start : start + 5004])) for start in range(0, 50_000, 5000)
    ]
    rows = [
        *chunks,
        *chunks[:2],
        (1, None),
        (2, " ".join(words)),
        (3, None),
        (None, "a"),
    ]
    merged = dict(
        merge_sketches(with_sketch(documents(spark, rows)), ["doc_id"]).collect()
    )
    assert merged[1] == merged[2] == sorted(set(merged[2]))
    assert [len(merged[key]) for key in (2, 3, None)] == [SKETCH_SIZE, 0, 1]


def test_sketch_is_prefix_of_sorted_hashes(spark):
    docs = with_sketch(
        with_sketch(documents(spark, [(1, random_text(3, 2000))])), name="all", k=10_000
    )
    assert docs.first().sketch == docs.first().all[:SKETCH_SIZE]


def test_sketches_edge_case_rows_without_python_udfs(spark, capsys):
    rows = list(enumerate(EDGE_CASE_TEXTS)) * 2
    sketched = with_sketch(
        documents(spark, rows, clashing=["Sketch", "words", "part", "i", "h"])
    )
    assert sketched.columns == ["doc_id", "text", "words", "part", "i", "h", "sketch"]
    actual = (
        sketched.selectExpr("doc_id", fingerprints.to_hex("sketch"))
        .distinct()
        .collect()
    )
    assert [len(sketch_hex) // 16 for _, sketch_hex in sorted(actual)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        6,
        1,
        1,
        2,
    ]
    assert not re.search("Python|Arrow", get_query_plan(sketched, capsys))
    assert with_sketch(documents(spark, [])).isEmpty()
