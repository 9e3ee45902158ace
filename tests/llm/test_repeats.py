"""Tests comparing suffix arrays to naive sorting, and repeat removal to a full window scan."""

import re
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropweave.llm import anchors, queries, repeats
from cropweave.llm.repeats import remove_repeats
from cropweave.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support.tables import read_rows


def brute_force_repeats(rows, window=50):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) < doc_id:
                mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_repeat in zip(data, mask) if not is_repeat
        )


def make_repetitive_corpus():
    rng, passage = Random(2), random_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 20_000),
        apply_random_edits(random_text(1, 20_000), 40, 1),
    ]
    texts += [
        f"{random_text(10 + i, i % 30)} {passage[i % 7 :]} {random_text(500 + i, 9)}"
        for i in range(150)
    ]
    texts += [apply_random_edits(random_text(2, 300), i % 9, i) for i in range(60)]
    texts += [
        "".join(rng.choices("aé", [9, 1], k=rng.randint(30, 200))) for _ in range(60)
    ]
    texts += ["-" * 20_000, "=" + "-" * 15_000]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    return rows + rows[18:30]


@settings(deadline=None)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=200).map(str.encode),
    st.integers(1, 5),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


def test_suffix_array_is_sorted_for_long_text():
    text = (
        random_text(3, 3000)
        + "a" * 500
        + apply_random_edits(random_text(3, 3000), 5, 1)
    ).encode()
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert len(order) == len(text) and all(
        text[a:] < text[b:] for a, b in zip(order, order[1:])
    )


@pytest.mark.parametrize(
    ("window", "bytes_per_part", "min_repeats"),
    [(50, 2**18, 4), (50, 700, 1000), (9, 3000, 4)],
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, window, bytes_per_part, min_repeats
):
    monkeypatch.setattr(anchors, "MIN_REPEATS", min_repeats)
    monkeypatch.setattr(repeats, "BYTES_PER_ARRAY", 5000)
    rows = make_repetitive_corpus()
    docs_df = documents(spark, rows, clashing=["removed", "start", "kept"])
    actual = remove_repeats(docs_df, window, bytes_per_part).collect()
    assert sorted(actual) == list(brute_force_repeats(rows, window))


def test_removal_requires_fifty_bytes_and_may_split_multibyte_characters(spark):
    passage = random_text(4, 40).encode("ascii", "ignore")[:50].decode()
    rows = [
        (1, passage + "é"),
        (2, passage[:49]),
        (3, f"<{passage}è"),
        (None, passage),
        (0, "z" * 200),
    ]
    actual = {
        row.doc_id: row.kept for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == {doc_id: text.encode() for doc_id, text in rows} | {3: b"<\xa8"}


def test_texts_with_same_doc_id_share_removed_spans(spark):
    text = random_text(5, 40)
    result_df = remove_repeats(
        documents(spark, [(1, text), (2, f"ab{text}"), (2, "abcd")])
    )
    assert sorted(row.kept for row in result_df.filter("doc_id = 2").collect()) == [
        b"ab",
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_repeats(rows)
    ]
