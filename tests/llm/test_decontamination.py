"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter
from random import Random

import pytest

from cropweave.llm import queries, queries_sql
from cropweave.llm.decontamination import drop_contaminated, with_contamination
from cropweave.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    run_sql,
    random_words,
)
from tests.support.tables import assert_same_rows

BENCHMARK_ITEMS = [
    *((item_id, random_text(item_id, 30)) for item_id in (2, 10, 10)),
    (11, random_text(2, 12)),
    (12, "TWO, three!"),
    (13, "a b a a b a b"),
    (14, "a b b a b a a a b b a b"),
    (15, "É"),
    (None, "again and " * 6),
    (16, "?!"),
    (17, None),
]


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    doc_words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split(item_text)
        n = min(len(item_words), 10)
        ngrams = (
            {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
            if n
            else ()
        )
        for start in range(len(doc_words) - n + 1):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def make_corpus():
    rng, item_words = Random(3), random_words(10, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "é",
        "two",
        " ".join(item_words[:9]),
        "-".join(item_words[20:]),
        random_text(2, 30).upper(),
    ]
    texts += [
        f"{random_text(20 + i, i)} ({apply_random_edits(random_text(2, 30), i % 4, i)})"
        for i in range(20)
    ]
    texts += [" ".join(rng.choices("aB", k=rng.randint(5, 90))) for _ in range(40)]
    texts.append(f"{random_text(99, 30_000)}\n{random_text(10, 30)}")
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[16],
        (16, "another text"),
        (None, random_text(2, 30)),
        (None, "clean"),
    ]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcasts", [True, False])
def test_contamination_matches_brute_force(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    rows = make_corpus()
    extra_cols = ["words", "document", "row"]
    actual = with_contamination(
        documents(spark, rows, [*extra_cols, "n_words"]), make_benchmark_df(spark)
    )
    assert actual.columns == [
        "doc_id",
        "text",
        *extra_cols,
        "n_words",
        "hit_words",
        "item_ids",
    ]
    expected = [(*row, *brute_force_contamination(row[1])) for row in rows]
    assert sorted(map(tuple, actual.drop(*extra_cols).collect()), key=str) == sorted(
        expected, key=str
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = make_corpus()
    actual = drop_contaminated(
        documents(spark, rows, ["row", "document"]), make_benchmark_df(spark)
    )
    expected = [
        (*row, "kept", "kept")
        for row in rows
        if not brute_force_contamination(row[1])[1]
    ]
    assert Counter(actual.collect()) == Counter(expected)


def test_empty_tables(spark):
    assert with_contamination(documents(spark, []), make_benchmark_df(spark)).isEmpty()
    actual = with_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert actual.collect() == [(1, "a b", 2, [], [])]


def test_sample_corpus_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
