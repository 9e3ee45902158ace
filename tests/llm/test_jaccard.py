"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cropweave.llm import jaccard, prefix_index, queries, queries_sql
from cropweave.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from cropweave.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    run_sql,
    random_words,
)
from tests.support import plain
from tests.support.tables import assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_deduplicate(rows, threshold=Fraction(3, 4)):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    component_ids = {
        doc_id: min(group)
        for group in plain.find_connected_components(sets, edges)
        for doc_id in group
    }
    copy_counts = Counter(sets[doc_id] for doc_id, _ in rows)
    return sorted(
        (i, len(sets[i]), component_ids[i], copy_counts[sets[i]] if sets[i] else 1)
        for i, _ in rows
    )


def make_near_duplicate_corpus():
    """Build near-threshold clusters, a transitive chain, boilerplate, tiny vocabularies and edge cases."""
    rng, texts = Random(1), list(EDGE_CASE_TEXTS)
    for group in range(12):
        base = random_text(group, rng.choice([9, 30, 120]))
        texts += [
            apply_random_edits(base, rng.randint(0, 6), 100 * group + i)
            for i in range(20)
        ]
    chain_words = random_words(50, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{random_text(60, 40)} {random_text(200 + i, i % 20)}" for i in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 70))) for _ in range(80)]
    # Near-duplicates that share a passage with an otherwise unique text and may be grouped under it.
    for pair in range(40):
        base = random_words(300 + pair, 300)
        texts += [
            " ".join(base),
            " ".join(base[1:]),
            " ".join(base[9:40] + random_words(400 + pair, 269)),
        ]
    texts += [
        random_text(70, 30_000),
        apply_random_edits(random_text(70, 30_000), 50, 1),
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    return rows + rows[5:15]


@given(
    st.lists(
        st.none() | st.text("aAbé \n\x0b\x00", max_size=40), min_size=1, max_size=6
    )
)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed = [
        set(hashes)
        for hashes in ShingleSets.of_texts(pa.array(texts, pa.string())).split()
    ]
    exact = list(map(shingles, texts))
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, exact)
    )
    assert actual == expected


@pytest.mark.parametrize(("threshold", "min_repeats"), [(0.75, 4), (0.5, 1000)])
def test_clusters_match_brute_force(spark, monkeypatch, threshold, min_repeats):
    monkeypatch.setattr(jaccard, "MEMBERS_PER_PART", 4)
    monkeypatch.setattr(prefix_index, "MIN_REPEATS", min_repeats)
    rows = make_near_duplicate_corpus()
    docs = documents(spark, rows, clashing=["set_id", "size", "component_id"])
    actual = cluster_near_duplicates(docs, threshold).collect()
    assert sorted(actual) == brute_force_deduplicate(rows, Fraction(threshold))


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MEMBERS_PER_PART", 7)
    rows = make_near_duplicate_corpus()
    min_id_by_set = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    similarities = (
        (
            *sorted((min_id_by_set[a], min_id_by_set[b])),
            len(a & b) / (len(a) + len(b) - len(a & b)),
        )
        for a, b in combinations(min_id_by_set, 2)
    )
    expected = sorted(pair for pair in similarities if pair[2] >= 0.75)
    assert sorted(find_similar_pairs(documents(spark, rows)).collect()) == expected


def test_threshold_is_inclusive_and_one_document_per_cluster_is_kept(
    spark, nothing_fits_broadcast
):
    three_shingles, four_shingles, five_shingles = (
        "a b c d e f g h i"[:length] for length in (13, 15, 17)
    )
    rows = [
        (7, three_shingles),
        (8, four_shingles),
        (3, three_shingles.replace("c", "x")),
        (4, five_shingles.replace("c", "x")),
    ]
    docs = documents(
        spark,
        [*rows, *rows, (None, three_shingles), (9, None), (10, None)],
        ["a.b", "n"],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 4, 7, 9, 10, None]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark):
    text = f"concat('{random_text(1, 100)} ', if(id % 2 = 0, '', string(id)))"
    clusters = cluster_near_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text} text")
    )
    counts = clusters.groupBy("component_id", "n_copies").count().collect()
    assert sorted(counts) == [(0, 1, 15_000), (0, 15_000, 15_000)]


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_CLASSES)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
