"""Brute-force DuckDB reference implementations of the near-duplicate and contamination queries."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_LOWERED}, '{pattern}'), [])"


def _shingles_sql(length: int) -> str:
    """Return SQL for all ``length``-word shingles; a shorter non-empty text forms one shingle."""
    starts = f"range(1, greatest(len(words) - {length - 1}, sign(len(words))) + 1)"
    return f"[array_to_string(words[i:i + {length - 1}], ' ') FOR i IN {starts}]"


NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct({_shingles_sql(5)})) AS shingles
    FROM (SELECT doc_id, {_words(r"[^\x20\x09-\x0D]+")} AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, 1, count(*) OVER (PARTITION BY shingles)) AS n_copies
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

_PLAIN_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS n, unnest({_shingles_sql(10)}) AS passage
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark)),
passages AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS start, unnest(runs) AS passage
    FROM (SELECT doc_id, [array_to_string(words[i:i + n - 1], ' ')
                          FOR i IN range(1, len(words) - n + 2)] AS runs
          FROM docs, (SELECT DISTINCT n FROM windows))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
