"""Detect benchmark contamination in documents with a prefix-filtered set join in Spark SQL.

Each benchmark item is split into sliding *windows* of words, and each window is a set of shingles.
A document that contains a window contains all of its shingles, so the join prefix needs only one:
the shingle that is rarest in the corpus. A match on that shingle becomes a candidate only if the
full window fits within the document's bounds. Candidates are then verified word for word.

Only matches and candidates are shuffled, as long as the benchmark is small enough to broadcast.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cropweave.functions.common import computed_once
from cropweave.llm.shingles import SHINGLE_WORDS
from cropweave.llm.texts import regex_class_chars, columns_except
from cropweave.operators.materialize import prepare_join_side, materialize_parquet

WINDOW_WORDS = 10
# A word is a run of any characters except ASCII control characters, spaces and punctuation.
_WORD = f"r'[^{regex_class_chars(char for char in map(chr, range(128)) if not char.isalnum())}]+'"
_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWERED}, {_WORD}, 0)"
# Join key that distinguishes documents even when ids are null or duplicated.
_DOCUMENT_KEY = "struct(doc_id AS id, xxhash64(text) AS text)"


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and the matching benchmark ``item_ids`` to each document.

    ``benchmark`` must have ``item_id`` and ``text``. Words are compared after ASCII lowercasing. An
    item with fewer than ``window_words`` words is a single window. ``hit_words`` holds the 0-based
    positions of the words covered by any matching window. ``item_ids`` are distinct, sorted strings.

    Null and empty texts have no words, and texts are never truncated. An item with a null id
    produces hits but is not listed. Duplicate items count once; duplicate documents are preserved.
    Existing columns with the output names are replaced. Empty ``docs`` returns no rows, and an
    empty ``benchmark`` produces no hits.
    """
    windows = _extract_windows(benchmark, window_words)
    occurrences = _find_window_occurrences(docs, windows)
    hit_words = occurrences.selectExpr(
        "document", "explode(sequence(start, last)) AS word"
    )
    items = occurrences.select("document", "window").distinct().join(windows, "window")
    hits = hit_words.unionByName(
        items.select("document", "item_id"), allowMissingColumns=True
    )
    hits = hits.groupBy("document").agg(
        expr("sort_array(collect_set(word)) AS hit_words"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    keyed_docs = docs.select(
        struct(*columns_except(docs, ["n_words", "hit_words", "item_ids"])).alias(
            "row"
        ),
        expr(f"{_DOCUMENT_KEY} AS document"),
        expr(f"bigint(regexp_count(coalesce(text, ''), {_WORD})) AS n_words"),
    )
    return keyed_docs.join(prepare_join_side(hits), "document", "left").selectExpr(
        "row.*",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    contaminated = (
        _find_window_occurrences(docs, _extract_windows(benchmark, window_words))
        .select("document")
        .distinct()
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{_DOCUMENT_KEY} AS document")
    return keyed_docs.join(prepare_join_side(contaminated), "document", "anti").select(
        "row.*"
    )


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``item_id`` and ``window`` pairs, with each window as a word array."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", computed_once(words=_WORDS)
    )
    starts_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS start"
    )
    windows = items.filter("size(words) > 0").selectExpr("*", starts_expr)
    windows = windows.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS window"
    )
    return materialize_parquet(windows.distinct(), "benchmark-windows")


def _find_window_occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find each ``window`` in each ``document``, with its ``start`` and ``last`` word positions."""
    shingles = windows.selectExpr(
        "window", f"least(size(window), {SHINGLE_WORDS}) AS width"
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    shingles = shingles.selectExpr(
        "*", "explode(sequence(0, size(window) - width)) AS offset"
    )
    shingles = shingles.selectExpr(
        "*", "xxhash64(slice(window, offset + 1, width)) AS shingle"
    )
    matches = materialize_parquet(
        _find_shingle_matches(docs, shingles, widths or [SHINGLE_WORDS]),
        "shingle-matches",
    )

    candidates = (
        matches.join(
            prepare_join_side(_select_rarest_shingles(shingles, matches)), "shingle"
        )
        .selectExpr(
            "*", "position - offset AS start", "position - offset + length - 1 AS last"
        )
        .filter("length <= n_words AND start >= 0 AND last < n_words")
        .groupBy("document")
        .agg(expr("collect_set(struct(start, last)) AS places"))
    )
    passages = (
        docs.selectExpr(f"{_DOCUMENT_KEY} AS document", "text")
        .join(prepare_join_side(candidates), "document")
        .selectExpr("document", "places", computed_once(words=_WORDS))
        .selectExpr("document", "words", "inline(places)")
        .selectExpr(
            "* EXCEPT (words)", "slice(words, start + 1, last - start + 1) AS window"
        )
    )
    verified = passages.join(
        prepare_join_side(windows.select("window").distinct()), "window"
    )
    return materialize_parquet(verified, "occurrences")


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Find every document position at which a benchmark shingle starts."""
    # In Spark, hashing several values gives the same result as hashing an array of them.
    hash_exprs = [
        f"xxhash64({', '.join(f'get(words, position + {i})' for i in range(width))})"
        for width in widths
    ]
    positions = docs.selectExpr(
        computed_once(document=_DOCUMENT_KEY, words=_WORDS)
    ).selectExpr("*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position")
    doc_shingles = positions.selectExpr(
        "document",
        "size(words) AS n_words",
        "position",
        f"explode(array({', '.join(hash_exprs)})) AS shingle",
    )
    return doc_shingles.join(
        prepare_join_side(shingles.select("shingle").distinct()), "shingle"
    )


def _select_rarest_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle``, with its ``offset`` and the window's length."""
    counts = matches.groupBy("shingle").agg(expr("count(*) AS n"))
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(expr("min(struct(coalesce(n, 0) AS n, shingle, offset)) AS rarest"))
    )
    prefixes = rarest.selectExpr("rarest.*", "size(window) AS length")
    return prefixes.filter("n > 0").drop("n").distinct()
