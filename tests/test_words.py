"""Tests for exact word counts from files and for sketch error bounds."""

from collections import Counter

import pytest

from cropweave.jobs.word_count import count_words
from cropweave.plans import words
from cropweave.plans.common_sql import WORDS, build_query
from cropweave.plans.streams_sql import WORD_COUNTS
from cropweave.sources.tables import read_table
from tests.support.tables import read_rows, collect_rows, run_sql, write_folder


def expected_word_counts(data_dir):
    return Counter({row["word"]: row["n"] for row in run_sql(data_dir, WORD_COUNTS)})


def test_counts_are_written_as_tuples_and_never_overwritten(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("cropweave.sources.lines.BYTES_PER_RANGE", 1)
    documents = read_rows(awkward_dir, "documents")
    texts = {f"_{row['doc_id']}.txt": row["text"] or "" for row in documents}
    input_dir = write_folder(tmp_path / "in", texts)
    output_dir = tmp_path / "out"
    expected = expected_word_counts(awkward_dir)
    assert dict(count_words(spark, input_dir, str(output_dir)).collect()) == expected
    with pytest.raises(FileExistsError):
        count_words(spark, input_dir, str(output_dir))
    output_lines = "".join(
        part.read_text() for part in output_dir.glob("part-*")
    ).split("\n")[:-1]
    assert sorted(output_lines) == sorted(map(repr, expected.items()))


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    sizes_sql = "SELECT source, count(*) AS n, count(DISTINCT word) AS size FROM words GROUP BY ALL"
    expected = {
        row["source"]: row for row in run_sql(data_dir, build_query(WORDS, sizes_sql))
    }
    actual = collect_rows(words.vocabulary_size_approx(spark, data_dir))
    assert sorted(row["source"] for row in actual) == sorted(expected)
    for row in actual:
        assert row["n_words"] == expected[row["source"]]["n"]
        assert row["n_distinct"] == pytest.approx(
            expected[row["source"]]["size"], rel=0.05, abs=2
        )


def test_all_frequent_words_are_found_within_error_bounds(spark, data_dir, tmp_path):
    repartitioned_df = read_table(spark, data_dir, "documents").repartition(6)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    exact_counts = expected_word_counts(data_dir)
    actual = collect_rows(words.frequent_words_approx(spark, str(tmp_path)))
    total = exact_counts.total()
    assert {row["word"] for row in actual} >= {
        w for w, n in exact_counts.items() if n >= total / 1000
    }
    for row in actual:
        assert row["n_total"] == total
        assert exact_counts[row["word"]] >= total / 2000
        assert abs(row["n_estimate"] - exact_counts[row["word"]]) <= total / 2000
