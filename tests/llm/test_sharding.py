"""Tests comparing interleaved sharding to a global sort."""

import re
from collections import Counter

import pyarrow.parquet as pq

from cropweave.functions.sampling import uniform
from cropweave.llm import queries
from cropweave.llm.sharding import interleave_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_query_plan
from tests.support.tables import read_rows


def make_skewed_corpus(spark, n_rows=5003):
    source_expr = "CASE WHEN id < 2000 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 4) END AS source"
    return spark.range(n_rows).selectExpr("id AS doc_id", source_expr)


def assert_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[n] - len(rows) // n_shards for n in range(n_shards)} <= {0, 1}
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_are_ordered_by_fractional_rank_and_preserve_source_proportions(
    spark, capsys
):
    corpus_df = make_skewed_corpus(spark)
    sharded_df = interleave_shards(corpus_df.repartition(5), 12)
    assert not re.search(
        "Python|Arrow|SinglePartition", get_query_plan(sharded_df, capsys)
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 12)

    rank = f"row_number() OVER (PARTITION BY source ORDER BY {uniform(['doc_id'])}) - 1"
    fractional_rank = f"({rank} + {uniform(['source', repr('phase')])}) / count(*) OVER (PARTITION BY source)"
    expected = (
        corpus_df.selectExpr("doc_id", f"{fractional_rank} AS place")
        .orderBy("place")
        .collect()
    )
    assert [row.doc_id for row in rows] == [row.doc_id for row in expected]
    totals = Counter(r.source for r in rows)
    shard_counts = Counter((r.shard, r.source) for r in rows)
    assert all(
        abs(shard_counts[n, s] - totals[s] / 12) <= 2 for n in range(12) for s in totals
    )


def test_seed_changes_order_and_shards_are_written_in_slot_order(spark, tmp_path):
    first_df, second_df = (
        interleave_shards(make_skewed_corpus(spark, 300), 3, seed=seed)
        for seed in (1, 2)
    )
    assert set(write_shards(second_df, f"{tmp_path}/out").collect()) != set(
        first_df.collect()
    )
    part_files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        n for path in part_files for n in pq.read_table(path)["slot"].to_pylist()
    ] == [*range(100)]


def test_assigns_slot_to_every_edge_case_row(spark, nothing_fits_broadcast):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, "a"),
        (None, "b" * 10**6),
    ]
    extra_cols = ["source", "rank", "row", "total"]
    sharded_df = interleave_shards(documents(spark, rows, [*extra_cols, "shard"]), 24)
    assert sharded_df.columns == ["doc_id", "text", *extra_cols, "shard", "slot"]
    actual = sharded_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 24)
    assert interleave_shards(documents(spark, [], ["source"]), 24).isEmpty()


def test_mixture_shards_on_sample_corpus(spark, sample_dir):
    rows = queries.mixture_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    sizes = {
        r["doc_id"]: len(r["text"].encode()) + 8
        for r in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
