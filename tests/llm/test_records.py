"""Tests for the packed-record shuffle and the size-limited frequent key table."""

from operator import itemgetter

import numpy as np
import pyarrow as pa

from cropweave.llm import records
from cropweave.llm.records import Exchange, FrequentKeys


def test_shuffle_colocates_records_by_key_in_small_buckets(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    monkeypatch.setattr(records, "RECORDS_PER_BUCKET", 100)
    exchange = Exchange.sized(spark, np.dtype([("key", "i8")]), n_records=10_000)

    def pack_keys(batches):
        keys = (
            (batch["id"].to_numpy() % 2500).view(exchange.record) for batch in batches
        )
        return exchange.send(keys, itemgetter("key"))

    def count_by_key(buckets):
        for bucket in buckets:
            _, counts = np.unique(bucket, return_counts=True)
            yield pa.record_batch(
                {"n": counts, "is_small": [len(bucket) < 200] * len(counts)}
            )

    packed_df = spark.range(10_000).mapInArrow(pack_keys, records.PACKED_RECORDS_SCHEMA)
    counts_df = exchange.receive(packed_df, count_by_key, "n bigint, is_small boolean")
    assert counts_df.collect() == [(4, True)] * 2500


def test_collects_only_most_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(records, "MAX_FREQUENT_KEYS", 300)
    counts_df = spark.range(1000).selectExpr(
        "id AS key", "if(id < 50, 900, 3) AS n", "-id AS value"
    )
    indices, values = FrequentKeys.collect(counts_df).find(
        np.arange(2000, dtype=np.uint64)
    )
    assert 50 < len(indices) <= 300 and indices[49] == 49 and indices[-1] < 1000
    assert np.array_equal(values, -indices)
