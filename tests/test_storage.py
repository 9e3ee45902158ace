"""Tests for file I/O, the shared folder and size checks before a broadcast or collect."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from cropweave import session
from cropweave.operators.materialize import (
    MAX_BROADCAST_BYTES_KEY,
    collect_small,
    prepare_join_side,
)
from cropweave.sources import files
from cropweave.sources.batch_table import BatchTable
from tests.support.tables import write_folder


def make_fake_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_fake_session("yarn", {}))
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    session.get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_min_heap_bytes_uses_smallest_jvm():
    memory_conf = {"spark.driver.memory": "8G", "spark.executor.memory": "1536mb"}
    assert (
        session.get_min_heap_bytes(make_fake_session("yarn", memory_conf))
        == 1536 * 2**20
    )
    assert (
        session.get_min_heap_bytes(make_fake_session("local[4]", memory_conf))
        == 8 * 2**30
    )


def test_broadcast_size_check_includes_nested_values(spark, settings, capsys):
    settings({MAX_BROADCAST_BYTES_KEY: 100_000})
    for n_chars, strategy in ((1, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        nested_expr = (
            f"array_repeat(array(struct(repeat('x', {n_chars}) AS text)), 20) AS nested"
        )
        spark.range(10**9).join(
            prepare_join_side(spark.range(10).selectExpr("id", nested_expr)), "id"
        ).explain()
        assert strategy in capsys.readouterr().out


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 intervals"):
        collect_small(spark.range(4), 3, "intervals")


def test_files_round_trip_in_nested_directories(spark, tmp_path):
    contents = {f"only/{i}/deep/{i}.txt": "é" * i for i in range(100)} | {
        "top.txt": "text"
    }
    files_df = spark.createDataFrame(
        list(contents.items()), "path string, content string"
    )
    files.write_files(files_df, f"{tmp_path}/tree")
    assert (
        dict(files.read_texts(files.list_files(spark, f"{tmp_path}/tree")).collect())
        == contents
    )
    with pytest.raises(FileExistsError):
        files.write_files(files_df, f"{tmp_path}/tree")


def test_file_listing_is_distributed_and_repartitioned_by_size(
    spark, tmp_path, monkeypatch, capsys
):
    contents = {f"{i}.txt": "ten bytes." for i in range(300)} | {
        ".0.txt.crc": "checksum"
    }
    files_df = files.list_files(spark, write_folder(tmp_path, contents))
    files_df.explain()
    assert "LocalTableScan" not in capsys.readouterr().out and files_df.count() == 300
    monkeypatch.setattr(files, "BYTES_PER_TASK", 20)
    assert files.repartition_by_bytes(files_df).rdd.getNumPartitions() >= 150
    with pytest.raises(FileNotFoundError):
        files.list_files(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("path", ["/etc/x", "../x", "a/../../x"])
def test_safe_join_rejects_path_traversal(path):
    with pytest.raises(ValueError, match="within the folder"):
        files.safe_join("/scenes", path)


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionError), files.create_file(
        f"{tmp_path}/scene.tif"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())


def test_compaction_merges_only_recent_batches_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cropweave.sources.batch_table.MAX_UNMERGED_BATCHES", 1)

    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    table = BatchTable(spark, str(tmp_path), sum_by_key, partition_by="key")
    for key in "abbbbbbb":
        table.append(spark.sql(f"SELECT '{key}' AS key, 1L AS n"))
    assert sorted(table.read_unmerged().collect()) == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 4),
    ]
    assert (
        sorted(table.read().collect()) == [("a", 1), ("b", 7)] and table.last_batch == 7
    )
