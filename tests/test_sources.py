"""Tests for snapshot tables, topic logs, landing files and the shared checkpoint directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from eventlake import session
from eventlake.sources import landing
from eventlake.sources import tables as raw_tables
from eventlake.sources.files import Folder
from eventlake.sources.messages import Endpoint, from_kafka_records
from eventlake.sources.snapshots import MAX_UPSERT_WRITES, SnapshotTable
from eventlake.sources.topics import TopicLog
from tests.builders import Tables, timestamp_at, make_stored_object, values


def rows(spark, *pairs):
    return session.create_small_dataframe(spark, pairs, "topic string, number int")


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = SnapshotTable(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(Exception, match="power cut"):
        table.append(
            spark.range(1).select(
                F.raise_error("power cut").cast("string").alias("topic")
            ),
            "monday",
        )
    assert values(table.read(), "number") == [1]
    assert not table.has_load("monday")


def test_replace_append_and_merge_leave_other_partitions_unchanged(spark, output_dir):
    table = SnapshotTable(spark, output_dir, "topic")
    initial_df = table.replace(rows(spark, ("a", 1), ("b/[=", 2), (None, 3)))
    table.replace_partitions(rows(spark, ("a", 4)))
    for _ in range(2):
        table.append(rows(spark, ("a", 5)), "monday")
        table.merge(
            rows(spark, (None, 6)),
            lambda existing_df, new_df: existing_df.union(new_df),
            "tuesday",
        )
    assert values(table.read(), "number", "topic") == [
        (2, "b/[="),
        (3, None),
        (4, "a"),
        (5, "a"),
        (6, None),
    ]
    assert len(set(initial_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert values(initial_df, "number") == [1, 2, 3]

    assert table.unused_folders() == []
    assert table.replace(rows(spark)).dtypes == initial_df.dtypes
    assert len(table.unused_folders()) == 5


def test_upserts_do_not_rewrite_large_base_files_or_list_manifests(
    spark, output_dir, monkeypatch
):
    listed_dirs, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, name: listed_dirs.append(name) or original_names(folder, name),
    )
    monkeypatch.delattr(Folder, "entry_count")
    table = SnapshotTable(spark, output_dir)
    table.upsert(
        rows(spark, *((str(key), 5) for key in range(20_000))), ["topic"], ["number"]
    )
    base_files = set(table.read().inputFiles())
    for version in range(MAX_UPSERT_WRITES + 1):
        table.upsert(
            rows(spark, ("1", version), ("2", -version)), ["topic"], ["number"]
        )
    current_df = SnapshotTable(spark, output_dir).read()
    assert values(current_df.where("number != 5"), "topic", "number") == [
        ("1", MAX_UPSERT_WRITES)
    ]
    assert (
        current_df.count() == 20_000
        and base_files < set(current_df.inputFiles())
        and len(current_df.inputFiles()) == 3
    )
    assert "manifests" not in listed_dirs


def test_reads_rows_by_location_across_multiple_broadcasts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_tables, "_MASKS_PER_BROADCAST", 5)
    tables = Tables(tmp_path / "my data %41")
    for file_index in range(4):
        tables.add(
            "stored_objects",
            [
                make_stored_object(str(200 * file_index + row_index), b"")
                for row_index in range(200)
            ],
        )
    objects = raw_tables.scan_with_row_locations(spark, tables.path, "stored_objects")
    result_df = raw_tables.read_rows_by_location(
        objects.where("int(url) % 7 = 0 AND int(url) < 600"), "stored_objects"
    )
    assert (
        sorted(map(int, values(result_df, "url"))) == list(range(0, 600, 7))
        and len(result_df.inputFiles()) == 3
    )


def test_retry_completes_partially_published_batch_from_first_attempt(
    spark, output_dir, monkeypatch
):
    log = TopicLog(spark, output_dir)
    original_promote = Folder.promote

    def fail_on_topic_b(folder, staged, final):
        if final.startswith("b/"):
            raise OSError("power cut")
        original_promote(folder, staged, final)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "promote", fail_on_topic_b)
        log.publish(rows(spark, ("a", 1), ("b", 2)), "batch-0")
    for _ in range(2):
        log.publish(rows(spark, ("a", 8), ("b", 9)), "batch-0")
    log.publish(rows(spark, ("a", 3)), "batch-1")
    assert [values(log.read(topic, "number int"), "number") for topic in "abc"] == [
        [1, 3],
        [2],
        [],
    ]


def test_reads_whole_files_as_bodies_or_objects(spark, tmp_path):
    folder = tmp_path / "bucket" / "my photos"
    folder.mkdir(parents=True)
    (folder / "one.json").write_text("{\n}")
    assert values(landing.read_body_files(spark, str(folder)), "body") == ["{\n}"]
    objects = landing.read_object_files(
        spark, str(folder.parent), "https://objects.example/bucket/"
    )
    assert values(objects, "url", "content") == [
        ("https://objects.example/bucket/my photos/one.json", b"{\n}")
    ]


@pytest.mark.parametrize("listed_by", ["executors", "driver"])
def test_small_object_files_are_packed_into_few_partitions_with_content_intact(
    spark, tmp_path, monkeypatch, listed_by
):
    files = {f"album {i % 3}/{i}.pgm": bytes([i % 256]) for i in range(600)}
    files |= {
        "empty": b"",
        "100% a+b/_day=1/deep/plain.gz": b"text",
        "large": bytes(9 << 20),
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", ".hidden", "_staging/1.pgm", "album 1/2.pgm._COPYING_"], b"x"
    )
    for key, content in (files | ignored_files).items():
        (tmp_path / "my bucket" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "my bucket" / key).write_bytes(content)
    if listed_by == "driver":
        monkeypatch.setattr(landing.FileTree, "open", lambda spark, path: None)
    objects = landing.read_object_files(spark, f"{tmp_path}/my bucket", "")
    assert dict(values(objects, "url", "content")) == files and objects.count() == len(
        files
    )
    assert objects.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert bool(objects.inputFiles()) == (listed_by == "driver")


def test_file_tree_reads_from_unmounted_filesystem(spark, tmp_path):
    (tmp_path / "bucket" / "album" / "unused").mkdir(parents=True)
    (tmp_path / "bucket" / "album" / "one").write_bytes(b"1")
    os.utime(tmp_path / "bucket" / "album" / "one", (0, 1000))
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    files = (
        landing.FileTree(filesystem, "bucket")
        .read(spark)
        .selectExpr("*", "unix_seconds(stored_at) AS second")
    )
    assert values(files, "key", "second", "content") == [("album/one", 1000, b"1")]
    assert landing.FileTree(filesystem, "bucket/album/unused").read(spark).isEmpty()


def test_kafka_records_become_messages_with_distinct_ids(spark):
    records = session.create_small_dataframe(
        spark,
        [(0, 5, timestamp_at(1.9), b"a"), (1, 5, timestamp_at(2), b"b")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    start = int(timestamp_at(0).timestamp())
    assert values(
        from_kafka_records(records),
        "message_id",
        "partition_no",
        "enqueued_time",
        "body",
    ) == [
        (5, 0, start + 1, b"a"),
        (2**48 + 5, 1, start + 2, b"b"),
    ]


def test_kafka_source_sets_consumer_group_and_rate_limit():
    options = (
        Endpoint.kafka_source("broker.example:9092", "enriched", "fuel-job")
        .capped(400)
        .options
    )
    assert (options["kafka.group.id"], options["maxOffsetsPerTrigger"]) == (
        "fuel-job",
        "400",
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(make_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(session.get_checkpoint_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert set(checkpoint_dir.rglob("rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
