"""Tests for settings, shared scratch storage, and calls to the Kafka and Delta connectors."""

import json
from collections import defaultdict
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import NOON, make_df, make_message, collect_dicts, write_parquet_file
from tillstream.scratch import (
    materialize,
    shared_folder,
    temporary_workspaces,
    create_workspace,
)
from tillstream.session import TUNING_CONFIG, get_delta_configs
from tillstream.settings import MissingSettingError, Settings
from tillstream.sources.delta import DeltaTable, MissingConnectorError
from tillstream.sources.folders import stream_files
from tillstream.sources.tables import open_table, read_events
from tillstream.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tillstream.storage import OwnedFolder
from tillstream.streaming.batches import AVAILABLE_NOW, start_foreach_batch


def test_settings_precedence_is_arguments_then_environment_then_defaults():
    environment = {"KAFKA_TOPIC": "shop", "KAFKA_NUM_PARTITIONS": "12"}
    settings = Settings.resolve(environment, topic="outlet", trigger=None)
    assert (settings.topic, settings.partitions, settings.trigger) == (
        "outlet",
        12,
        "10 seconds",
    )
    with pytest.raises(MissingSettingError, match="CHECKPOINT_PATH"):
        settings.require("checkpoint_path")


def test_stream_tuning_does_not_modify_parent_session(spark, tmp_path):
    overridden_key, *other_keys = TUNING_CONFIG
    session, batch_config = spark.newSession(), {}
    session.conf.set(overridden_key, "INT96")

    def capture_config(batch_df, batch_id):
        batch_config.update(
            {key: batch_df.sparkSession.conf.get(key) for key in TUNING_CONFIG}
        )

    stream_df = stream_files(
        session, write_parquet_file(tmp_path / "a.parquet", [(1,)], "id int"), "id int"
    )
    start_foreach_batch(
        stream_df, capture_config, str(tmp_path / "state"), AVAILABLE_NOW
    ).awaitTermination()
    assert batch_config == TUNING_CONFIG | {overridden_key: "INT96"}
    assert not any(session.conf.get(key, None) for key in other_keys)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_workspaces_created_inside_context(spark):
    existing_df = materialize(spark.range(1))
    with temporary_workspaces():
        workspace = create_workspace(spark, "stage")
        materialize(spark.range(1), workspace)
    assert not Path(workspace.path).exists()
    assert existing_df.count() == materialize(existing_df).count() == 1


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_owned_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep.txt").touch()
    with OwnedFolder(spark, str(tmp_path), "run-") as folder:
        spark.range(1).write.parquet(folder / "rows")
        assert Path(folder.path).is_dir()
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_open_topic_detects_file_or_kafka_source(spark):
    assert isinstance(open_topic(spark, "hdfs://lake/messages"), FileTopic)
    topic = open_topic(spark, "one:9092,two:9092", "shop")
    assert isinstance(topic, KafkaTopic)
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "shop",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= topic.read_options("latest").items()


def test_kafka_read_discovers_current_partitions(spark):
    session = MagicMock()
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda topic, partition: partition
    consumer = kafka.clients.consumer.KafkaConsumer.return_value
    consumer.beginningOffsets = lambda partitions: dict.fromkeys(partitions, 2**40 - 5)
    consumer.endOffsets = lambda partitions: dict.fromkeys(partitions, 2**40 + 2)
    topic = KafkaTopic(session, "one:9092", "shop")
    offsets_df = make_df(spark, [(1, 2**40)], "partition_id int, next_offset bigint")

    for num_partitions in (2, 5):
        partition_infos = [
            MagicMock(**{"partition.return_value": i}) for i in range(num_partitions)
        ]
        consumer.partitionsFor.return_value = partition_infos
        topic.read_from(offsets_df)
        options = session.read.load.call_args.kwargs
        starting_offsets = dict.fromkeys(map(str, range(num_partitions)), -2) | {
            "1": 2**40
        }
        assert json.loads(options["startingOffsets"]) == {"shop": starting_offsets}
        assert json.loads(options["assign"]) == {"shop": list(range(num_partitions))}
        assert topic.count_from({1: 2**40}) == 7 * (num_partitions - 1) + 2
    assert "subscribe" not in options and consumer.close.call_count == 4


def test_kafka_write_preserves_per_key_order_and_batches_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("tillstream.sources.topics.WAVE_MESSAGES", 100)
    sent_by_key = defaultdict(list)
    max_tasks_per_key = []

    def fake_save(writer, **options):
        tasks_by_key = defaultdict(set)
        for row in collect_dicts(writer._df.withColumn("task", F.spark_partition_id())):
            sent_by_key[row["key"]].append(int(row["value"]))
            tasks_by_key[row["key"]].add(row["task"])
        max_tasks_per_key.append(max(map(len, tasks_by_key.values())))

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    rows = [
        (b"hot" if n % 2 else b"%d" % (n % 20), b"%d" % n, 1, n) for n in range(600)
    ]
    outgoing_df = make_df(
        spark, rows, "msg_key binary, msg_value binary, run_id int, sequence_no int"
    )
    KafkaTopic(spark, "one:9092").write(outgoing_df.repartition(5))
    assert max_tasks_per_key == [1, 1, 1] and sum(map(len, sent_by_key.values())) == 600
    assert all(sequence == sorted(sequence) for sequence in sent_by_key.values())


def test_converts_to_and_from_kafka_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    received_df = from_kafka(
        make_df(spark, [(b"k", b"v", "shop", 0, 9, NOON, 0)], schema)
    )
    assert collect_dicts(received_df) == [
        make_message(9, b"v", msg_key=b"k", topic="shop")
    ]

    schema = "msg_key binary, msg_value binary, run_id int, sequence_no int"
    [sent] = collect_dicts(to_kafka(make_df(spark, [(b"k", b"v", 1, 20)], schema)))
    headers = [{"key": "run_id", "value": b"1"}, {"key": "sequence_no", "value": b"20"}]
    assert sent == {"key": b"k", "value": b"v", "headers": headers}


def test_delta_table_is_detected_by_log_and_never_read_as_plain_parquet(
    spark, tmp_path
):
    (tmp_path / "_delta_log").mkdir()
    write_parquet_file(tmp_path / "part-0.parquet", [])
    with pytest.raises(MissingConnectorError, match="--packages"):
        read_events(spark, str(tmp_path))
    with patch("tillstream.sources.delta.has_delta_connector"):
        assert isinstance(open_table(spark, str(tmp_path)), DeltaTable)


def test_delta_is_enabled_when_connector_is_available(spark):
    assert get_delta_configs() == {}
    with patch("tillstream.session.has_delta_connector"):
        assert all("Delta" in value for value in get_delta_configs().values())
        assert len(get_delta_configs()) == 2


def test_delta_table_is_read_at_pinned_version():
    session = MagicMock()
    session.sql.return_value.first.return_value = {"version": 7}
    DeltaTable(session, "/lake/events").read()
    session.read.load.assert_called_once_with(
        "/lake/events", format="delta", versionAsOf=7
    )
