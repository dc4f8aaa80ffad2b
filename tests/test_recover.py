"""Tests for topic replay into the event table, using synthetic events and malformed payloads."""

from os.path import getsize
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_event,
    make_df,
    make_message,
    payload,
    write_parquet_file,
)
from tillstream.jobs import recover
from tillstream.operators.periods import MAX_HOURS
from tillstream.plans.tables import replay_merge
from tillstream.schema import MESSAGE_SCHEMA, STORED_COLUMNS
from tillstream.sources.datasets import table_path
from tillstream.sources.topics import FileTopic
from tillstream.sources.versioned import VersionedTable


@pytest.fixture
def replay(spark, tmp_path):
    def run_replay(stored_rows, messages, session=spark):
        write_parquet_file(table_path(tmp_path, "stored_events"), stored_rows)
        write_parquet_file(
            table_path(tmp_path, "topic_messages"), messages, MESSAGE_SCHEMA
        )
        return replay_merge(session, str(tmp_path))

    return run_replay


@pytest.fixture
def appended_plans(monkeypatch, capsys):
    plans, original_append = [], VersionedTable.append

    def record_plan_and_append(table, df, **options):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_append(table, df, **options)

    monkeypatch.setattr(VersionedTable, "append", record_plan_and_append)
    return plans


def assert_inserted(result_df, expected_rows):
    inserted_df = result_df.filter("inserted").drop("inserted", "ingested_at")
    assert_same_rows(
        inserted_df, make_df(result_df.sparkSession, expected_rows).drop("ingested_at")
    )


def test_existing_rows_have_timestamp_stats_for_data_skipping_in_new_session(
    spark, replay
):
    result_df = replay(
        [make_event(kafka_ts=at(days=-20))] * 2, [make_message(1)], spark.newSession()
    )
    footers = (pq.read_metadata(urlparse(file).path) for file in result_df.inputFiles())
    [existing_row_group] = (
        footer.row_group(0) for footer in footers if footer.num_rows == 2
    )
    ts_column = existing_row_group.column(STORED_COLUMNS.index("kafka_ts"))
    assert ts_column.is_stats_set and ts_column.statistics.max == at(days=-20)


def test_each_message_is_read_once_across_both_replays(spark, replay, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = FileTopic.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        FileTopic,
        "read",
        lambda t: original_read(t).mapInArrow(count_rows, MESSAGE_SCHEMA),
    )
    result_df = replay(
        [make_event(event_id="evt-1")],
        [make_message(1), make_message(2), make_message(3)],
    )
    assert_inserted(
        result_df, [make_event(event_id="evt-2"), make_event(event_id="evt-3")]
    )
    assert rows_read.value == 3


def test_cleaned_events_preserve_input_partition_count(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    partition_counts = []
    missing_deliveries = recover.missing_deliveries

    def record_partition_count(events_df, *args):
        partition_counts.append(
            events_df.select(F.spark_partition_id()).distinct().count()
        )
        return missing_deliveries(events_df, *args)

    for file_index in range(4):
        messages = [make_message(5000 * file_index + n) for n in range(5000)]
        file = write_parquet_file(
            tmp_path / "topic" / f"{file_index}.parquet", messages, MESSAGE_SCHEMA
        )
    session.conf.set("spark.sql.files.maxPartitionBytes", getsize(file))
    session.conf.set("spark.sql.files.openCostInBytes", getsize(file) // 4)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    table = VersionedTable(session, str(tmp_path / "table"))
    table.append(make_df(session, [make_event()]))

    monkeypatch.setattr(recover, "missing_deliveries", record_partition_count)
    recover.merge_replay(FileTopic(session, str(tmp_path / "topic")), table)
    assert partition_counts == [4]


def test_each_replay_compares_topic_and_table_in_one_shuffle(replay, appended_plans):
    replay([make_event()], [make_message(1), make_message(7)])
    assert [plan.count("Exchange") for plan in appended_plans] == [0, 1, 1]


def test_missing_duplicates_of_hot_key_are_repartitioned(
    replay, appended_plans, hot_keys
):
    result_df = replay([make_event()], [make_message(n, payload()) for n in range(12)])
    assert_inserted(result_df, [make_event()] * 11)
    assert "hashpartitioning(_piece" in appended_plans[1]


def test_duplicate_counting_handles_nulls_and_nan(replay):
    null_nan_event = make_event(product_id=None, amount=NAN, event_ts=None)
    payloads = [payload(product_id=None, amount=NAN, timestamp="never")] * 3
    payloads += [payload(), payload(event_id=""), payload(event_id=None), "{", "", None]
    result_df = replay(
        [null_nan_event, make_event(), make_event()],
        [make_message(n, text) for n, text in enumerate(payloads)],
    )
    assert_inserted(
        result_df, [null_nan_event, null_nan_event, make_event(event_id="")]
    )
    assert result_df.count() == 6


def test_message_with_null_timestamp_matches_no_row_in_either_replay(replay):
    result_df = replay(
        [make_event(kafka_ts=None)], [make_message(7, msg_ts=None), make_message(1)]
    )
    assert_inserted(
        result_df, [make_event(kafka_ts=None)] * 2 + [make_event(event_id="evt-1")]
    )
    assert_inserted(
        replay([make_event()], [make_message(7, msg_ts=None)]),
        [make_event(kafka_ts=None)] * 2,
    )


def test_replay_compares_full_time_range_when_topic_exceeds_max_hours(replay):
    timestamps = [at(hours=hour) for hour in range(MAX_HOURS + 1)]
    messages = [
        make_message(n, payload(), msg_ts=ts) for n, ts in enumerate(timestamps)
    ]
    result_df = replay([make_event(kafka_ts=ts) for ts in timestamps[1:]], messages)
    assert_inserted(result_df, [make_event()])


@pytest.mark.parametrize(
    "messages", [[], [make_message(1, "{")]], ids=["empty", "broken"]
)
def test_topic_without_valid_events_inserts_nothing(replay, messages):
    assert_inserted(replay([make_event()], messages), [])
