"""Tests for producer jobs and consumer groups on a file-backed topic."""

import json

import pytest

from tests.support import (
    NOON,
    at,
    make_event,
    make_df,
    make_message,
    make_messages_df,
    payload,
    collect_dicts,
    values,
    write_parquet_file,
)
from tillstream.jobs.consume import ConsumerGroup, inspect
from tillstream.jobs.publish import publish_drafts, publish_valid, publish_whole_runs
from tillstream.operators.consuming import MAX_FILTERED_POSITIONS, messages_from_offsets
from tillstream.operators.publishing import (
    prepare_payload_messages,
    prepare_stored_event_messages,
)
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.datasets import SCHEMAS
from tillstream.sources.topics import FileTopic, OffsetConflictError


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"))


def draft(draft_id, run_id, **overrides):
    event_fields = {"event_no": 7, "user_id": 5, "event_type": "view", "product_no": 3}
    draft_fields = {
        "draft_id": draft_id,
        "run_id": run_id,
        "raw_amount": 2.499,
        "occurred_at": NOON,
    }
    return event_fields | draft_fields | overrides


def test_run_stops_at_first_invalid_draft_without_affecting_other_runs(spark, topic):
    drafts = [
        draft(1, 1),
        draft(2, 2),
        draft(3, 1, user_id=0),
        draft(4, 1),
        draft(5, 2),
    ]
    drafts.append(draft(6, 1, event_type="refund"))
    [failed_run] = collect_dicts(
        publish_drafts(make_df(spark, drafts, SCHEMAS["event_drafts"]), topic.path)
    )

    assert (failed_run["run_id"], failed_run["first_bad_id"]) == (1, 3)
    assert failed_run["violations"] == ["minimum:user_id"]
    published = collect_dicts(topic.read())
    assert sorted(row["msg_offset"] for row in published) == [1, 2, 5]
    assert {(row["topic"], row["msg_key"]) for row in published} == {
        ("user-events", b"\0\0\0\5")
    }
    assert len({row["partition_id"] for row in published}) == 1
    assert all(
        json.loads(row["msg_value"]) == json.loads(payload()) for row in published
    )


def test_run_with_invalid_payload_publishes_nothing(spark, topic):
    outbox_rows = [
        (1, 1, payload()),
        (2, 1, payload(user_id=2**32)),
        (3, 2, payload(user_id=258.0)),
    ]
    prepared_df = prepare_payload_messages(
        make_df(spark, outbox_rows, SCHEMAS["outbox_payloads"])
    )
    report = collect_dicts(publish_whole_runs(prepared_df, topic))
    violations_by_run = {row["run_id"]: row["violations"] for row in report}

    assert violations_by_run == {1: ["maximum:user_id"], 2: None}
    [published] = collect_dicts(topic.read())
    assert (published["msg_key"], published["msg_value"].decode()) == (
        b"\0\0\1\2",
        outbox_rows[2][2],
    )


def test_invalid_stored_events_are_rejected(spark, topic):
    events_df = make_df(spark, [make_event(), make_event(), make_event(event_ts=None)])
    rejected_df = publish_valid(prepare_stored_event_messages(events_df), topic)
    assert values(rejected_df, "violations") == [["required:timestamp"]]
    assert topic.read().count() == 2


def test_republished_events_get_unique_offsets_in_timestamp_order(spark, topic):
    events = [
        make_event(event_id=f"evt-{n // 3}", kafka_ts=at(seconds=n // 3))
        for n in range(600)
    ]
    publish_valid(
        prepare_stored_event_messages(
            make_df(spark, events).repartition(3), first_no=10
        ),
        topic,
    )
    published = collect_dicts(topic.read().orderBy("msg_offset"))
    assert [row["msg_offset"] for row in published] == list(range(10, 610))
    assert [json.loads(m["msg_value"])["event_id"] for m in published] == [
        e["event_id"] for e in events
    ]


@pytest.mark.parametrize("numbers", [[3, 20], [10], [11, 11]])
def test_publish_rejects_offsets_that_consumers_would_skip(
    spark, topic, tmp_path, numbers
):
    def publish(*draft_ids):
        drafts = [draft(draft_id, 1) for draft_id in draft_ids]
        publish_drafts(make_df(spark, drafts, SCHEMAS["event_drafts"]), topic.path)

    group = ConsumerGroup(topic, "readers", str(tmp_path / "positions"))
    publish(9, 10)
    assert group.consume(str(tmp_path / "first")).count() == 2
    with pytest.raises(OffsetConflictError):
        publish(*numbers)
    publish(11)
    assert values(group.consume(str(tmp_path / "second")), "msg_offset") == [11]
    assert topic.read().count() == 3


def test_inspection_flags_malformed_messages_without_failing(spark, tmp_path):
    # Synthetic message values, most of them deliberately malformed.
    statuses = {None: "no_value", b"\xc3(": "bad_utf8"}
    statuses |= dict.fromkeys([" NaN ", "null", "[1]"], "json")
    statuses |= dict.fromkeys(
        ["", " ", "{", "ping", "1, 2", "404] not found"], "bad_json"
    )
    rows = [make_message(offset, value) for offset, value in enumerate(statuses)]
    path = write_parquet_file(
        tmp_path / "log.parquet",
        [*rows, make_message(0, topic="other")],
        MESSAGE_SCHEMA,
    )
    assert values(inspect(spark, path).orderBy("msg_offset"), "status") == list(
        statuses.values()
    )


def test_consumer_group_reads_each_message_once(topic, tmp_path):
    group, other_group = (
        ConsumerGroup(topic, name, str(tmp_path / "positions")) for name in "ab"
    )
    write_parquet_file(
        f"{topic.path}/1.parquet",
        [make_message(3), make_message(8, partition_id=1)],
        MESSAGE_SCHEMA,
    )
    assert sorted(values(group.consume(str(tmp_path / "first")), "msg_offset")) == [
        3,
        8,
    ]
    assert group.consume(str(tmp_path / "second")).isEmpty()

    write_parquet_file(f"{topic.path}/2.parquet", [make_message(6)], MESSAGE_SCHEMA)
    assert values(group.consume(str(tmp_path / "third")), "msg_offset") == [6]
    assert values(group.positions().orderBy("partition_id"), "next_offset") == [7, 9]
    assert other_group.consume(str(tmp_path / "fourth")).count() == 3


@pytest.mark.parametrize("saved", [2, MAX_FILTERED_POSITIONS + 1])
def test_selects_unread_messages_with_few_or_many_saved_offsets(spark, saved):
    messages = [
        make_message(offset, partition_id=p)
        for p in range(saved + 1)
        for offset in (4, 5)
    ]
    start_offsets = [("user-events", partition, 5) for partition in range(saved)]
    unread_df = messages_from_offsets(
        make_messages_df(spark, [*messages, make_message(4, topic="other")]),
        make_df(
            spark, start_offsets, "topic string, partition_id int, next_offset bigint"
        ),
    )
    assert sorted(values(unread_df, "msg_offset")) == [4, 4] + [5] * (saved + 1)
