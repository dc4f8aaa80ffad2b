"""Tests for streaming ingest: configuration, restarts, failures, checkpoint loss and progress."""

import json
import time
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    ABSENT,
    NAN,
    at,
    make_message,
    payload,
    collect_dicts,
    run_sql,
    values,
    write_parquet_file,
)
from tillstream.jobs.recover import merge_replay, recover_quarantined
from tillstream.plans.ingest import (
    IngestRun,
    stream_ingest_with_maintenance,
    stream_progress_report,
)
from tillstream.plans.ingest_sql import CLEAN_EVENTS, REJECTED_EVENTS
from tillstream.schema import MESSAGE_SCHEMA
from tillstream.sources.topics import FileTopic
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.batches import AVAILABLE_NOW
from tillstream.streaming.ingest import ingest
from tillstream.streaming.progress import ProgressLog


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return IngestRun(spark, str(tmp_path / "topic"))


def send(run, *messages):
    write_parquet_file(
        f"{run.topic.path}/{messages[0]['msg_offset']}.parquet",
        messages,
        MESSAGE_SCHEMA,
    )


def stored_ids(table):
    return sorted(values(table.read(), "event_id"))


def test_reads_settings_from_environment(spark, run, monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", run.topic.path)
    monkeypatch.setenv("KAFKA_TOPIC", "shop")
    monkeypatch.setenv("DELTA_OUTPUT_PATH", run.table.path)
    monkeypatch.setenv("CHECKPOINT_PATH", run.checkpoint)
    send(run, make_message(1, topic="shop"), make_message(2))
    query = ingest(spark, start="earliest", trigger="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert stored_ids(run.table) == ["evt-1"]


def test_start_latest_skips_backlog_only_on_first_run(run):
    send(run, make_message(1), make_message(2))
    run.catch_up(start="latest")
    send(run, make_message(3), make_message(0, partition_id=1))
    run.catch_up(start="latest")
    assert stored_ids(run.table) == ["evt-0", "evt-3"]


def test_start_latest_on_empty_topic_does_not_skip_later_messages(run):
    run.catch_up(start="latest")
    send(run, make_message(1))
    run.catch_up(start="latest")
    assert stored_ids(run.table) == ["evt-1"]


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(spark, run):
    class UnreachableTable(VersionedTable):
        def append(self, rows, batch=None):
            raise OSError("the quarantine cannot be reached")

    send(run, make_message(1), make_message(2, payload(amount=-1)))
    with pytest.raises(StreamingQueryException):
        run.catch_up(quarantine=UnreachableTable(spark, run.folder / "quarantine"))
    assert stored_ids(run.table) == ["evt-1"]

    quarantine = VersionedTable(spark, run.folder / "quarantine")
    run.catch_up(quarantine=quarantine)
    assert stored_ids(run.table) == ["evt-1"]
    [quarantined_row] = collect_dicts(quarantine.read())
    assert (quarantined_row["msg_offset"], quarantined_row["reasons"]) == (
        2,
        ["amount"],
    )
    assert quarantined_row["msg_value"] == payload(amount=-1).encode()


@pytest.mark.parametrize("memory", [True, "1 day"])
def test_deduplicates_redeliveries_after_restarts_crashes_and_compaction(
    spark, run, memory
):
    def fail_before_commit(batch):
        raise RuntimeError("the micro-batch is written, but not recorded as done")

    quarantine = VersionedTable(spark, run.folder / "quarantine")
    options = {"drop_redeliveries": memory, "quarantine": quarantine}
    payloads = [
        payload(),
        payload(amount=NAN),
        payload(timestamp=ABSENT, product_id=None),
        "{}",
    ]
    send(run, *(make_message(offset, text) for offset, text in enumerate(payloads * 2)))
    run.catch_up(**options)
    send(run, make_message(10, payload(user_id=6)))
    with pytest.raises(StreamingQueryException, match="not recorded as done"):
        run.catch_up(after_batch=fail_before_commit, **options)
    assert run.table.compact()

    payloads.append(payload(user_id=6))
    send(
        run,
        *(
            make_message(20 + n, text, msg_ts=at(days=400))
            for n, text in enumerate(payloads)
        ),
    )
    run.catch_up(**options)
    assert stored_ids(run.table) == ["evt-7"] * 4
    assert sorted(values(quarantine.read(), "msg_offset")) == [3, 7, 23]


def test_checkpoint_reset_does_not_overwrite_or_skip_rows(run):
    send(run, make_message(1))
    run.catch_up()
    send(run, make_message(2), make_message(3, payload(event_id="evt-1")))

    run.checkpoint = run.folder / "new checkpoint"
    run.catch_up(start="latest")
    send(run, make_message(4, msg_ts=at(hours=1)))
    for _ in range(2):
        merge_replay(run.topic, run.table, before=at(hours=1))
    run.catch_up(start="latest")
    assert stored_ids(run.table) == ["evt-1", "evt-1", "evt-2", "evt-4"]


def test_table_maintenance_runs_without_blocking_ingest(spark, run, monkeypatch):
    ingest_done = Event()
    compact = VersionedTable.compact
    monkeypatch.setattr(
        VersionedTable, "compact", lambda t: ingest_done.wait(60) and compact(t)
    )
    monkeypatch.setenv("DELTA_RETENTION_HOURS", "0")
    for offset in range(4):
        send(run, make_message(offset))
    options = {
        "trigger": AVAILABLE_NOW,
        "start": "earliest",
        "batch_limit": 1,
        "upkeep_every": 2,
    }
    query = ingest(
        spark, run.topic.path, None, run.table.path, run.checkpoint, **options
    )
    query.awaitTermination()
    ingest_done.set()

    deadline = time.monotonic() + 60
    while len(list(Path(run.table.path).glob("data/*"))) > 1:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert values(run.table.history(), "op_name") == ["compact"] + ["append"] * 4
    assert stored_ids(run.table) == ["evt-0", "evt-1", "evt-2", "evt-3"]


def test_ingest_with_maintenance_compacts_and_vacuums(spark, data_dirs):
    files = stream_ingest_with_maintenance(spark, data_dirs["sample"]).inputFiles()
    table = VersionedTable(spark, files[0].rpartition("/data/")[0])
    history = collect_dicts(table.history())
    assert [row["op_name"] for row in history] == ["append"] * 2 + ["compact"] + [
        "append"
    ] * 2
    assert history[2]["files_removed"] > 1 and table.files_on_disk().count() == len(
        files
    )


def test_recovery_repairs_only_formatting_errors_and_is_idempotent(
    spark, run, monkeypatch
):
    # Synthetic payloads, each deliberately invalid.
    repairable = [
        json.dumps(payload(user_id="5.00")),
        payload(user_id=5.0, nested={"user_id": "6"}),
        payload(amount="25e-1"),
        payload(event_type="  VIEW "),
    ]
    unrepairable = [
        json.dumps(json.dumps(payload())),
        payload(user_id=" 5"),
        payload(user_id="05"),
        payload(user_id=5.5),
        payload(user_id="?").replace('"?"', "5e0"),
        payload(amount="NaN"),
        payload(amount="-1"),
        payload(event_type="\tview"),
        payload(user_id="5")[:-1],
        b"\xff",
    ]
    send(
        run,
        *(
            make_message(offset, text)
            for offset, text in enumerate(unrepairable + repairable)
        ),
    )
    quarantine = VersionedTable(spark, run.folder / "quarantine")
    run.catch_up(quarantine=quarantine)
    quarantined_rows = collect_dicts(quarantine.read().orderBy("msg_offset"))

    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(VersionedTable, "keep_only", lambda *args: None)
        recover_quarantined(quarantine, run.table)
    send(run, make_message(99, repairable[0]))
    run.catch_up(quarantine=quarantine)
    recover_quarantined(quarantine, run.table)
    versions = run.table.latest_version(), quarantine.latest_version()
    recover_quarantined(quarantine, run.table)

    assert (run.table.latest_version(), quarantine.latest_version()) == versions
    stored_rows = run.table.read().select("user_id", "event_type", "amount").collect()
    assert stored_rows == [(5, "view", 2.5)] * (len(repairable) + 1)
    assert (
        collect_dicts(quarantine.read().orderBy("msg_offset"))
        == quarantined_rows[: len(unrepairable)]
    )


def test_progress_report_counts_every_message(spark, data_dirs, session_setting):
    session_setting("spark.sql.streaming.numRecentProgressUpdates", "2")
    data_dir = data_dirs["odd"]
    valid_count, rejected_count = (
        run_sql(data_dir, sql).num_rows for sql in (CLEAN_EVENTS, REJECTED_EVENTS)
    )
    report = collect_dicts(
        stream_progress_report(spark, data_dir, trigger="1 second").orderBy("batch_no")
    )

    assert [row["batch_no"] for row in report] == [0, 1, 2]
    assert sum(row["dropped_rows"] for row in report) == rejected_count
    input_counts = [row["input_rows"] for row in report]
    assert sum(input_counts) == valid_count + rejected_count and all(
        row["duration_ms"] > 0 for row in report
    )
    assert [row["backlog_rows"] for row in report] == [*input_counts[1:], 0]


def test_backlog_grows_while_input_rate_exceeds_processing_rate(spark, run):
    def send_more_messages(batch):
        for offset in range(2 * (batch.number < 3)):
            send(run, make_message(2 * batch.number + offset + 1))
            # Files are read in modification time order.
            time.sleep(0.05)

    send(run, make_message(50, partition_id=1))
    run.topic = FileTopic(spark, run.topic.path, batch_limit=1)
    progress = ProgressLog(run.topic, run.folder / "progress")
    for _ in range(3):
        run.catch_up(start="latest", progress=progress, after_batch=send_more_messages)

    assert values(progress.report().orderBy("batch_no"), "backlog_rows") == [
        2,
        3,
        4,
        3,
        2,
        1,
        0,
    ]
    for interval, kept_up in (("1 millisecond", False), ("1 hour", True)):
        assert set(values(progress.report(interval), "kept_up")) == {kept_up}
