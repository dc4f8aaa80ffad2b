"""Tests for dashboard panels, the dashboard job, sorted exports and Parquet folder reads."""

from unittest.mock import patch

import pytest

from tests.odd_tables import stored_events
from tests.support import (
    NAN,
    NOON,
    assert_same_rows,
    at,
    make_event,
    make_df,
    collect_dicts,
    run_sql,
    values,
    write_parquet_file,
)
from tillstream.jobs.dashboard import Dashboard
from tillstream.jobs.export import export_in_display_order, read_export
from tillstream.operators import panels
from tillstream.operators.summary import aggregate_events, with_recent_events
from tillstream.plans import dashboard, dashboard_sql
from tillstream.plans.ingest_sql import CLEAN_EVENTS
from tillstream.sources.datasets import SCHEMAS
from tillstream.sources.folders import read_parquet_folder, union_by_name
from tillstream.sources.tables import read_events
from tillstream.sources.versioned import VersionedTable


def test_event_types_are_sorted_by_count_descending(spark, data_dirs):
    counts = values(dashboard.events_by_type(spark, data_dirs["odd"]), "events")
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    ("amounts", "bins"),
    [
        ([], {}),
        ([NAN, float("inf")], {}),
        ([5.0, 5.0], {0: 2}),
        ([0.0, 0.999, 1.0, 29.0, 30.0, NAN], {0: 2, 1: 1, 29: 2}),
    ],
)
def test_histogram_edge_cases(spark, amounts, bins):
    events_df = make_df(
        spark,
        [
            make_event(amount=999.0),
            *(make_event("purchase", amount=a) for a in amounts),
        ],
    )
    assert {
        r["bin_no"]: r["purchases"]
        for r in collect_dicts(panels.amount_histogram(events_df))
    } == bins


def test_dashboard_notice_reports_missing_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "events"))
    job = Dashboard(spark, table.path, str(tmp_path / "board"))
    assert job.refresh().notice == "no data"
    assert job.panels().isEmpty()
    table.append(make_df(spark, [make_event()]))
    assert job.refresh().notice == "no purchases"
    table.append(make_df(spark, [make_event("purchase", amount=NAN)]))
    assert job.refresh().notice is None


def test_incremental_refresh_is_correct_across_restarts_and_compactions(
    spark, data_dirs, tmp_path
):
    table = VersionedTable(spark, str(tmp_path / "events"))
    rows = stored_events()
    for batch_index in range(3):
        table.append(make_df(spark, rows[batch_index::3]))
        table.compact()
        job = Dashboard(spark, table.path, str(tmp_path / "board"))
        job.refresh()
    assert_same_rows(
        job.panels(), run_sql(data_dirs["odd"], dashboard_sql.DASHBOARD_REFRESH)
    )

    table.replace(make_df(spark, [make_event()]))
    assert job.refresh().total_events == 1


@pytest.mark.parametrize(("minutes", "fetched"), [(500, 51), (17, 51), (16, 49)])
def test_full_rows_are_fetched_only_for_latest_minutes(spark, minutes, fetched):
    timestamped_rows = [
        make_event(event_ts=at(minutes=minute)) for minute in range(minutes)
    ] * 3
    events_df = make_df(spark, [*timestamped_rows, make_event(event_ts=None)])
    summary_df = with_recent_events(aggregate_events(events_df), events_df)
    assert summary_df.filter("part = 'latest'").count() == fetched


@pytest.mark.parametrize("step", ["merge_summaries", "add_minute_counts"])
def test_refresh_writes_only_changed_minutes_and_recovers_from_failure(
    spark, tmp_path, step
):
    def get_timeline_total():
        return sum(values(job.panels().filter("panel = 'minute'"), "figure"))

    table = VersionedTable(spark, str(tmp_path / "events"))
    job = Dashboard(spark, table.path, str(tmp_path / "board"))
    table.append(
        make_df(
            spark, [make_event(event_ts=at(minutes=minute)) for minute in range(500)]
        )
    )
    job.refresh()
    table.append(make_df(spark, [make_event(), make_event(event_ts=at(days=9))]))
    with patch(f"tillstream.jobs.dashboard.{step}", side_effect=OSError("lost")):
        pytest.raises(OSError, job.refresh)
    assert get_timeline_total() == 500

    table.append(make_df(spark, [make_event()]))
    assert job.refresh().total_events == get_timeline_total() == 503
    timeline = VersionedTable(spark, str(tmp_path / "board" / "timeline"))
    assert values(timeline.history(), "records_added") == [1, 2, 500]


def test_refreshes_during_writes_are_consistent(spark, data_dirs):
    refreshes_df = dashboard.dashboard_reads_during_writes(
        spark, data_dirs["odd"], seconds=0
    )
    refresh_log = collect_dicts(refreshes_df.orderBy("refresh_no"))
    assert len(refresh_log) > 1 and all(row["consistent"] for row in refresh_log)
    assert (
        refresh_log[-1]["events_shown"]
        == run_sql(data_dirs["odd"], CLEAN_EVENTS).num_rows
    )
    assert sum(row["files_compacted"] for row in refresh_log) > 0


def test_export_is_sorted_and_supports_pagination(spark, data_dirs, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "events"))
    table.append(make_df(spark, stored_events()))
    export_in_display_order(table.read(), str(tmp_path), file_rows=100)
    expected = run_sql(data_dirs["odd"], dashboard_sql.EXPORT_NEWEST_FIRST).sort_by(
        "place"
    )

    files = sorted(tmp_path.glob("rows/*.parquet"))
    timestamps = [
        ts for file in files for ts in values(spark.read.parquet(str(file)), "event_ts")
    ]
    assert len(files) > 1 and timestamps == expected["event_ts"].to_pylist()
    assert_same_rows(
        read_export(spark, str(tmp_path), range(101, 301)), expected.slice(100, 200)
    )


def test_export_splits_duplicate_rows_across_files(spark, tmp_path):
    input_path = write_parquet_file(tmp_path / "flood.parquet", [make_event()] * 4000)
    export_in_display_order(
        read_events(spark, input_path), str(tmp_path), file_rows=500
    )
    assert len(list(tmp_path.glob("rows/*.parquet"))) == 8
    assert sorted(values(read_export(spark, str(tmp_path)), "place")) == list(
        range(1, 4001)
    )


def test_export_handles_table_without_files(spark, tmp_path):
    export_in_display_order(read_events(spark, str(tmp_path / "absent")), str(tmp_path))
    assert read_export(spark, str(tmp_path)).isEmpty()


def test_folder_scan_reads_only_top_level_parquet_files(spark, tmp_path):
    ntz_event = make_event(
        event_ts=NOON.replace(tzinfo=None), ingested_at=NOON.replace(tzinfo=None)
    )
    write_parquet_file(tmp_path / "a.parquet", [ntz_event], SCHEMAS["imported_events"])
    for name in ("b.parquet", "old/c.parquet", "backup.parquet/d.parquet", "e.tmp"):
        write_parquet_file(tmp_path / name, [make_event()])
    (tmp_path / "empty").mkdir()

    expected_df = make_df(spark, [make_event(), make_event(kafka_ts=None)])
    assert_same_rows(read_parquet_folder(spark, str(tmp_path)), expected_df)
    assert all(
        read_parquet_folder(spark, str(tmp_path / name)).isEmpty()
        for name in ("empty", "absent")
    )


def test_union_by_name_aligns_different_schemas(spark):
    old_df = make_df(spark, [(1, NOON)] * 2, "id int, seen timestamp")
    new_df = make_df(
        spark,
        [(NOON.replace(tzinfo=None), "web")],
        "seen timestamp_ntz, channel string",
    )
    assert [
        tuple(row.values()) for row in collect_dicts(union_by_name(old_df, new_df))
    ] == [
        (1, NOON, None),
        (1, NOON, None),
        (None, NOON, "web"),
    ]
