"""Tests that live views match their batch equivalents regardless of arrival order or crashes."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import stored_events
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    collect_dicts,
    run_sql,
    values,
    write_parquet_file,
)
from tillstream.plans import behaviour_sql, dashboard_sql, live_sql
from tillstream.plans import live as backfills
from tillstream.schema import STORED_SCHEMA
from tillstream.sources.folders import stream_files
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming import journeys, live, views
from tillstream.streaming.batches import AVAILABLE_NOW

REFERENCE_SQL = {
    journeys.live_sessions: behaviour_sql.USER_SESSIONS,
    journeys.live_cart_matches: live_sql.CART_TO_PURCHASE,
    live.live_kpis: dashboard_sql.KPIS,
    live.live_type_counts: live_sql.TYPE_SHARES,
    live.live_minute_counts: dashboard_sql.EVENTS_PER_MINUTE,
    live.live_histogram: dashboard_sql.PURCHASE_HISTOGRAM,
    live.live_latest: dashboard_sql.NEWEST_EVENTS,
    live.live_on_time_counts: live_sql.ON_TIME_COUNTS,
    live.live_sliding_revenue: live_sql.SLIDING_REVENUE,
    live.live_user_totals: live_sql.USER_TOTALS,
}


class MicroBatchRunner:
    """Runs a view one micro-batch at a time, restarting from its checkpoint for each batch."""

    def __init__(self, spark, folder, start):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.files = 0

    def send(self, *rows):
        self.files += 1
        write_parquet_file(self.folder / "inbox" / f"{self.files}.parquet", rows)
        return self.resume()

    def resume(self):
        events_df = stream_files(self.spark, str(self.folder / "inbox"), STORED_SCHEMA)
        return self.start(events_df, str(self.folder / "view"), AVAILABLE_NOW).wait()


@pytest.fixture(scope="module")
def after_rough_runs(spark, tmp_path_factory):
    """Run each view with out-of-order events, compaction after every micro-batch and one crash."""
    rows = stored_events()
    Random(0).shuffle(rows)
    failed_batches = set()

    def compact_and_fail_once(table, batch, *args):
        table.compact()
        if batch.number == 1 and batch not in failed_batches:
            failed_batches.add(batch)
            raise RuntimeError("the micro-batch is written, but not recorded as done")

    def run_batches(runner):
        runner.send(*rows[0::3])
        with pytest.raises(StreamingQueryException, match="not recorded as done"):
            runner.send(*rows[1::3])
        runner.resume()
        return runner.send(*rows[2::3]).read().toArrow()

    runners = [
        MicroBatchRunner(spark, tmp_path_factory.mktemp("view"), start)
        for start in REFERENCE_SQL
    ]
    with patch.object(
        views, "routine_upkeep", compact_and_fail_once
    ), ThreadPoolExecutor(4) as pool:
        return {runner.start: pool.submit(run_batches, runner) for runner in runners}


@pytest.mark.parametrize("start", REFERENCE_SQL, ids=lambda start: start.__name__)
def test_view_matches_reference_sql_after_reordering_crash_and_compaction(
    after_rough_runs, data_dirs, start
):
    assert_same_rows(
        after_rough_runs[start].result(),
        run_sql(data_dirs["odd"], REFERENCE_SQL[start]),
    )


def test_backfills_run_same_batches_for_single_and_multi_file_input(
    spark, data_dirs, tmp_path
):
    for part in range(4):
        write_parquet_file(
            tmp_path / "stored_events.parquet" / f"{part}.parquet",
            stored_events()[part::4],
        )
    queries = [
        query for name, query in vars(backfills).items() if name.startswith("stream_")
    ]
    runs, original_wait = [], views.LiveView.wait

    def wait_and_record_batches(view):
        original_wait(view)
        runs.append(
            (
                view.query.id,
                *(progress.batchId for progress in view.query.recentProgress),
            )
        )
        return view

    def compare_layouts(query):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, data_dirs["odd"]))

    with patch.object(
        views.LiveView, "wait", wait_and_record_batches
    ), ThreadPoolExecutor(4) as pool:
        list(pool.map(compare_layouts, queries))
    # A query keeps its ID and continues its batch IDs only if it resumes from its checkpoint.
    query_ids = {run[0] for run in runs}
    assert len(query_ids) == 2 * len(queries) == 22
    assert Counter(runs) == Counter(
        (query_id, batch_id) for query_id in query_ids for batch_id in range(3)
    )


def test_kpis_access_state_only_for_users_in_batch(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, live.live_kpis)
    runner.send(*(make_event(user_id=100 * i) for i in range(500)))
    view = runner.send(
        make_event(user_id=0), make_event(user_id=1), make_event(user_id=1)
    )
    [state] = view.query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (501, 2)
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert view.read().select("total_events", "unique_users").collect() == [(503, 501)]


def test_histogram_reads_prices_only_when_bin_edges_change(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, live.live_histogram)
    runner.send(make_event("purchase", amount=0.0), make_event("purchase", amount=30.0))
    for amount, expected_bins, edges_changed in (
        (15.0, [0, 15, 29], False),
        (60.0, [0, 7, 15, 29], True),
    ):
        read_patch = patch.object(
            VersionedTable, "read", autospec=True, side_effect=VersionedTable.read
        )
        with read_patch as read_spy:
            view = runner.send(make_event("purchase", amount=amount))
        assert (
            any(
                call.args[0].path.endswith("prices") for call in read_spy.call_args_list
            )
            == edges_changed
        )
        assert sorted(values(view.read(), "bin_no")) == expected_bins


def test_late_event_merges_two_sessions(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, journeys.live_sessions)
    assert (
        runner.send(make_event(event_ts=at()), make_event(event_ts=at(hours=1)))
        .read()
        .count()
        == 2
    )
    [session] = collect_dicts(runner.send(make_event(event_ts=at(minutes=30))).read())
    assert (session["session_start"], session["session_end"]) == (at(), at(hours=1))
    assert session["events"] == 3


def test_late_cart_event_updates_purchase_match(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, journeys.live_cart_matches)
    initial_view = runner.send(
        make_event("purchase"), make_event("add_to_cart", event_ts=at(hours=-1))
    )
    assert values(initial_view.read(), "cart_ts") == [at(hours=-1)]
    assert values(runner.send(make_event("add_to_cart")).read(), "wait_us") == [0]


def test_on_time_counts_are_stateless_and_lose_no_rows_to_clock_skew(spark, tmp_path):
    def make_delayed_event(minutes, delay):
        return make_event(
            kafka_ts=at(minutes=minutes), event_ts=at(minutes=minutes - delay)
        )

    runner = MicroBatchRunner(spark, tmp_path, live.live_on_time_counts)
    runner.send(
        *(make_delayed_event(minute, 0) for minute in range(200)),
        make_delayed_event(200, -10),
        make_delayed_event(200, -9_000),
    )
    runner.send(make_delayed_event(30 * 24 * 60, 0))
    view = runner.send(
        make_delayed_event(200, 10),
        make_delayed_event(200, 11),
        make_event(kafka_ts=at(hours=4), event_ts=None),
    )

    assert sum(values(view.read(), "events")) == 203
    assert not view.query.lastProgress.stateOperators
    assert [segment.rows for segment in view.table.snapshot().added] == [1]
    excluded_df = views.read_view(spark, str(tmp_path / "view" / "set_aside"))
    assert sorted(values(excluded_df, "timing")) == ["early", "late", "timeless"]
