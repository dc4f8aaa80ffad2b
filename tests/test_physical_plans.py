"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest

from tests.support import at, make_event, make_df
from tillstream.operators.periods import Periods
from tillstream.plans import behaviour, dashboard, ingest, integrity, publishing, topics
from tillstream.sources.datasets import stored_events
from tillstream.sources.versioned import VersionedTable


@pytest.fixture
def plan_of(spark, data_dirs, capsys, session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        query(spark, data_dirs["odd"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.clean_events,
        ingest.rejected_events,
        publishing.validate_events,
        topics.inspect_topic,
    ],
)
def test_payload_processing_uses_no_shuffle_or_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Pandas", plan_of(query))


def test_topic_filter_is_pushed_down(plan_of):
    assert "EqualTo(topic,user-events)" in plan_of(ingest.clean_events)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (dashboard.events_by_type, ["event_type"]),
        (dashboard.purchase_histogram, ["event_type", "amount"]),
        (dashboard.kpi_summary, ["user_id", "event_type", "amount", "ingested_at"]),
        (
            topics.topic_delivery_report,
            ["topic", "partition_id", "msg_offset", "msg_ts"],
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan_of, query, columns):
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan_of(query))
    assert re.findall(r"(\w+):", read_schema) == columns


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(dashboard.latest_events)
    assert re.search("WindowGroupLimit.*Partial", plan_of(behaviour.top_products_daily))


@pytest.mark.parametrize(
    "query",
    [
        topics.consumer_lag,
        integrity.ingest_latency,
        behaviour.purchase_funnel,
        behaviour.abandoned_carts,
        behaviour.products_bought_together,
    ],
)
def test_query_uses_no_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query))


def test_batch_time_range_filters_are_pushed_down(spark, plan_of):
    batch_df = make_df(
        spark,
        [
            make_event(),
            make_event(event_ts=at(hours=1)),
            make_event(event_ts=at(days=9)),
        ],
    )
    periods = Periods.covering(batch_df, "event_ts")
    plan = plan_of(
        lambda *args: stored_events(*args).where(periods.overlap("event_ts"))
    )
    assert plan.count("GreaterThanOrEqual(event_ts") == len(periods.ranges) == 2


def test_version_filter_is_pushed_down_to_compacted_files(spark, plan_of, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append_each([make_df(spark, [make_event()])] * 3)
    table.compact()
    plan = plan_of(lambda *args: table.read(after=1))
    assert "GreaterThanOrEqual(added_in,2)" in plan and "Join" not in plan
