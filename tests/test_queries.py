"""Compare every built-in query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillstream.plans import (
    behaviour,
    behaviour_sql,
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    ingest,
    ingest_sql,
    integrity,
    integrity_sql,
    live,
    live_sql,
    publishing,
    publishing_sql,
    tables,
    tables_sql,
    topics,
    topics_sql,
)
from tillstream.plans.common_sql import INGESTED_EVENTS

REFERENCE_SQL = {
    ingest.clean_events: ingest_sql.CLEAN_EVENTS,
    ingest.rejected_events: ingest_sql.REJECTED_EVENTS,
    ingest.stream_ingest: INGESTED_EVENTS,
    ingest.stream_ingest_restart: INGESTED_EVENTS,
    ingest.stream_start_latest: ingest_sql.EVENTS_AFTER_BACKLOG,
    ingest.stream_ingest_quarantine: ingest_sql.OUTCOMES_BY_DAY,
    ingest.quarantine_recover: ingest_sql.KEPT_AND_REPAIRED_EVENTS,
    ingest.stream_ingest_with_maintenance: INGESTED_EVENTS,
    ingest.stream_drop_redeliveries: ingest_sql.DISTINCT_EVENTS,
    publishing.validate_events: publishing_sql.VALIDATE_EVENTS,
    publishing.check_datetime: publishing_sql.CHECK_DATETIME,
    publishing.publish_events: publishing_sql.PUBLISH_EVENTS,
    publishing.publish_all_or_nothing: publishing_sql.PUBLISH_ALL_OR_NOTHING,
    publishing.republish_events: publishing_sql.REPUBLISH_EVENTS,
    publishing.publish_ingest_round_trip: publishing_sql.PUBLISH_INGEST_ROUND_TRIP,
    topics.inspect_topic: topics_sql.INSPECT_TOPIC,
    topics.consume_from_saved_offsets: topics_sql.CONSUME_FROM_SAVED_OFFSETS,
    topics.consume_growing_topic: topics_sql.MESSAGES_BY_RUN,
    topics.consumer_lag: topics_sql.CONSUMER_LAG,
    topics.topic_delivery_report: topics_sql.TOPIC_DELIVERY_REPORT,
    topics.offset_gaps: topics_sql.OFFSET_GAPS,
    topics.partition_skew: topics_sql.PARTITION_SKEW,
    topics.violation_summary: topics_sql.VIOLATION_SUMMARY,
    topics.strict_vs_lenient: topics_sql.STRICT_VS_LENIENT,
    topics.ingest_quality_hourly: topics_sql.INGEST_QUALITY_HOURLY,
    topics.payload_field_profile: topics_sql.PAYLOAD_FIELD_PROFILE,
    topics.message_key_audit: topics_sql.MESSAGE_KEY_AUDIT,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.events_by_type: dashboard_sql.EVENTS_BY_TYPE,
    dashboard.events_per_minute: dashboard_sql.EVENTS_PER_MINUTE,
    dashboard.topic_events_per_minute: dashboard_sql.TOPIC_EVENTS_PER_MINUTE,
    dashboard.purchase_histogram: dashboard_sql.PURCHASE_HISTOGRAM,
    dashboard.latest_events: dashboard_sql.LATEST_EVENTS,
    dashboard.export_newest_first: dashboard_sql.EXPORT_NEWEST_FIRST,
    dashboard.topic_to_dashboard: dashboard_sql.TOPIC_TO_DASHBOARD,
    live.stream_live_kpis: dashboard_sql.KPIS,
    live.stream_live_type_counts: live_sql.TYPE_SHARES,
    live.stream_live_minute_counts: dashboard_sql.EVENTS_PER_MINUTE,
    live.stream_live_histogram: dashboard_sql.PURCHASE_HISTOGRAM,
    live.stream_live_latest: dashboard_sql.NEWEST_EVENTS,
    live.stream_on_time_counts: live_sql.ON_TIME_COUNTS,
    live.stream_sliding_revenue: live_sql.SLIDING_REVENUE,
    live.stream_user_totals_upsert: live_sql.USER_TOTALS,
    live.stream_user_sessions: behaviour_sql.USER_SESSIONS,
    live.stream_cart_to_purchase: live_sql.CART_TO_PURCHASE,
    tables.table_time_travel: tables_sql.TABLE_TIME_TRAVEL,
    tables.table_compact: tables_sql.EVENTS_WITH_VERSION,
    tables.table_append_new_columns: tables_sql.STORED_AND_IMPORTED,
    tables.replay_merge: tables_sql.REPLAY_MERGE,
    tables.minute_rollup_upsert: tables_sql.MINUTE_ROLLUP_UPSERT,
    tables.table_history: tables_sql.TABLE_HISTORY,
    tables.vacuum_dry_run: tables_sql.VACUUM_DRY_RUN,
    tables.compaction_groups: tables_sql.SMALL_LIVE_FILES,
    tables.folder_audit: tables_sql.FOLDER_AUDIT,
    integrity.topic_table_reconcile: integrity_sql.TOPIC_TABLE_RECONCILE,
    integrity.drop_redelivered_events: integrity_sql.DROP_REDELIVERED_EVENTS,
    integrity.event_id_collisions: integrity_sql.EVENT_ID_COLLISIONS,
    integrity.out_of_order_events: integrity_sql.OUT_OF_ORDER_EVENTS,
    integrity.ingest_latency: integrity_sql.INGEST_LATENCY,
    integrity.micro_batch_report: integrity_sql.MICRO_BATCH_REPORT,
    behaviour.daily_kpis: behaviour_sql.DAILY_KPIS,
    behaviour.kpis_as_of_each_day: behaviour_sql.KPIS_AS_OF_EACH_DAY,
    behaviour.retention_cohorts: behaviour_sql.RETENTION_COHORTS,
    behaviour.traffic_spikes: behaviour_sql.TRAFFIC_SPIKES,
    behaviour.top_products_daily: behaviour_sql.TOP_PRODUCTS_DAILY,
    behaviour.user_sessions: behaviour_sql.USER_SESSIONS,
    behaviour.purchase_funnel: behaviour_sql.PURCHASE_FUNNEL,
    behaviour.abandoned_carts: behaviour_sql.ABANDONED_CARTS,
    behaviour.products_bought_together: behaviour_sql.PRODUCTS_BOUGHT_TOGETHER,
    behaviour.product_groups: behaviour_sql.PRODUCT_GROUPS,
    estimates.approx_heavy_hitters: estimates_sql.HEAVY_HITTERS,
    estimates.user_segments: estimates_sql.USER_ACTIVITY,
    estimates.cart_conversion_model: estimates_sql.CARTS_TO_SCORE,
    estimates.traffic_forecast: estimates_sql.FORECAST_WEEK,
}

# Processing times, file counts and model outputs are excluded from the SQL comparison. They must
# never be null; other tests validate their values.
IGNORED_COLUMNS = {
    ingest.clean_events: ["ingested_at"],
    ingest.stream_ingest: ["ingested_at"],
    ingest.stream_ingest_restart: ["ingested_at"],
    ingest.stream_start_latest: ["ingested_at"],
    ingest.stream_ingest_with_maintenance: ["ingested_at"],
    ingest.quarantine_recover: ["ingested_at"],
    ingest.stream_drop_redeliveries: ["kafka_ts"],
    tables.table_compact: ["files_before", "files_after"],
    tables.replay_merge: ["ingested_at"],
    tables.compaction_groups: ["group_no"],
    estimates.user_segments: ["segment"],
    estimates.cart_conversion_model: ["probability"],
    estimates.traffic_forecast: ["forecast"],
}

# Queries that choose between a broadcast and a shuffle based on input size.
SIZE_DEPENDENT = (
    ingest.stream_drop_redeliveries,
    publishing.publish_events,
    topics.consumer_lag,
    live.stream_user_sessions,
    tables.vacuum_dry_run,
    integrity.ingest_latency,
    behaviour.purchase_funnel,
    behaviour.abandoned_carts,
    behaviour.products_bought_together,
    estimates.cart_conversion_model,
)


@pytest.fixture(scope="class")
def results(request, spark, data_dirs):
    """Yield a future per selected test. Small queries mostly wait, so they run concurrently."""

    def run_query(query, data):
        return query(spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(result, query, data_dir):
    ignored_columns = IGNORED_COLUMNS.get(query, [])
    assert not any(result[name].null_count for name in ignored_columns)
    assert_same_rows(
        result.drop_columns(ignored_columns), run_sql(data_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
class TestEveryQuery:
    def test_matches_reference_sql(self, results, data_dirs, query, data):
        result = results[query, data].result()
        assert_matches_sql(result, query, data_dirs[data])
        assert result.num_rows or data == "empty"


@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=lambda query: query.__name__)
def test_matches_reference_sql_with_salted_joins_and_no_broadcast(
    spark, data_dirs, hot_keys, query
):
    assert_matches_sql(
        query(spark, data_dirs["odd"]).toArrow(), query, data_dirs["odd"]
    )


def test_deduplicated_event_keeps_kafka_timestamp_of_one_delivery(spark, data_dirs):
    deduplicated_df = ingest.stream_drop_redeliveries(spark, data_dirs["odd"])
    deliveries_df = spark.createDataFrame(run_sql(data_dirs["odd"], INGESTED_EVENTS))
    assert deduplicated_df.subtract(
        deliveries_df.select(deduplicated_df.columns)
    ).isEmpty()


def test_replay_preserves_existing_rows_and_ingest_timestamps(spark, data_dirs):
    existing_df = (
        tables.replay_merge(spark, data_dirs["odd"])
        .filter("NOT inserted")
        .drop("inserted")
    )
    assert_same_rows(
        existing_df, run_sql(data_dirs["odd"], "SELECT * FROM stored_events")
    )
