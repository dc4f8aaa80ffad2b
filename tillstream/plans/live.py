"""Live views, backfilled from the event table.

The table is replayed in batches ordered by message timestamp. Each view stops after a batch and
resumes from its checkpoint for the next one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import DISPLAY_COLUMNS, STORED_COLUMNS
from tillstream.scratch import create_workspace
from tillstream.sources.datasets import stored_events
from tillstream.sources.replay import Replay
from tillstream.streaming import journeys, live
from tillstream.streaming.batches import AVAILABLE_NOW
from tillstream.streaming.views import LiveView

StartView = Callable[[DataFrame, str, str], LiveView]

_ACTIVITY_COLUMNS = ("user_id", "event_type", "amount", "event_ts")


def _backfill(
    start: StartView, spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Replay the events into a view, staging only the columns that it reads."""
    workspace = create_workspace(spark, "view")
    with Replay.in_order_of(
        stored_events(spark, data_dir), "kafka_ts", columns=columns
    ) as replay:
        for _ in replay:
            view = start(replay.stream(), workspace.path, AVAILABLE_NOW).wait()
    return view.read()


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the KPIs incrementally as events arrive."""
    columns = ("user_id", "event_type", "amount", "ingested_at")
    return _backfill(live.live_kpis, spark, data_dir, *columns)


def stream_live_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the count and share of each event type as events arrive."""
    return _backfill(live.live_type_counts, spark, data_dir, "event_type")


def stream_live_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute, updating earlier minutes when late events arrive."""
    return _backfill(live.live_minute_counts, spark, data_dir, "event_type", "event_ts")


def stream_live_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the purchase histogram, recomputing bin edges on a new minimum or maximum."""
    return _backfill(live.live_histogram, spark, data_dir, "event_type", "amount")


def stream_live_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 50 latest events as new events arrive."""
    return _backfill(live.live_latest, spark, data_dir, *DISPLAY_COLUMNS)


def stream_on_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events per minute with a stateless job that can run indefinitely."""
    return _backfill(live.live_on_time_counts, spark, data_dir, *STORED_COLUMNS)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue over one-hour windows that slide every five minutes."""
    return _backfill(
        live.live_sliding_revenue, spark, data_dir, "event_type", "amount", "event_ts"
    )


def stream_user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals from the stream into a table with one row per user."""
    return _backfill(live.live_user_totals, spark, data_dir, *_ACTIVITY_COLUMNS)


def stream_approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour, with state size independent of user cardinality."""
    return _backfill(live.live_hourly_users, spark, data_dir, "user_id", "event_ts")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by user, extending and merging sessions as events arrive."""
    return _backfill(journeys.live_sessions, spark, data_dir, *_ACTIVITY_COLUMNS)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming purchases to the add-to-cart events that led to them."""
    columns = ("user_id", "product_id", "event_type", "event_ts")
    return _backfill(journeys.live_cart_matches, spark, data_dir, *columns)
