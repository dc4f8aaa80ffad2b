"""Dashboard panels and other aggregates, maintained as live views over a cleaned event stream.

Late events are never dropped, so each view matches its batch equivalent regardless of event
order or micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import is_purchase, purchase_revenue
from tillstream.functions.times import HOUR, floor_time, to_micros, micros_between
from tillstream.jobs.rollup import MINUTE_KEYS, add_minute_counts
from tillstream.operators import panels
from tillstream.operators.sketches import user_sketches, with_user_estimate
from tillstream.schema import DISPLAY_COLUMNS
from tillstream.scratch import cached
from tillstream.settings import DEFAULT_TRIGGER
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.snapshots import Batch
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.views import (
    LiveView,
    start_overwrite_view,
    start_view,
    start_upsert_view,
)

ON_TIME_TOLERANCE = timedelta(minutes=10)


def live_kpis(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain a single row of running KPIs. Each micro-batch looks up only its own users."""
    table = VersionedTable(events.sparkSession, f"{folder}/result")
    # The aggregation emits every user in the micro-batch; new users have a single processing time.
    new_users_df = (
        events.select("user_id", F.current_timestamp().alias("seen"))
        .groupBy("user_id")
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
    )
    activity_df = events.select("event_type", "amount", "ingested_at")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        kpis_df = batch_df.agg(
            F.count_if(F.isnull("is_new")).alias("total_events"),
            F.count("user_id").alias("unique_users"),
            purchase_revenue(),
            F.max("ingested_at").alias("last_ingested"),
        )
        if table.exists():
            *sum_cols, timestamp_col = kpis_df.columns
            agg_exprs = [
                *(F.sum(name).alias(name) for name in sum_cols),
                F.max(timestamp_col).alias(timestamp_col),
            ]
            kpis_df = kpis_df.unionByName(table.read()).coalesce(1).agg(*agg_exprs)
        table.replace(kpis_df, batch)

    changes_df = activity_df.unionByName(new_users_df, allowMissingColumns=True)
    return start_view(changes_df, [table], write_batch, folder, trigger, "update")


def live_type_counts(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain the count and share of each event type."""

    def add_shares(counts_df: DataFrame) -> DataFrame:
        return panels.with_shares(counts_df).drop("place")

    return start_overwrite_view(panels.type_counts(events), add_shares, folder, trigger)


def live_minute_counts(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain per-minute event counts. Late events update their own minute, however old."""
    return start_upsert_view(panels.minute_counts(events), MINUTE_KEYS, folder, trigger)


def live_histogram(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain the purchase histogram by adding each micro-batch to the stored bins.

    Per-price counts are also stored, but are read only when a new minimum or maximum changes the
    bin edges.
    """
    bins_table, bounds_table, prices_table = (
        VersionedTable(events.sparkSession, f"{folder}/{name}")
        for name in ("result", "extremes", "prices")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(panels.amount_counts(batch_df)) as amounts_df:
            previous_edges = (
                tuple(bounds_table.read().first()) if bounds_table.exists() else ()
            )
            bounds = [
                bound
                for bound in (*previous_edges, *panels.amount_range(amounts_df))
                if bound is not None
            ]
            edges = (min(bounds, default=None), max(bounds, default=None))
            # Write the bins first so that a replayed micro-batch never double-counts its prices.
            if edges == previous_edges:
                combined_df = panels.bin_amounts(amounts_df, edges=edges).unionByName(
                    bins_table.read()
                )
                grouped = combined_df.groupBy("bin_no", "bin_low", "bin_high")
                bins_table.replace(
                    grouped.agg(F.sum("purchases").alias("purchases")), batch
                )
            else:
                all_amounts_df = (
                    amounts_df.unionByName(prices_table.read())
                    if prices_table.exists()
                    else amounts_df
                )
                bins_table.replace(
                    panels.bin_amounts(all_amounts_df, edges=edges), batch
                )
                bounds_sql = "SELECT double(?) AS least, double(?) AS greatest"
                bounds_table.replace(
                    batch_df.sparkSession.sql(bounds_sql, list(edges)), batch
                )
            prices_table.append(amounts_df, batch)

    input_df = events.select("event_type", "amount")
    return start_view(
        input_df, [bins_table, bounds_table, prices_table], write_batch, folder, trigger
    )


def live_latest(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain the latest events, ranking each micro-batch against only the stored result."""
    table = VersionedTable(events.sparkSession, f"{folder}/result")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.exists():
            batch_df = batch_df.unionByName(table.read().drop("place"))
        table.replace(panels.newest_events(batch_df), batch)

    return start_view(
        events.select(*DISPLAY_COLUMNS), [table], write_batch, folder, trigger
    )


def live_on_time_counts(
    events: DataFrame,
    folder: str,
    trigger: str = DEFAULT_TRIGGER,
    tolerance: timedelta = ON_TIME_TOLERANCE,
) -> LiveView:
    """Count events per minute where event time and Kafka time differ by at most ``tolerance``.

    All other events are written, with the reason, to the ``set_aside`` view under ``folder``, so
    each row goes to exactly one output. The query is stateless: each micro-batch increments the
    stored counts for its own minutes, so there is no watermark for clock skew to advance.
    """
    delay = micros_between("event_ts", "kafka_ts")
    timing = (
        F.when(F.isnull("event_ts"), "timeless")
        .when(delay > to_micros(tolerance), "late")
        .when(delay < -to_micros(tolerance), "early")
    )
    counts_table = KeyedTable(events.sparkSession, f"{folder}/result")
    excluded_table = VersionedTable(events.sparkSession, f"{folder}/set_aside/result")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            add_minute_counts(
                counts_table,
                panels.minute_counts(batch_df.filter("timing IS NULL")),
                batch,
            )
            excluded_table.append(batch_df.filter("timing IS NOT NULL"), batch)

    classified_df = events.withColumn("timing", timing)
    return start_view(
        classified_df, [counts_table, excluded_table], write_batch, folder, trigger
    )


def live_sliding_revenue(
    events: DataFrame,
    folder: str,
    trigger: str = DEFAULT_TRIGGER,
    length: str = "60 minutes",
    step: str = "5 minutes",
) -> LiveView:
    """Maintain purchase counts and revenue over sliding event-time windows."""
    windowed_df = (
        events.filter(is_purchase())
        .groupBy(F.window("event_ts", length, step))
        .agg(F.count("*").alias("purchases"), purchase_revenue())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "purchases",
            "purchase_revenue",
        )
    )
    return start_upsert_view(windowed_df, ["window_start"], folder, trigger)


def live_user_totals(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain each user's totals, first and last event times, and last event type."""
    newest_first = F.struct((-F.unix_micros("event_ts")).alias("age"), "event_type")
    totals_df = events.groupBy("user_id").agg(
        F.count("*").alias("events"),
        purchase_revenue(),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.min(F.when(F.isnotnull("event_ts"), newest_first))["event_type"].alias(
            "last_event_type"
        ),
    )
    return start_upsert_view(totals_df, ["user_id"], folder, trigger)


def live_hourly_users(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain hourly event counts and approximate distinct user counts.

    The state is one fixed-size sketch per hour.
    """
    sketches_df = user_sketches(
        events, floor_time("event_ts", HOUR).alias("hour_start")
    )
    return start_upsert_view(
        with_user_estimate(sketches_df), ["hour_start"], folder, trigger
    )
