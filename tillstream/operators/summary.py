"""A single mergeable event summary that backs every dashboard panel.

The ``part`` column identifies four row types: aggregates per ``minute`` and event type, per
``user`` bitmap word and per purchase ``amount``, plus the ``latest`` events. The summary's size
scales with the number of distinct minutes, users and prices rather than the number of events.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstream.functions.ids import bitmap_word_agg, bitmap_word_index
from tillstream.functions.money import is_finite, is_purchase, purchase_revenue
from tillstream.functions.times import MINUTE, floor_time
from tillstream.operators.panels import (
    LATEST_ROWS,
    BinRange,
    bin_amounts,
    merge_kpis,
    newest_events,
)
from tillstream.schema import DISPLAY_COLUMNS

_AGGREGATE_KEYS = ["minute_start", "event_type", "user_word", "price"]


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate all three grouping sets in one pass, without reading event or product ids."""
    keyed_df = events.withColumns(
        {
            "minute_start": floor_time("event_ts", MINUTE),
            "user_word": bitmap_word_index("user_id"),
            "price": F.when(
                is_purchase() & is_finite(F.col("amount")), F.col("amount")
            ),
        }
    )
    part = (
        F.when(F.grouping("user_word") == 0, "user")
        .when(F.grouping("price") == 0, "amount")
        .otherwise("minute")
    )
    grouping_sets = [["minute_start", "event_type"], ["user_word"], ["price"]]
    return keyed_df.groupingSets(grouping_sets, *_AGGREGATE_KEYS).agg(
        part.alias("part"),
        F.count("*").alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
        bitmap_word_agg("user_id").alias("user_bits"),
        purchase_revenue(),
        F.max("ingested_at").alias("last_ingested"),
    )


def summary_minutes(summary: DataFrame) -> DataFrame:
    """Return the timeline's ``events`` count per minute and event type."""
    minutes = _filter_part(summary, "minute").filter(F.isnotnull("minute_start"))
    return minutes.select("minute_start", "event_type", "events")


def with_recent_events(aggregates: DataFrame, events: DataFrame) -> DataFrame:
    """Build a summary by appending latest-event candidates to the aggregates of ``events``.

    The per-minute counts give a cutoff time, so Parquet pushdown can skip the rest of the table.
    """
    minutes = summary_minutes(aggregates).select(
        F.unix_micros("minute_start").alias("time"), "events"
    )
    latest_minutes = minutes.orderBy(F.desc("time")).take(LATEST_ROWS)
    for minute, running_total in zip(
        latest_minutes, accumulate(row.events for row in latest_minutes)
    ):
        if running_total >= LATEST_ROWS:
            events = events.filter(
                F.col("event_ts") >= F.timestamp_micros(F.lit(minute.time))
            )
            break
    return _with_latest(aggregates, events)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge summaries, rolling up the per-minute aggregates into one row per event type."""
    null_minute = F.lit(None).cast("timestamp")
    combined_df = reduce(DataFrame.unionByName, summaries).withColumn(
        "minute_start", null_minute
    )
    aggregates = (
        combined_df.filter(F.col("part") != "latest")
        .groupBy(*_AGGREGATE_KEYS, "part")
        .agg(
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.bit_or("user_bits").alias("user_bits"),
            F.sum("purchase_revenue").alias("purchase_revenue"),
            F.max("last_ingested").alias("last_ingested"),
        )
    )
    return _with_latest(aggregates, newest_events(_filter_part(combined_df, "latest")))


def summary_stats(summary: DataFrame) -> Row:
    """Return ``events`` and ``purchases`` counts and the price range (``least``, ``greatest``)."""

    def sum_metric(name: str) -> Column:
        minute_value = F.when(F.col("part") == "minute", F.col(name))
        return F.coalesce(F.sum(minute_value), F.lit(0)).alias(name)

    price_bounds = F.min("price").alias("least"), F.max("price").alias("greatest")
    return summary.agg(
        sum_metric("events"), sum_metric("purchases"), *price_bounds
    ).first()


def build_panel_rows(summary: DataFrame, price_range: BinRange) -> DataFrame:
    """Build ``(panel, label, moment, figure)`` rows for every panel except the timeline."""
    minutes = _filter_part(summary, "minute")
    prices = (
        _filter_part(summary, "amount")
        .select(F.col("price").alias("amount"), "purchases")
        .dropna()
    )
    kpi_names = ("total_events", "unique_users", "purchase_revenue")
    kpi_structs = [
        F.struct(*_row("kpi", F.lit(name), figure=name)) for name in kpi_names
    ]
    kpi_structs.append(
        F.struct(*_row("kpi", F.lit("last_ingested"), moment="last_ingested"))
    )
    type_counts = minutes.groupBy("event_type").agg(F.sum("events").alias("events"))
    bin_row = _row("bin", F.col("bin_no"), figure="purchases")
    panels = [
        merge_kpis(_filter_part(summary, "user"))
        .filter("has_events")
        .select(F.inline(F.array(*kpi_structs))),
        type_counts.select(_row("type", F.col("event_type"), figure="events")),
        bin_amounts(prices, edges=price_range).select(bin_row),
        _filter_part(summary, "latest").select(
            _row("latest", F.col("event_id"), "event_ts", "amount")
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def build_timeline_rows(minutes: DataFrame) -> DataFrame:
    return minutes.select(_row("minute", F.col("event_type"), "minute_start", "events"))


def _filter_part(summary: DataFrame, part: str) -> DataFrame:
    return summary.filter(F.col("part") == part)


def _with_latest(aggregates: DataFrame, events: DataFrame) -> DataFrame:
    latest_df = events.select(*DISPLAY_COLUMNS, F.lit("latest").alias("part"))
    return aggregates.unionByName(latest_df, allowMissingColumns=True)


def _row(
    panel: str, label: Column, moment: str | None = None, figure: str | None = None
) -> list[Column]:
    return [
        F.lit(panel).alias("panel"),
        label.cast("string").alias("label"),
        (F.col(moment) if moment else F.lit(None)).cast("timestamp").alias("moment"),
        (F.col(figure) if figure else F.lit(None)).cast("double").alias("figure"),
    ]
