"""Dashboard metrics: KPIs, event type counts, timeline, histogram and latest events.

Each is split into a mergeable partial aggregate and a small final step, so batch and streaming
queries share one definition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.display import format_count, format_price, format_total
from tillstream.functions.ids import (
    bitmap_cardinality,
    bitmap_word_agg,
    bitmap_word_index,
)
from tillstream.functions.money import is_finite, is_purchase, purchase_revenue
from tillstream.functions.times import MINUTE, floor_time, format_clock_time
from tillstream.schema import DISPLAY_COLUMNS

HISTOGRAM_BINS = 30
LATEST_ROWS = 50

BinRange = tuple[float | None, float | None]


def partial_kpis(events: DataFrame) -> DataFrame:
    """Compute partial KPIs per word of the user bitmap. Combine them with ``merge_kpis``."""
    return events.groupBy(bitmap_word_index("user_id").alias("user_word")).agg(
        F.count("*").alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
        bitmap_word_agg("user_id").alias("user_bits"),
        purchase_revenue(),
        F.max("ingested_at").alias("last_ingested"),
    )


def merge_kpis(partials: DataFrame) -> DataFrame:
    """Merge partial KPIs into exactly one row, even for empty input. The user count is exact."""
    return partials.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        bitmap_cardinality("user_bits").alias("unique_users"),
        F.coalesce(F.sum("purchase_revenue"), F.lit(0.0)).alias("purchase_revenue"),
        F.max("last_ingested").alias("last_ingested"),
        (F.count("*") > 0).alias("has_events"),
        (F.count_if(F.col("purchases") > 0) > 0).alias("has_purchases"),
    )


def kpis(events: DataFrame) -> DataFrame:
    return merge_kpis(partial_kpis(events))


def with_kpi_text(kpi_df: DataFrame) -> DataFrame:
    return kpi_df.withColumns(
        {
            "events_text": format_count(F.col("total_events")),
            "users_text": format_count(F.col("unique_users")),
            "revenue_text": format_total(F.col("purchase_revenue")),
            "last_text": format_clock_time("last_ingested"),
        }
    )


def type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("events"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add ``share`` and descending rank (``place``). The windows process only one row per type."""
    rank_window = Window.orderBy(F.desc("events"), "event_type")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "share": F.col("events") / F.sum("events").over(total_window),
            "place": F.row_number().over(rank_window),
        }
    )


def minute_counts(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute event counts and ``extra_aggs`` per UTC minute and type, skipping null timestamps."""
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(floor_time("event_ts", MINUTE).alias("minute_start"), "event_type")
        .agg(F.count("*").alias("events"), *extra_aggs)
    )


def amount_counts(events: DataFrame) -> DataFrame:
    """Count ``purchases`` for each finite amount."""
    return (
        finite_purchases(events).groupBy("amount").agg(F.count("*").alias("purchases"))
    )


def finite_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase() & is_finite(F.col("amount")))


def amount_range(amounts: DataFrame) -> BinRange:
    """Return the minimum and maximum ``amount``, or ``(None, None)`` for empty input."""
    return tuple(amounts.agg(F.min("amount"), F.max("amount")).first())


def bin_amounts(
    amounts: DataFrame, num_bins: int = HISTOGRAM_BINS, edges: BinRange | None = None
) -> DataFrame:
    """Sum ``purchases`` in equal-width bins between ``edges``, which defaults to ``amount_range``.

    The last bin includes its upper edge, and empty bins are omitted. If all amounts are equal,
    there is a single bin.
    """
    min_amount, max_amount = edges or amount_range(amounts)
    low, span = (
        (0.0, 0.0) if min_amount is None else (min_amount, max_amount - min_amount)
    )
    raw_bin = F.floor((F.col("amount") - low) * num_bins / span) if span else F.lit(0)
    bin_no = F.col("bin_no")
    return (
        amounts.groupBy(
            F.least(raw_bin, F.lit(num_bins - 1)).cast("int").alias("bin_no")
        )
        .agg(F.sum("purchases").alias("purchases"))
        .select(
            bin_no,
            (low + bin_no * span / num_bins).alias("bin_low"),
            (low + (bin_no + 1) * span / num_bins).alias("bin_high"),
            "purchases",
        )
    )


def amount_histogram(events: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    return bin_amounts(
        finite_purchases(events).withColumn("purchases", F.lit(1)), num_bins
    )


def newest_first() -> list[Column]:
    """Return the newest-first sort order, with the other columns as deterministic tiebreakers."""
    tiebreakers = (F.asc(name) for name in DISPLAY_COLUMNS if name != "event_ts")
    return [F.desc_nulls_last("event_ts"), *tiebreakers]


def newest_events(events: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Return the latest events with their rank (``place``). Each task keeps only ``limit`` rows."""
    latest_df = events.select(*DISPLAY_COLUMNS).orderBy(*newest_first()).limit(limit)
    return latest_df.select(
        F.row_number().over(Window.orderBy(*newest_first())).alias("place"), "*"
    )


def latest_candidates(table: DataFrame, limit: int = LATEST_ROWS) -> DataFrame:
    """Prefilter a stored table to the rows that could appear in ``newest_events``.

    Only the timestamp column is fully scanned. Parquet predicate pushdown can skip most other data.
    """
    timestamps = table.select(F.unix_micros("event_ts").alias("time")).dropna()
    latest_rows = timestamps.orderBy(F.desc("time")).take(limit)
    if len(latest_rows) < limit:
        return table
    return table.filter(
        F.col("event_ts") >= F.timestamp_micros(F.lit(latest_rows[-1].time))
    )


def with_event_text(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "amount_text": format_price(F.col("amount")),
            "event_clock": format_clock_time("event_ts"),
            "ingested_clock": format_clock_time("ingested_at"),
        }
    )
