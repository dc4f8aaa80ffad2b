"""Time-series metrics.

Events are pre-aggregated to one row per day, week or minute (and user, where users are counted),
so window sizes are bounded by the time range rather than by event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.ids import (
    bitmap_cardinality,
    bitmap_word_agg,
    bitmap_word_index,
)
from tillstream.functions.money import is_purchase, purchase_revenue
from tillstream.functions.times import (
    MINUTE,
    floor_divide,
    time_bucket_index,
    time_bucket_start,
    utc_date,
    week_start,
)

_MINUTES_PER_HOUR = 60
_MINUTES_PER_DAY = 1440


def daily_metrics(events: DataFrame) -> DataFrame:
    """Return event, user and buyer counts, revenue and 7-day active users per event date."""
    daily_bitmaps_df = (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(
            utc_date("event_ts").alias("day"),
            bitmap_word_index("user_id").alias("user_word"),
        )
        .agg(
            F.count("*").alias("events"),
            bitmap_word_agg("user_id").alias("user_bits"),
            bitmap_word_agg(F.when(is_purchase(), F.col("user_id"))).alias(
                "buyer_bits"
            ),
            purchase_revenue(),
        )
    )
    # A day's users also count towards the next six days' rolling totals; other metrics do not.
    same_day_cols = ("events", "user_bits", "buyer_bits", "purchase_revenue")
    return (
        daily_bitmaps_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("event_day"), "user_word")
        .agg(
            F.bit_or("user_bits").alias("week_bits"),
            *(
                F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in same_day_cols
            ),
        )
        .groupBy("event_day")
        .agg(
            F.sum("events").alias("events"),
            bitmap_cardinality("user_bits").alias("unique_users"),
            bitmap_cardinality("buyer_bits").alias("buyers"),
            F.sum("purchase_revenue").alias("purchase_revenue"),
            bitmap_cardinality("week_bits").alias("users_7d"),
        )
        .filter(F.isnotnull("events"))
    )


def cumulative_metrics_by_day(events: DataFrame) -> DataFrame:
    """Return cumulative KPIs as of the end of each ingestion date."""
    prior_days_window = (
        Window.partitionBy("user_word")
        .orderBy("as_of_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = F.coalesce(F.bit_or("user_bits").over(prior_days_window), F.lit(0))
    daily_df = (
        events.groupBy(
            utc_date("ingested_at").alias("as_of_day"),
            bitmap_word_index("user_id").alias("user_word"),
        )
        .agg(
            F.count("*").alias("events"),
            bitmap_word_agg("user_id").alias("user_bits"),
            purchase_revenue(),
            F.max("ingested_at").alias("last_ingested"),
        )
        .withColumn("new_bits", F.col("user_bits").bitwiseAND(F.bitwise_not(seen_bits)))
        .groupBy("as_of_day")
        .agg(
            F.sum("events").alias("events"),
            bitmap_cardinality("new_bits").alias("new_users"),
            F.sum("purchase_revenue").alias("revenue"),
            F.max("last_ingested").alias("last_ingested"),
        )
    )
    cumulative_window = Window.orderBy("as_of_day")
    return daily_df.select(
        "as_of_day",
        F.sum("events").over(cumulative_window).alias("total_events"),
        F.sum("new_users").over(cumulative_window).alias("unique_users"),
        F.sum("revenue").over(cumulative_window).alias("purchase_revenue"),
        "last_ingested",
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    week_no = floor_divide(F.datediff("week", "cohort_week"), 7).cast("int")
    # Every user is active in their first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(F.isnotnull("event_ts"))
        .select("user_id", week_start(utc_date("event_ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def detect_traffic_spikes(
    events: DataFrame, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Return minutes whose event count exceeds ``factor`` times the preceding hour's mean."""
    minute = F.col("minute")
    event_day = floor_divide(minute, _MINUTES_PER_DAY)
    # The window is partitioned by day for parallelism, so copy each day's last hour to the next day.
    days = F.sequence(
        event_day, floor_divide(minute + _MINUTES_PER_HOUR, _MINUTES_PER_DAY)
    )
    lookback_window = (
        Window.partitionBy("day").orderBy(minute).rangeBetween(-_MINUTES_PER_HOUR, -1)
    )
    count = F.col("events")
    prev_hour_count = F.col("previous_hour_events")
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(time_bucket_index("event_ts", MINUTE).alias("minute"))
        .agg(F.count("*").alias("events"))
        .withColumn("day", F.explode(days))
        .withColumn(
            "previous_hour_events",
            F.coalesce(F.sum(count).over(lookback_window), F.lit(0)),
        )
        .filter(F.col("day") == event_day)
        .filter(
            (count >= min_events)
            & (count * _MINUTES_PER_HOUR > factor * prev_hour_count)
        )
        .select(
            time_bucket_start(minute, MINUTE).alias("minute_start"),
            count,
            prev_hour_count,
        )
    )
