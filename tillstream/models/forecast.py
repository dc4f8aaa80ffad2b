"""Forecast hourly traffic from daily and weekly seasonality.

The expected hourly count is a baseline level multiplied by hour-of-day and day-of-week factors.
Event types share the seasonality but have their own baselines. Events are aggregated by hour
first, so the model's size depends only on the time range.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import (
    EPOCH,
    HOUR,
    floor_divide,
    instant,
    time_bucket_index,
    time_bucket_start,
)
from tillstream.scratch import materialize

HOURS_PER_WEEK = 168

# Hourly traffic above this multiple of the expected count is treated as a burst, not seasonality.
BURST_FACTOR = 2


def forecast_next_week(
    events: DataFrame, start: datetime, training_weeks: int = 3
) -> DataFrame:
    """Forecast the week from the hour-aligned ``start``, training only on the preceding weeks.

    Returns one row per hour and event type seen in training, with the ``forecast``, the flat
    ``baseline`` it should outperform, and the ``actual`` count where event data is available.
    """
    training_hours = training_weeks * HOURS_PER_WEEK
    start_hour = (start - EPOCH) // HOUR
    hour, event_ts = F.col("hour"), F.col("event_ts")
    hourly_counts = materialize(
        events.filter(event_ts >= instant(start - training_hours * HOUR))
        .filter(event_ts < instant(start + HOURS_PER_WEEK * HOUR))
        .groupBy("event_type", time_bucket_index(event_ts, HOUR).alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    training_df = hourly_counts.filter(hour < start_hour)
    seasonality = _weekly_seasonality(
        training_df, range(start_hour - training_hours, start_hour)
    )
    return (
        training_df.groupBy("event_type")
        .agg((F.sum("actual") / training_hours).alias("baseline"))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(start_hour), F.lit(start_hour + HOURS_PER_WEEK - 1))
            ),
        )
        .withColumn("hour_of_week", F.pmod(hour, F.lit(HOURS_PER_WEEK)))
        .join(F.broadcast(seasonality), "hour_of_week")
        .join(hourly_counts, ["event_type", "hour"], "left")
        .select(
            "event_type",
            time_bucket_start(hour, HOUR).alias("hour_start"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "baseline",
            (F.col("baseline") * F.col("factor")).alias("forecast"),
        )
    )


def _weekly_seasonality(hourly_counts: DataFrame, hours: range) -> DataFrame:
    """Return the seasonal ``factor``, relative to mean traffic, for each of a week's 168 hours."""
    calendar = hourly_counts.sparkSession.range(
        hours.start, hours.stop, numPartitions=1
    ).toDF("hour")
    totals = hourly_counts.groupBy("hour").agg(F.sum("actual").alias("events"))
    return (
        calendar.join(totals, "hour", "left")
        .fillna(0)
        .withColumn("hour_of_week", F.pmod("hour", F.lit(HOURS_PER_WEEK)))
        .withColumn("calm", F.least("events", BURST_FACTOR * _expected_count("events")))
        .withColumn("factor", F.try_divide(_expected_count("calm"), _mean("events")))
        .groupBy("hour_of_week")
        .agg(F.coalesce(F.avg("factor"), F.lit(1.0)).alias("factor"))
    )


def _expected_count(count_col: str) -> Column:
    hour = F.col("hour_of_week")
    hour_mean = _mean(count_col, hour % 24)
    weekday_mean = _mean(count_col, floor_divide(hour, 24))
    return F.try_divide(hour_mean * weekday_mean, _mean(count_col))


def _mean(count_col: str, *partition_cols: Column) -> Column:
    return F.avg(count_col).over(Window.partitionBy(*partition_cols))
