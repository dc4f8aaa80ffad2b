"""Approximate aggregates with bounded memory, regardless of user, product or amount cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date, week_start
from tillstream.operators.panels import finite_purchases

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

PERCENTS = (5, 25, 50, 75, 95, 99)


def user_sketches(events: DataFrame, period: Column) -> DataFrame:
    """Compute an exact ``events`` count and a mergeable ``user_sketch`` per event-time period."""
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(period)
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("user_sketch"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    return user_sketches(events, utc_date("event_ts").alias("day"))


def with_user_estimate(sketches: DataFrame) -> DataFrame:
    """Replace ``user_sketch`` with its distinct count estimate, ``approx_users``."""
    estimate = F.hll_sketch_estimate("user_sketch")
    return sketches.withColumn("approx_users", estimate).drop("user_sketch")


def users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and user estimates per day, per week and overall."""
    periods = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        week_start("day"),
        F.lit("all"),
        F.lit(None),
    )
    merged_df = (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_union_agg("user_sketch").alias("user_sketch"),
        )
    )
    return with_user_estimate(merged_df.drop("period"))


def daily_amount_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of purchase amounts per day."""
    quantiles = [percentile / 100 for percentile in percentiles]
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return (
        finite_purchases(events)
        .filter(F.isnotnull("event_ts"))
        .groupBy(utc_date("event_ts").alias("event_day"))
        .agg(
            F.count("*").alias("purchases"),
            F.percentile_approx("amount", quantiles, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "event_day",
            "purchases",
            F.explode(amount_by_percentile).alias("pct", "approx_amount"),
        )
        .select("event_day", "pct", "purchases", "approx_amount")
    )


def heavy_hitters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Find the users and products whose fraction of all rows exceeds ``support``.

    The first pass uses ``2 / support`` counters per task to find candidates, with no false
    negatives. The second pass counts only those candidates, so the reported counts are exact.
    """
    items = events.select(
        F.col("user_id").alias("user"), F.col("product_id").alias("product")
    )
    candidates = items.freqItems(items.columns, support / 2).first()
    candidate_cols = (
        F.when(F.col(name).isin(values), F.col(name).cast("string")).alias(name)
        for name, values in zip(items.columns, candidates)
    )
    return (
        items.select(*candidate_cols)
        .unpivot([], items.columns, "dimension", "item")
        .filter(F.isnotnull("item"))
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("approx_events"))
        .filter(F.col("approx_events") > support * events.count())
    )
