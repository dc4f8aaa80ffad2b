"""Approximate and model-based queries, evaluated by accuracy rather than exact equality."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import instant
from tillstream.models.conversion import score_carts
from tillstream.models.forecast import forecast_next_week
from tillstream.models.recommendations import recommend_products
from tillstream.models.segments import segment_users
from tillstream.operators import sketches
from tillstream.scratch import save, create_workspace
from tillstream.sources.datasets import stored_events

# Models are trained on events before this timestamp and predict the period after it.
CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, per week and overall from one stored sketch per day."""
    daily_sketches_df = sketches.daily_user_sketches(stored_events(spark, data_dir))
    return sketches.users_by_period(
        save(daily_sketches_df, create_workspace(spark, "user-sketches").path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each day's purchase amounts."""
    return sketches.daily_amount_quantiles(stored_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that each account for more than 1% of events."""
    return sketches.heavy_hitters(stored_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments based on their activity per event type."""
    return segment_users(stored_events(spark, data_dir))


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, days: int = 6
) -> DataFrame:
    """Predict the 24-hour conversion probability of carts in the ``days`` days after ``cutoff``."""
    return score_carts(
        stored_events(spark, data_dir), cutoff, cutoff + timedelta(days=days)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten products per user, excluding any they interacted with before ``cutoff``."""
    history_df = stored_events(spark, data_dir).filter(
        F.col("event_ts") < instant(cutoff)
    )
    return recommend_products(history_df)


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly events by type for the week after ``cutoff``, to plan ingestion capacity."""
    return forecast_next_week(stored_events(spark, data_dir), cutoff)
