"""User behaviour analytics: trends, sessions, funnels, carts and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import carts, trends
from tillstream.operators.baskets import Baskets
from tillstream.operators.browsing import rank_products
from tillstream.operators.families import product_families
from tillstream.operators.products import best_sellers_by_day
from tillstream.operators.sessions import sessionize
from tillstream.sources.datasets import stored_events


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per event date, including buyers and 7-day active users."""
    return trends.daily_metrics(stored_events(spark, data_dir))


def kpis_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative KPIs as of the end of each ingestion date."""
    return trends.cumulative_metrics_by_day(stored_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new users."""
    return trends.weekly_retention(stored_events(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes whose event count is far above the preceding hour's mean."""
    return trends.detect_traffic_spikes(stored_events(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most purchased products, with buyer counts and revenue."""
    return best_sellers_by_day(stored_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on more than 30 minutes of inactivity."""
    return sessionize(stored_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each ordered funnel step: view, click, add to cart, purchase."""
    return carts.funnel_by_product(stored_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions that were not followed by a purchase of the product within a day."""
    return carts.expired_carts(stored_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs purchased by the same users, with the lift of each pair."""
    return Baskets(stored_events(spark, data_dir)).lifts()


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by shared buyers, as a substitute for missing category data."""
    return product_families(Baskets(stored_events(spark, data_dir)))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the graph of browsing transitions."""
    return rank_products(stored_events(spark, data_dir))
