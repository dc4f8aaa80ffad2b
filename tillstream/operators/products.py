"""Best-selling products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import purchase_revenue
from tillstream.functions.times import utc_date
from tillstream.operators.carts import product_events
from tillstream.schema import PURCHASE


def best_sellers_by_day(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's most purchased products. Tasks apply the limit before the window shuffle."""
    sales = (
        product_events(events, PURCHASE)
        .groupBy(utc_date("event_ts").alias("event_day"), "product_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            purchase_revenue(),
        )
    )
    rank_window = Window.partitionBy("event_day").orderBy(
        F.desc("purchases"), "product_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return sales.select("event_day", rank, *sales.columns[1:]).filter(
        F.col("place") <= limit
    )
