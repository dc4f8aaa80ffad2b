"""Build the graph of transitions between product pages and rank its products."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import to_micros, micros_between
from tillstream.operators.carts import product_events
from tillstream.operators.graphs import page_rank
from tillstream.operators.ordered import with_blocks, with_preceding_aggregate
from tillstream.operators.sessions import SESSION_GAP
from tillstream.schema import VIEW
from tillstream.scratch import materialize


def browsing_links(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count ``source`` to ``target`` view transitions within ``gap`` as each edge's ``weight``."""
    order = ["event_ts", "product_id"]
    views = product_events(events, VIEW).select("user_id", *order)
    distinct_views = with_blocks(
        views, F.unix_micros("event_ts"), ["user_id"]
    ).distinct()
    return (
        with_preceding_aggregate(
            distinct_views,
            "before",
            F.max,
            F.struct(*order),
            keys=["user_id"],
            order=order,
        )
        .filter(micros_between("before.event_ts", "event_ts") <= to_micros(gap))
        .filter(F.col("before.product_id") != F.col("product_id"))
        .groupBy(
            F.col("before.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def rank_products(events: DataFrame) -> DataFrame:
    """Compute each viewed product's PageRank ``score`` in the browsing graph."""
    products = (
        product_events(events, VIEW)
        .select(F.col("product_id").alias("node"))
        .distinct()
    )
    scores = page_rank(materialize(products), materialize(browsing_links(events)))
    return scores.withColumnRenamed("node", "product_id")
