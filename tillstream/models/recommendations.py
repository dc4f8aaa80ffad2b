"""Recommend products based on clusters of users with similar preferences.

Clusters are found by label propagation on the user-product interaction graph. Each user is
recommended the most popular products in their cluster, then the most popular overall. Every step
is linear in the number of interactions: users are never cross joined with the catalog or with
each other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.carts import USER_PRODUCT_KEY
from tillstream.operators.ordered import with_preceding_sum
from tillstream.operators.skew import join_lookup, repeat_rows
from tillstream.scratch import materialize

RECOMMENDATIONS = 10


def recommend_products(events: DataFrame, top_n: int = RECOMMENDATIONS) -> DataFrame:
    """Recommend ``top_n`` unseen products per user, or all unseen products if there are fewer."""
    valid_events = events.filter(F.isnotnull("product_id") & F.isnotnull("event_ts"))
    interactions = materialize(
        valid_events.groupBy(*USER_PRODUCT_KEY).agg(F.count("*").alias("events"))
    )
    users = materialize(cluster_users_by_taste(interactions))

    cluster_interactions = join_lookup(interactions, users, ["user_id"], load="touched")
    cluster_recs = materialize(
        _top_unseen_products(
            users, _rank_by_popularity(cluster_interactions), interactions, top_n
        )
    )

    # Fall back to global popularity for users whose cluster yields too few recommendations.
    covered_users = cluster_recs.filter(F.col("place") == top_n)
    fallback_users = users.join(covered_users, "user_id", "left_anti").withColumn(
        "taste", F.lit(0)
    )
    global_interactions = interactions.withColumn("taste", F.lit(0))
    global_recs = _top_unseen_products(
        fallback_users, _rank_by_popularity(global_interactions), interactions, top_n
    )
    candidates = cluster_recs.unionByName(
        global_recs.withColumn("place", F.col("place") + top_n)
    )
    return _top_n_per_user(
        candidates.groupBy(*USER_PRODUCT_KEY).agg(F.min("place").alias("rank")), top_n
    )


def cluster_users_by_taste(
    interactions: DataFrame, num_iterations: int = 1
) -> DataFrame:
    """Return each user's cluster label (``taste``) and distinct product count (``touched``).

    Each user starts with the label of their most frequent product. In each iteration, products
    take the most common label among their users, then users the most common among their products.
    """
    label = F.xxhash64("product_id")
    user_labels = interactions.groupBy("user_id").agg(
        F.max_by(label, F.struct("events", label)).alias("taste"),
        F.count("*").alias("touched"),
    )
    for _ in range(num_iterations):
        product_labels = _propagate_labels(
            interactions, user_labels, "user_id", "product_id"
        )
        user_labels = _propagate_labels(
            interactions, product_labels, "product_id", "user_id"
        )
    return user_labels


def _propagate_labels(
    interactions: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    labeled_edges = join_lookup(
        interactions, materialize(labels), [src_col], load="touched"
    )
    return (
        labeled_edges.groupBy(dst_col, "taste")
        .count()
        .groupBy(dst_col)
        .agg(
            F.max_by("taste", F.struct("count", "taste")).alias("taste"),
            F.sum("count").alias("touched"),
        )
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products within each cluster by the number of users who interacted with them."""
    user_counts = materialize(
        interactions.groupBy("taste", "product_id").agg(F.count("*").alias("fans"))
    )
    ranked_df = with_preceding_sum(
        user_counts, "ahead", F.lit(1), keys=["taste"], largest="fans", tie="product_id"
    )
    return materialize(
        ranked_df.select("taste", (F.col("ahead") + 1).alias("rank"), "product_id")
    )


def _top_unseen_products(
    users: DataFrame, rankings: DataFrame, interactions: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's exact top unseen products from their cluster's popularity ranking.

    For a user who has interacted with ``k`` products, only the first ``k + top_n`` ranks matter.
    """
    user_ranks = repeat_rows(users, F.col("touched") + top_n, "rank").drop("touched")
    candidates = join_lookup(user_ranks, rankings, ["taste", "rank"])
    return _top_n_per_user(
        candidates.join(interactions, USER_PRODUCT_KEY, "left_anti"), top_n
    )


def _top_n_per_user(candidates: DataFrame, top_n: int) -> DataFrame:
    # Spark applies the limit per task before the shuffle, so no task gathers a user's full list.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    ranked_df = candidates.select("user_id", row_number.alias("place"), "product_id")
    return ranked_df.filter(F.col("place") <= top_n)
