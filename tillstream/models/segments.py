"""Segment users with k-means on their view, click, add-to-cart and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schema import ADD_TO_CART, CLICK, PURCHASE, VIEW
from tillstream.scratch import materialize

SEGMENTS = 5
ACTIVITY_COLUMNS = {
    "n_view": VIEW,
    "n_click": CLICK,
    "n_cart": ADD_TO_CART,
    "n_purchase": PURCHASE,
}

_SEEDS = range(20)


def user_activity(events: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    counts = (
        F.count_if(event_type == value).alias(name)
        for name, value in ACTIVITY_COLUMNS.items()
    )
    return events.groupBy("user_id").agg(*counts)


def segment_users(events: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each user's four activity counts and ``segment``, numbered from least to most active.

    Counts are transformed with ``ln(1 + count)``. Users with identical counts are aggregated into
    one weighted training point, so there are far fewer points than users.
    """
    users = materialize(user_activity(events))
    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_COLUMNS)))
    training_df = materialize(users.groupBy(*ACTIVITY_COLUMNS).count()).withColumn(
        "features", features
    )
    num_clusters = min(num_segments, training_df.count())
    if num_clusters < 2:
        return users.withColumn("segment", F.lit(0))

    model = _fit_without_empty_segments(training_df, num_clusters)
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(num_clusters), key=lambda cluster: centroids[cluster].sum()
    )
    segment = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")).cast("int")
        - 1
    )
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(*users.columns, segment.alias("segment"))


def _fit_without_empty_segments(training_df: DataFrame, k: int) -> KMeansModel:
    for seed in _SEEDS:
        model = KMeans(k=k, weightCol="count", maxIter=100, tol=1e-3, seed=seed).fit(
            training_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means did not find {k} non-empty segments")
