"""How likely a cart addition is to become a purchase, by logistic regression.

A cart is described by its amount and by what its user did, and what happened to its product, on
the days before it. Nothing from its own day or later is used, so no outcome can leak in.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import is_finite, is_purchase
from tillstream.functions.times import instant, utc_date
from tillstream.operators.carts import CART_LIFETIME, USER_PRODUCT_KEY, cart_outcomes
from tillstream.operators.skew import join_lookup
from tillstream.schema import ADD_TO_CART
from tillstream.scratch import materialize


def score_carts(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Give each cart from ``start`` up to ``end`` a ``probability`` of having ``converted``.

    The model learns from the carts whose outcome was settled before ``start``.
    """
    carts = materialize(
        build_cart_features(events).filter(F.col("cart_ts") < instant(end))
    )
    settled = carts.filter(F.col("cart_ts") < instant(start - CART_LIFETIME))
    later = carts.filter(F.col("cart_ts") >= instant(start))

    total, converted = settled.agg(F.count("*"), F.count_if("converted")).first()
    if 0 < converted < total:
        probability = _fit(settled)
    else:
        # With one outcome or none there is nothing to fit, so the rule of succession applies.
        probability = F.lit((converted + 1) / (total + 2))
    return later.select(
        *USER_PRODUCT_KEY, "cart_ts", "converted", probability.alias("probability")
    )


def build_cart_features(events: DataFrame) -> DataFrame:
    """Every cart with its outcome and an array of ``features``."""
    carts = cart_outcomes(events).withColumn("day", utc_date("cart_ts"))
    amount = F.col("amount")
    features = [
        F.log1p(F.when(is_finite(amount) & (amount > 0), amount).otherwise(0.0))
    ]
    for key in USER_PRODUCT_KEY:
        days = materialize(_prior_day_totals(events, key))
        carts = join_lookup(carts, days, [key, "day"], load="carts").drop("carts")
        features += _conversion_rate_features(
            F.col(f"{key}_carts"), F.col(f"{key}_purchases")
        )
    return carts.select(
        *USER_PRODUCT_KEY, "cart_ts", "converted", F.array(*features).alias("features")
    )


def _fit(carts: DataFrame) -> Column:
    """Train on carts, and return the model as an expression that scores in generated code."""
    examples = carts.select(
        array_to_vector("features").alias("features"),
        F.col("converted").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _prior_day_totals(events: DataFrame, key: str) -> DataFrame:
    """For each day on which a key has ``carts``: its carts and purchases on all earlier days."""
    is_cart = F.col("event_type") == ADD_TO_CART
    earlier = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        f"{key}_{name}": F.coalesce(F.sum(name).over(earlier), F.lit(0))
        for name in ("carts", "purchases")
    }
    return (
        events.filter(
            (is_cart | is_purchase()) & F.isnotnull(key) & F.isnotnull("event_ts")
        )
        .groupBy(key, utc_date("event_ts").alias("day"))
        .agg(
            F.count_if(is_cart).alias("carts"),
            F.count_if(is_purchase()).alias("purchases"),
        )
        .withColumns(totals)
        .filter(F.col("carts") > 0)
        .select(key, "day", "carts", *totals)
    )


def _conversion_rate_features(carts: Column, purchases: Column) -> list[Column]:
    """Purchases per cart, and how far to trust that. Both fade to 0 as the history shrinks."""
    trust = carts / (carts + 4)
    return [
        trust,
        trust * (F.least(purchases / F.greatest(carts, F.lit(1)), F.lit(1.0)) - 0.5),
    ]
