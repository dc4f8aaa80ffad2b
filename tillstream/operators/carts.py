"""Conversion funnels, cart abandonment and cart-to-purchase matching.

Carts are never joined to all of a user's purchases. One side is always aggregated to a single
row per join key first, so the cost stays linear even for a hot user-product key.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import is_purchase
from tillstream.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    time_bucket_index,
)
from tillstream.operators.ordered import with_blocks, with_preceding_aggregate
from tillstream.operators.skew import join_lookup, prefilter_by_keys
from tillstream.schema import ADD_TO_CART, CLICK, EVENT_TYPES, PURCHASE, VIEW
from tillstream.scratch import materialize

USER_PRODUCT_KEY = ["user_id", "product_id"]
CART_LIFETIME = DAY
MATCH_WINDOW = HOUR


def product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null product id and event time."""
    has_product_and_time = F.isnotnull("product_id") & F.isnotnull("event_ts")
    return events.filter(has_product_and_time & F.col("event_type").isin(*event_types))


def funnel_by_product(events: DataFrame) -> DataFrame:
    """Count users per viewed product who viewed, clicked, carted and purchased in strict order.

    The first and last timestamps of each event type resolve most users. A second pass checks the
    individual events of the rest: those who clicked before viewing or carted after purchasing.
    """
    clicked = F.col("last_click") > F.col("first_view")
    carted = clicked & (F.col("first_click") < F.col("last_cart"))
    out_of_order = (F.col("first_click") <= F.col("first_view")) | (
        F.col("last_cart") >= F.col("last_purchase")
    )
    viewers = materialize(
        product_events(events, *EVENT_TYPES)
        .groupBy(USER_PRODUCT_KEY)
        .agg(
            F.min(_event_ts_for_type(VIEW)).alias("first_view"),
            F.min(_event_ts_for_type(CLICK)).alias("first_click"),
            F.max(_event_ts_for_type(CLICK)).alias("last_click"),
            F.max(_event_ts_for_type(ADD_TO_CART)).alias("last_cart"),
            F.max(_event_ts_for_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(F.isnotnull("first_view"))
        .withColumn("in_doubt", (carted & out_of_order).eqNullSafe(True))
    )
    unambiguous = viewers.filter(~F.col("in_doubt")).select(
        "product_id",
        clicked.alias("clicked"),
        carted.alias("carted"),
        (carted & F.isnotnull("last_purchase")).alias("purchased"),
    )
    step_counts = (
        F.count_if(step).alias(step) for step in ("clicked", "carted", "purchased")
    )
    return (
        unambiguous.unionByName(_resolve_funnels(events, viewers))
        .groupBy("product_id")
        .agg(F.count("*").alias("viewed"), *step_counts)
    )


def _resolve_funnels(events: DataFrame, viewers: DataFrame) -> DataFrame:
    """Resolve ambiguous funnels from the first post-view click and the last pre-purchase cart."""
    event_ts = F.col("event_ts")
    clicks_and_carts = product_events(events, CLICK, ADD_TO_CART).select(
        *USER_PRODUCT_KEY, "event_type", event_ts
    )
    bounds = viewers.filter("in_doubt").select(
        *USER_PRODUCT_KEY, "first_view", "last_purchase"
    )
    click_ts = F.min(F.when(event_ts > F.col("first_view"), _event_ts_for_type(CLICK)))
    cart_ts = F.max(
        F.when(event_ts < F.col("last_purchase"), _event_ts_for_type(ADD_TO_CART))
    )
    return (
        join_lookup(
            prefilter_by_keys(
                clicks_and_carts, bounds.select(USER_PRODUCT_KEY)
            ).distinct(),
            bounds,
            USER_PRODUCT_KEY,
        )
        .groupBy(USER_PRODUCT_KEY)
        .agg(
            click_ts.isNotNull().alias("clicked"),
            (click_ts < F.max(_event_ts_for_type(ADD_TO_CART))).alias("carted"),
            (click_ts < cart_ts).alias("purchased"),
        )
        .drop("user_id")
    )


def _event_ts_for_type(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("event_ts"))


def cart_outcomes(events: DataFrame, lifetime: timedelta = CART_LIFETIME) -> DataFrame:
    """Return distinct cart additions with ``amount`` and whether they ``converted`` before expiry.

    Time is split into buckets of width ``lifetime``, so two purchases determine the outcome of
    every cart in a bucket: the last one in that bucket and the first one in the next.
    """
    carts = (
        product_events(events, ADD_TO_CART)
        .groupBy(*USER_PRODUCT_KEY, F.col("event_ts").alias("cart_ts"))
        .agg(F.max(F.when(~F.isnan("amount"), F.col("amount"))).alias("amount"))
        .withColumn("slot", time_bucket_index("cart_ts", lifetime))
    )
    offset = F.col("slots_back")
    bucket_stats = materialize(
        product_events(events, ADD_TO_CART, PURCHASE)
        .withColumn(
            "slots_back", F.explode(F.sequence(F.lit(0), is_purchase().cast("int")))
        )
        .groupBy(
            *USER_PRODUCT_KEY,
            (time_bucket_index("event_ts", lifetime) - offset).alias("slot"),
        )
        .agg(
            F.count(_event_ts_for_type(ADD_TO_CART)).alias("carts"),
            F.max(F.when(offset == 0, _event_ts_for_type(PURCHASE))).alias(
                "last_in_slot"
            ),
            F.min(F.when(offset == 1, _event_ts_for_type(PURCHASE))).alias(
                "first_in_next"
            ),
        )
        .filter(F.col("carts") > 0)
    )
    converted = (F.col("last_in_slot") >= F.col("cart_ts")) | (
        micros_between("cart_ts", "first_in_next") <= to_micros(lifetime)
    )
    return join_lookup(
        carts, bucket_stats, [*USER_PRODUCT_KEY, "slot"], load="carts"
    ).select(
        *USER_PRODUCT_KEY,
        "cart_ts",
        "amount",
        converted.eqNullSafe(True).alias("converted"),
    )


def expired_carts(events: DataFrame, lifetime: timedelta = CART_LIFETIME) -> DataFrame:
    """Return unconverted carts that had expired as of the table's latest ingestion time."""
    last_ingested_at = events.agg(F.max("ingested_at")).scalar()
    is_expired = micros_between("cart_ts", last_ingested_at) >= to_micros(lifetime)
    return (
        cart_outcomes(events, lifetime)
        .filter(is_expired & ~F.col("converted"))
        .drop("converted")
    )


def checkout_events(events: DataFrame) -> DataFrame:
    """Return distinct cart additions and purchases with only the columns needed for matching."""
    carts_and_purchases = product_events(events, ADD_TO_CART, PURCHASE)
    return carts_and_purchases.select(
        *USER_PRODUCT_KEY, "event_ts", "event_type"
    ).distinct()


def changed_matches(
    existing_events: DataFrame, new_events: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Incrementally match purchases to their latest cart addition within ``window``.

    Both inputs come from ``checkout_events``. A match is returned if its purchase or cart is in
    ``new_events``. ``existing_events`` must hold all earlier events within ``window`` of those.
    """
    events = existing_events.withColumn("is_new", F.lit(False)).unionByName(
        new_events.withColumn("is_new", F.lit(True))
    )
    matched = with_preceding_aggregate(
        with_blocks(events, F.unix_micros("event_ts"), USER_PRODUCT_KEY),
        "cart",
        F.max,
        F.when(~is_purchase(), F.struct("event_ts", "is_new")),
        keys=USER_PRODUCT_KEY,
        order=["event_ts", is_purchase()],
    )
    wait_us = micros_between("cart.event_ts", "event_ts")
    return (
        matched.filter(is_purchase() & (wait_us <= to_micros(window)))
        .filter(F.col("is_new") | F.col("cart.is_new"))
        .select(
            *USER_PRODUCT_KEY,
            F.col("event_ts").alias("purchase_ts"),
            F.col("cart.event_ts").alias("cart_ts"),
            wait_us.alias("wait_us"),
        )
        .distinct()
    )
