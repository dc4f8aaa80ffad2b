"""Exact co-purchase counts for product pairs.

A full self-join of every basket would let one shared account that buys the whole catalogue
generate a huge number of pairs nobody else bought. Since a pair requires two common buyers, it
can still be found after excluding each product's top buyer, the one with the largest basket
(prefix filtering, as in set-similarity joins). The largest basket overall then generates no
candidate pairs, and the second largest only pairs that are in the result. Excluded buyers are
added back to the counts by a lookup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import is_purchase
from tillstream.operators.skew import join_lookup
from tillstream.scratch import materialize
from tillstream.session import get_shuffle_partitions

# Approximate products per tile. Baskets are split into tiles to spread the join across tasks.
TILE_PRODUCTS = 256


class Baskets:
    """Buyer-product pairs with basket sizes (``bought``) and buyer statistics (``products``)."""

    def __init__(self, events: DataFrame):
        purchases = events.filter(is_purchase() & F.isnotnull("product_id"))
        user_products = materialize(
            purchases.select("user_id", "product_id").distinct()
        )
        self._users = materialize(
            user_products.groupBy("user_id").agg(F.count("*").alias("basket"))
        )
        # Pack basket size and user id into one key that identifies buyers and sorts by basket size.
        buyer_key = F.shiftleft("basket", 32) + F.col("user_id")
        self.bought = join_lookup(
            user_products, self._users, ["user_id"], load="basket"
        ).select(
            F.col("product_id").alias("product"), buyer_key.alias("buyer"), "basket"
        )
        self.products = materialize(
            self.bought.groupBy("product").agg(
                F.count("*").alias("buyers"), F.max("buyer").alias("busiest")
            )
        )

    def common_buyers(self) -> DataFrame:
        """Return pairs with at least two common buyers, with joint and per-product buyer counts."""
        # Of the two excluded buyers, the one with the higher key cannot have bought the other
        # product unless they are the same user, so only the lower key needs a lookup.
        a_has_lower_key = F.col("busiest_a") <= F.col("busiest_b")
        lookup_keys = {
            "buyer": F.least("busiest_a", "busiest_b"),
            "product": F.when(a_has_lower_key, F.col("product_b")).otherwise(
                F.col("product_a")
            ),
        }
        both_buyers = F.col("count") + F.isnotnull("basket").cast("int")
        return (
            self._proposed_pairs()
            .withColumns(lookup_keys)
            .join(self.bought, ["buyer", "product"], "left")
            .withColumn("both_buyers", both_buyers)
            .select("product_a", "product_b", "both_buyers", "buyers_a", "buyers_b")
            .filter(F.col("both_buyers") >= 2)
        )

    def lifts(self) -> DataFrame:
        """Return ``common_buyers`` with ``lift``, the observed-to-expected co-purchase ratio."""
        buyer_count_product = F.col("buyers_a").cast("double") * F.col("buyers_b")
        lift = F.col("both_buyers") * float(self._users.count()) / buyer_count_product
        return self.common_buyers().withColumn("lift", lift)

    def _proposed_pairs(self) -> DataFrame:
        """Return candidate pairs with a ``count`` of common buyers, excluding both top buyers."""
        items = join_lookup(self.bought, self.products, ["product"], load="buyers")
        items = items.filter(F.col("buyer") != F.col("busiest"))
        details = ("product", "buyers", "busiest")
        return (
            pair_by_buyer(items, items, ("basket", "basket"), details)
            .filter(F.col("product_a") < F.col("product_b"))
            .groupBy(*(f"{name}_{suffix}" for name in details for suffix in "ab"))
            .count()
        )


def pair_by_buyer(
    first: DataFrame, second: DataFrame, sizes: tuple[str, str], details: Sequence[str]
) -> DataFrame:
    """Join two DataFrames on buyer, suffixing their ``details`` columns with "_a" and "_b".

    Both inputs must have the two ``sizes`` columns, which bound the buyer's row count in each.
    """
    join_keys = ["buyer", "tile_a", "tile_b"]
    num_tiles = {
        suffix: F.ceil(F.col(size) / TILE_PRODUCTS) for suffix, size in zip("ab", sizes)
    }

    def partition_by_tile(items: DataFrame, side: str, other_side: str) -> DataFrame:
        # Fix the partition count, since the join's output is far larger than its input suggests.
        return items.select(
            "buyer",
            F.pmod(F.xxhash64("product"), num_tiles[side]).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), num_tiles[other_side] - 1)).alias(
                f"tile_{other_side}"
            ),
            *(F.col(name).alias(f"{name}_{side}") for name in details),
        ).repartition(get_shuffle_partitions(items.sparkSession), *join_keys)

    return partition_by_tile(first, "a", "b").join(
        partition_by_tile(second, "b", "a"), join_keys
    )
