"""Group products into families: the connected components of the co-purchase graph.

A product's overlap threshold (``need``) is a tenth of its buyers, with a minimum of two, and an
edge must meet both products' thresholds. A few *heavy* buyers of the whole catalogue can connect
every pair of products, although the result has just one row per product. Two exact optimizations
keep the cost linear in that case:

* Products that share enough of the same top heavy buyers to meet their thresholds are always
  connected. They are merged into a *seed* component, and pairs within a seed are skipped.
* Prefix filtering: a product with threshold n can exclude n - 1 buyers from candidate generation
  without missing a pair. It excludes its heaviest, who are looked up only for candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.baskets import Baskets, pair_by_buyer
from tillstream.operators.graphs import connected_components
from tillstream.operators.ordered import with_blocks, with_preceding_aggregate
from tillstream.operators.skew import join_lookup
from tillstream.scratch import materialize

# A heavy buyer has purchased more than this many distinct products.
HEAVY_BASKET = 128

_PRODUCT_COLUMNS = ("product", "seed", "buyers", "need", "left_out", "cut")
_NO_CUT = 2**63 - 1


def product_families(baskets: Baskets, overlap_divisor: int = 10) -> DataFrame:
    """Return each product's family, identified by its smallest product id, and the family size."""
    min_overlap = F.greatest(F.ceil(F.col("buyers") / overlap_divisor), F.lit(2))
    products = baskets.products.select("product", "buyers", min_overlap.alias("need"))
    heavy_buyers = _ranked_heavy_buyers(baskets.bought, products)
    excluded_buyers = heavy_buyers.filter("rank < need").groupBy("product")
    cutoffs = excluded_buyers.agg(
        F.count("*").alias("left_out"), F.min("buyer").alias("cut")
    )
    products = materialize(
        products.join(_seed_components(products, heavy_buyers), "product")
        .join(cutoffs, "product", "left")
        .fillna({"left_out": 0, "cut": _NO_CUT})
    )
    edges = _verify_pairs(_candidate_pairs(baskets.bought, products), heavy_buyers)
    families = connected_components(
        products.select(F.col("seed").alias("node")).distinct(), edges
    )
    members = join_lookup(
        products, families.withColumnRenamed("node", "seed"), ["seed"]
    )
    sizes = materialize(
        members.groupBy("component").agg(F.count("*").alias("group_size"))
    )
    return join_lookup(members, sizes, ["component"], load="group_size").select(
        F.col("product").alias("product_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )


def _ranked_heavy_buyers(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each product's heavy buyers from 1, with a hash of higher-ranked ones in ``busier``."""
    heavy_buyers = purchases.filter(F.col("basket") > HEAVY_BASKET)
    heavy_buyers = materialize(
        join_lookup(heavy_buyers, products, ["product"], load="buyers")
    )
    window_kwargs = {"keys": ["product"], "order": [F.desc("buyer")]}
    ranked = with_blocks(heavy_buyers, -F.col("buyer"), ["product"])
    ranked = with_preceding_aggregate(
        ranked, "rank", F.sum, F.lit(1).cast("bigint"), **window_kwargs
    )
    ranked = with_preceding_aggregate(
        ranked, "busier", F.bit_xor, F.xxhash64("buyer"), **window_kwargs
    )
    return materialize(
        ranked.fillna(0, ["rank", "busier"]).withColumn("rank", F.col("rank") + 1)
    )


def _seed_components(products: DataFrame, heavy_buyers: DataFrame) -> DataFrame:
    prefix_keys = ["buyer", "rank", "busier"]
    eligible = heavy_buyers.filter("rank >= need").withColumnRenamed(
        "product", "source"
    )
    if eligible.isEmpty():
        return products.select("product", F.col("product").alias("seed"))
    hubs = eligible.groupBy(prefix_keys).agg(
        F.min("source").alias("target"), F.count("*").alias("rays")
    )
    star_edges = join_lookup(eligible, materialize(hubs), prefix_keys, load="rays")
    nodes = products.select(F.col("product").alias("node"))
    return connected_components(nodes, star_edges).toDF("product", "seed")


def _candidate_pairs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return cross-seed pairs with the ``count`` of common buyers that neither product excluded."""
    items = join_lookup(purchases, products, ["product"], load="buyers")
    items = materialize(items.filter("buyer < cut AND buyers >= need"))
    basket_stats = (
        items.groupBy("buyer", "seed")
        .count()
        .groupBy("buyer")
        .agg(
            F.sum("count").alias("size"), F.max(F.struct("count", "seed")).alias("main")
        )
        .withColumn("outsiders", F.col("size") - F.col("main.count"))
        .filter("outsiders > 0")
    )
    items = join_lookup(items, materialize(basket_stats), ["buyer"], load="size")
    items = items.withColumn("in_main", F.col("seed") == F.col("main.seed"))
    other_seed_items = items.filter("NOT in_main")
    pairs = (
        pair_by_buyer(
            other_seed_items,
            items,
            ("outsiders", "size"),
            [*_PRODUCT_COLUMNS, "in_main"],
        )
        .filter("seed_a != seed_b AND (in_main_b OR product_a < product_b)")
        .filter("least(buyers_a, buyers_b) >= greatest(need_a, need_b)")
    )
    # Put the product with the lower cutoff first: it excluded every common buyer not yet counted.
    sort_fields = ("cut", "product", "seed", "need", "left_out")
    sides = [
        F.struct(*(F.col(f"{name}_{side}").alias(name) for name in sort_fields))
        for side in "ab"
    ]
    return pairs.groupBy(
        F.least(*sides).alias("a"), F.greatest(*sides).alias("b")
    ).count()


def _verify_pairs(candidates: DataFrame, heavy_buyers: DataFrame) -> DataFrame:
    """Return seed edges for pairs that meet both thresholds once excluded buyers are counted."""
    shortfall = F.greatest("a.need", "b.need") - F.col("count")
    pairs = materialize(
        candidates.withColumn("lacking", shortfall).filter("lacking <= a.left_out")
    )
    excluded_buyers = heavy_buyers.filter("rank < need").select("product", "buyer")
    verified_by_lookup = (
        pairs.filter("lacking > 0")
        .join(excluded_buyers, F.col("a.product") == F.col("product"))
        .withColumn("product", F.col("b.product"))
        .join(heavy_buyers, ["product", "buyer"], "left_semi")
        .groupBy("a", "b", "lacking")
        .count()
        .filter("count >= lacking")
    )
    verified_pairs = pairs.filter("lacking <= 0").unionByName(verified_by_lookup)
    return verified_pairs.selectExpr("a.seed AS source", "b.seed AS target").distinct()
