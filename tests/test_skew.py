"""Tests that skew-handling operators return the same results as their naive equivalents."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_event, make_df, collect_dicts, values
from tillstream.operators import ordered, skew
from tillstream.operators.baskets import TILE_PRODUCTS, Baskets
from tillstream.operators.upkeep import TARGET_FILE_BYTES, group_small_files
from tillstream.sources.datasets import SCHEMAS


def max_partition_fraction(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_fits_broadcast_compares_measured_size_to_threshold(spark, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert skew.fits_broadcast(spark.range(100))
    assert not skew.fits_broadcast(spark.range(200))
    assert not skew.fits_broadcast(make_df(spark, [("x" * 2000,)], "text string"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_spreads_hot_key_across_partitions(
    spark, no_broadcasts, session_setting, how
):
    session_setting("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 7 > 0, F.col("id") % 1000)
    df = spark.range(400_000).withColumn("key", key)
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )

    joined_df = skew.join_lookup(df, lookup_df, ["key"], how)
    checksum_aggs = [F.count("*"), F.bit_xor(F.xxhash64("id", "key", "double"))]
    assert (
        joined_df.agg(*checksum_aggs).first()
        == df.join(lookup_df, "key", how).agg(*checksum_aggs).first()
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_repeat_rows_spreads_large_fanout_across_partitions(spark):
    repeat_counts = [-1, 0, 1, skew.PIECE_ROWS, 30 * skew.PIECE_ROWS + 1]
    repeated_df = skew.repeat_rows(
        make_df(spark, [(n,) for n in repeat_counts], "n int"), F.col("n"), "copy"
    )
    counts_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (n, n, n, n) for n in repeat_counts[2:]
    ]
    assert max_partition_fraction(repeated_df) < 0.5


def test_repeat_rows_upper_bound_does_not_change_result(spark):
    df = make_df(
        spark, [(n,) for n in (None, -1, 0, 1, 2, skew.PIECE_ROWS + 1)], "n int"
    )
    bounded_df = skew.repeat_rows(df, F.col("n"), "copy", at_most=2)
    assert_same_rows(bounded_df, skew.repeat_rows(df, F.col("n"), "copy"))


def test_running_totals_accumulate_across_blocks(spark):
    amounts = Random(0).choices(range(-5, 50), k=2000)
    df = make_df(spark, list(enumerate(amounts)), "position int, amount int")
    blocked_df = ordered.with_blocks(df, F.col("position"))
    totals_df = ordered.with_preceding_aggregate(
        blocked_df, "before", F.sum, F.col("amount"), order=["position"]
    )
    assert max(Counter(values(blocked_df, ordered.BLOCK)).values()) < 150
    assert values(totals_df.orderBy("position"), "before") == [
        None,
        *accumulate(amounts[:-1]),
    ]


def test_with_blocks_splits_only_large_groups_and_balances_bursts(spark):
    row_id = F.col("id")
    user = F.when(row_id % 3 == 0, -1).otherwise(row_id % 1000)
    event_time = F.when(row_id < 80_000, row_id).otherwise(row_id * 10**6)
    blocked_df = ordered.with_blocks(
        spark.range(90_000).withColumn("user", user), event_time, ["user"]
    )
    blocks = collect_dicts(blocked_df.dropna().groupBy("user", ordered.BLOCK).count())
    assert {block["user"] for block in blocks} == {-1}
    assert sum(block["count"] for block in blocks) == 30_000
    assert max(block["count"] for block in blocks) < 6_000


def test_percentiles_are_exact(spark):
    rng = Random(0)
    groups = {
        "single": [-3],
        "ties": [0] * 500 + [1] * 10,
        "narrow": [10**15 + rng.randrange(10**7) for _ in range(777)],
        "wide": [rng.choice([-1, 1]) * 2 ** rng.randrange(62) + n for n in range(1000)],
    }
    df = make_df(
        spark, [(g, v) for g in groups for v in groups[g]], "name string, value bigint"
    )
    percentiles = [1, 50, 99, 100]
    actual = collect_dicts(
        ordered.exact_percentiles(df, ["name"], "value", percentiles)
    )
    assert sorted((row["name"], row["pct"], row["value"]) for row in actual) == sorted(
        (name, pct, sorted(numbers)[ceil(pct * len(numbers) / 100) - 1])
        for name, numbers in groups.items()
        for pct in percentiles
    )


def test_product_pair_counts_are_exact_for_large_baskets(spark):
    rng = Random(0)
    catalogue = [f"prod-{n}" for n in range(2 * TILE_PRODUCTS)]
    sizes = [len(catalogue), TILE_PRODUCTS + 9, TILE_PRODUCTS + 9]
    sizes += rng.choices(range(12), k=200)
    baskets = {
        user - 2: sorted(rng.sample(catalogue, size)) for user, size in enumerate(sizes)
    }
    rows = [
        make_event("purchase", user_id=u, product_id=p)
        for u in baskets
        for p in baskets[u]
    ]

    pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(basket, 2)
    )
    actual = collect_dicts(Baskets(make_df(spark, rows)).common_buyers())
    assert sorted(
        (r["product_a"], r["product_b"], r["both_buyers"]) for r in actual
    ) == sorted((*pair, buyers) for pair, buyers in pair_counts.items() if buyers >= 2)


@pytest.mark.parametrize(
    "shares", [[0.51], [0.34], [0.49, 0.001], [0.26, 0.99, 0, -1], [0.01]]
)
def test_compaction_groups_are_bounded_in_size_and_count(spark, shares):
    sizes = [int(fraction * TARGET_FILE_BYTES) for fraction in shares * 300]
    entries = [(0, f"part-{n}", True, size, None) for n, size in enumerate(sizes)]
    grouped_files = collect_dicts(
        group_small_files(make_df(spark, entries, SCHEMAS["commit_files"]))
    )
    group_bytes = defaultdict(int)
    for row in grouped_files:
        group_bytes[row["group_no"]] += max(0, row["size_bytes"])
    assert len(grouped_files) == len(sizes)
    assert max(group_bytes.values()) <= TARGET_FILE_BYTES
    assert (
        len(group_bytes) <= 2 * ceil(sum(group_bytes.values()) / TARGET_FILE_BYTES) + 1
    )
