"""Running totals, ranks, lag values and percentiles for groups too large for one task.

A regular window processes each group in a single task. These operators range-partition a group
into blocks and scan them in parallel, exchanging only one aggregate row per block.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_divide
from tillstream.operators.skew import broadcast_if_small
from tillstream.scratch import materialize
from tillstream.session import get_shuffle_partitions

BLOCK = "block"

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 20_000
_SAMPLES_PER_BLOCK = 50
_BUCKETS_PER_DOUBLING = 64


def with_blocks(
    rows: DataFrame, sort_key: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``block``, which range-partitions large groups by ``sort_key`` and is null otherwise.

    Large groups and block boundaries are estimated from a fixed-size sample, so dense ranges are
    split evenly too. Boundaries only affect load balancing. They are embedded in the plan as
    literals, so task retries produce the same blocks. ``sort_key`` must not be null.
    """
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    keyed_df = rows.withColumns(
        {"_group": group_hash, "_position": sort_key.cast("double")}
    )
    large_groups, boundaries = _choose_block_boundaries(
        keyed_df.select("_group", "_position")
    )
    if not boundaries:
        return rows.withColumn(BLOCK, F.lit(None).cast("int"))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *boundaries, float("inf")],
        inputCol="_position",
        outputCol=BLOCK,
    )
    block = F.when(F.col("_group").isin(large_groups), F.col(BLOCK).cast("int"))
    return bucketizer.transform(keyed_df).select(*rows.columns, block.alias(BLOCK))


def _choose_block_boundaries(df: DataFrame) -> tuple[list[int], list[float]]:
    num_blocks = min(
        _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    samples = df.sample(sample_size / max(sample_size, df.count()), seed=0).collect()
    group_sizes = Counter(group for group, _ in samples)
    large_groups = {
        group for group, size in group_sizes.items() if size > _SAMPLES_PER_BLOCK
    }
    positions = sorted(position for group, position in samples if group in large_groups)
    return sorted(large_groups), sorted(
        set(positions[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK])
    )


def with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, aggregating ``value`` over all preceding rows in the group.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``; a group's first row gets null. To emulate
    ``lag``, take the maximum of a struct that starts with the order columns. ``rows`` must have a
    ``block`` column that is non-decreasing along ``order``, or null throughout a small group.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK).orderBy("_real", *order).rowsBetween(*frame)
    )

    values_df = rows.withColumn(output_col, value)
    # Prepend a synthetic row to each block with the aggregate of all preceding blocks.
    prefix_df = (
        values_df.filter(F.isnotnull(BLOCK))
        .groupBy(*keys, BLOCK)
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(preceding_blocks),
                "_real": F.lit(False),
            }
        )
        .filter(F.col(output_col).isNotNull())
    )
    return (
        values_df.withColumn("_real", F.lit(True))
        .unionByName(prefix_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(preceding_rows))
        .filter("_real")
        .drop("_real")
    )


def with_preceding_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str] = (),
    largest: str,
    tie: str,
) -> DataFrame:
    """Add ``output_col``, summing ``value`` over all higher-ranked rows in the group.

    Rows are ranked by the integer column ``largest``, descending. Ties are broken by a hash of
    the unique column ``tie``, so even a long run of equal values can be split into blocks.
    """
    sort_key = F.pmod(F.xxhash64(tie), F.lit(2**20)) / 2**20 - F.col(largest)
    summed_df = with_preceding_aggregate(
        with_blocks(rows, sort_key, keys),
        output_col,
        F.sum,
        value,
        keys=keys,
        order=[sort_key, tie],
    )
    return summed_df.fillna(0, [output_col]).drop(BLOCK)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of a non-null integer column without a full sort.

    The first pass counts rows in narrow logarithmic buckets and locates the bucket containing each
    target rank. The second pass ranks only the distinct values in those buckets. The result has
    the keys, ``pct``, ``group_rows`` and ``value``.
    """
    value_col = F.col(value)
    magnitude = F.log2(F.abs(value_col.cast("double")) + 1)
    bucketed_df = rows.select(
        *keys,
        value,
        F.floor(F.signum(value_col) * magnitude * _BUCKETS_PER_DOUBLING).alias("cell"),
    )
    bucket_keys = [*keys, "cell"]
    targets = broadcast_if_small(
        materialize(_target_buckets(bucketed_df, keys, percentiles))
    )
    candidates = materialize(
        bucketed_df.join(targets, bucket_keys)
        .groupBy(*keys, "pct", "group_rows", "rank_in_cell", value)
        .count()
        .withColumn(BLOCK, F.shiftright(value, 20))
    )
    ranked_df = with_preceding_aggregate(
        candidates, "below", F.sum, F.col("count"), keys=[*keys, "pct"], order=[value]
    )
    relative_rank = F.col("rank_in_cell") - F.coalesce("below", F.lit(0))
    return ranked_df.filter(relative_rank.between(1, F.col("count"))).select(
        *keys, "pct", "group_rows", value
    )


def _target_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    # 64-bit values span at most about 8,000 buckets, so these window partitions stay small.
    window = Window.partitionBy(*keys)
    rank = floor_divide(F.col("pct") * F.col("group_rows") + 99, 100)
    return (
        bucketed_df.groupBy(*keys, "cell")
        .count()
        .withColumn("group_rows", F.sum("count").over(window))
        .withColumn(
            "below", F.sum("count").over(window.orderBy("cell")) - F.col("count")
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_cell", rank - F.col("below"))
        .filter(F.col("rank_in_cell").between(1, F.col("count")))
        .select(*keys, "cell", "pct", "group_rows", "rank_in_cell")
    )
