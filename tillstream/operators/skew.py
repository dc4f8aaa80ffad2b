"""Joins and row expansion that stay parallel under data skew."""

import math
import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import floor_divide
from tillstream.session import get_shuffle_partitions

JoinType = Literal["inner", "left"]

# Target chunk size when splitting a hot key or a row's copies. Smaller groups are not split.
PIECE_ROWS = 10_000

# Average number of sampled rows per chunk: enough to reliably detect a key of that size.
_SAMPLES_PER_SALT = 20

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def fits_broadcast(df: DataFrame) -> bool:
    """Check a flat DataFrame's uncompressed size against the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgt]?)", setting.strip().lower()).groups()
    threshold_bytes = int(number) * _SIZE_UNITS[unit]
    if threshold_bytes <= 0:
        return False
    row_bytes = F.lit(8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, but only if the keys can be broadcast to avoid a shuffle.

    This is only an optimization: callers must remain correct if no rows are filtered out.
    """
    if not fits_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
        *df.columns
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    *,
    load: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    The lookup is broadcast if its measured size allows. Otherwise hot keys are salted. Finding them
    requires a scan of ``df``, unless the lookup contains every key and its ``load`` column gives
    approximate row counts. The lookup is read more than once, so materialize it first.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    counts = (
        lookup.withColumn("count", F.col(load)) if load else df.groupBy(keys).count()
    )
    return salted_join(df, lookup, find_hot_keys(counts, keys), how)


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that ``salted_join`` should salt, given each key's row ``count``.

    With n shuffle partitions, a key outside the top n has fewer rows than an average partition.
    At most n keys are therefore returned, which is always few enough to broadcast.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    num_salts = F.least(F.ceil(F.col("count") / PIECE_ROWS), F.lit(4 * num_partitions))
    return (
        counts.filter(F.col("count") > PIECE_ROWS)
        .orderBy(F.desc("count"), *keys)
        .limit(num_partitions)
        .select(*keys, num_salts.alias("_salts"))
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag rows whose key count exceeds about ``PIECE_ROWS`` and a quarter of an average partition.

    Counts are estimated from a sample, so use this only for load balancing. The hot keys, at most
    four per partition, are embedded in the plan as literals and are stable across scans and retries.
    """
    key_hash = F.xxhash64(*keys)
    max_hot_keys = 4 * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SALT / PIECE_ROWS)
    counts = (
        df.sample(fraction, seed=0).select(key_hash.alias("key")).rollup("key").count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    threshold = max(fraction * PIECE_ROWS, sample_size / max_hot_keys)
    return key_hash.isin(
        [hash_value for hash_value, count in top_counts.items() if count > threshold]
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join with salting on the keys from ``find_hot_keys``, replicating only their lookup rows."""
    join_keys = [*hot_keys.drop("_salts").columns, "_salt"]
    return (
        with_salt(df, hot_keys)
        .join(replicate_for_salts(lookup, hot_keys), join_keys, how)
        .drop("_salt")
    )


def with_salt(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``_salt``, derived from the row hash for hot keys and 0 for all other keys."""
    salt = F.pmod(F.xxhash64(*df.columns), F.col("_salts"))
    return _with_salt_count(df, hot_keys).select(*df.columns, salt.alias("_salt"))


def replicate_for_salts(lookup: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row for every ``_salt`` that ``with_salt`` can assign to its key."""
    salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return _with_salt_count(lookup, hot_keys).select(
        *lookup.columns, salt.alias("_salt")
    )


def _with_salt_count(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    joined_df = df.join(F.broadcast(hot_keys), hot_keys.drop("_salts").columns, "left")
    return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1)))


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str, at_most: float = math.inf
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    Large expansions are split into chunks and exploded in parallel. This requires a second scan
    of ``df``, unless ``at_most``, a known upper bound on ``num_copies``, rules them out.
    """
    counted_df = df.withColumn("_times", num_copies.cast("bigint"))
    total = F.col("_times")
    if at_most <= PIECE_ROWS:
        indices = F.sequence(F.lit(1), total)
        return counted_df.filter(total > 0).select(
            *df.columns, F.explode(indices).alias(index_col)
        )
    single_chunk_df = counted_df.filter(total.between(1, PIECE_ROWS)).withColumn(
        "_piece", F.lit(0)
    )
    multi_chunk_df = (
        counted_df.filter(total > PIECE_ROWS)
        .withColumn(
            "_piece",
            F.explode(F.sequence(F.lit(0), floor_divide(total - 1, PIECE_ROWS))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_piece", *df.columns)
    )
    offset = F.col("_piece") * PIECE_ROWS
    indices = F.sequence(offset + 1, F.least(offset + PIECE_ROWS, total))
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *df.columns, F.explode(indices).alias(index_col)
    )
