"""Split a corpus into shards of nearly equal byte size using sampled split points.

Records are sorted by a 62-bit key whose upper bits hash the text and whose lower bits hash the
id. This shuffles the corpus but keeps identical texts (a *group*) adjacent. Quantiles of a
size-weighted sample partition the keys into many small ranges. Exact range sizes are then computed,
oversized ranges are resampled and split again, and each shard is assigned contiguous ranges.

Planning holds 16 sampled keys and a few totals per range: about 100 MB for 100 TB of text. Row
numbering is partitioned by range, so a job with few shards can still use many executors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import deterministic_uniform
from tillstream.llm.words import run_starts
from tillstream.scratch import materialize, create_workspace

_MEMBER_BITS = 22
_MEMBER_MASK = 2**_MEMBER_BITS - 1
_SAMPLES_PER_RANGE = 16
_OVERSIZE_FACTOR = 3
_RANGE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class ShardPlan:
    """The start key, assigned shard and first slot of each key range."""

    starts: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray


def record_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def assign_shards(
    documents: DataFrame, shards: int, ranges: int = 4096, tolerance: float = 0.01
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to the documents.

    ``slot`` is a zero-based, gapless row index within the shard. Work is split into about
    ``ranges`` key ranges, or more if needed for 32 per shard and at most 256 MiB per range.
    Identical texts share a shard unless that would move its boundary by more than ``tolerance``
    times the shard size. A single record is never split, regardless of its length.

    A null text has size 1, like an empty one, and a null id is treated like any other id. Rows
    with the same id and text get adjacent slots. Existing columns with the output names are
    replaced. If there are fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records = documents.select(
        _sort_key().alias("key"),
        record_size().alias("size"),
        "doc_id",
        F.struct("*").alias("row"),
    )
    with create_workspace(documents.sparkSession, "splitters") as workspace:
        key_stats = records.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        plan = plan_shards(
            materialize(key_stats, workspace),
            shards,
            max(ranges, 32 * shards),
            tolerance,
        )

    @F.arrow_udf("range int, shard int, first_slot bigint")
    def lookup_assignment(keys: pa.Array) -> pa.Array:
        range_ids = _range_ids(plan.starts, keys.to_numpy())
        fields = [range_ids, plan.shards[range_ids], plan.first_slots[range_ids]]
        return pa.StructArray.from_arrays(fields, ["range", "shard", "first_slot"])

    row_number = F.row_number().over(
        Window.partitionBy("place.range").orderBy("key", "doc_id")
    )
    passthrough_cols = documents.drop("size", "shard", "slot").columns
    return records.withColumn("place", lookup_assignment("key")).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "size",
        "place.shard",
        (F.col("place.first_slot") + row_number - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard. Slots ascend in file name order."""
    partitioned_df = sharded_df.repartitionByRange("shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_shards(
    key_stats: DataFrame, shards: int, ranges: int, tolerance: float
) -> ShardPlan:
    """Compute key ranges and assign them to shards, given ``size`` and ``rows`` per ``key``."""
    total_bytes, total_rows = (
        value or 0 for value in key_stats.agg(F.sum("size"), F.sum("rows")).first()
    )
    target = min(total_bytes / ranges, _RANGE_BYTES)
    starts = np.zeros(1, np.int64)
    sizes = np.array([total_bytes])
    counts = np.array([total_rows])
    needs_split, attempt = counts > 1, 0
    while needs_split.any():
        sample = _sample_keys(
            key_stats, starts, needs_split, target / _SAMPLES_PER_RANGE, attempt
        )
        starts = np.union1d(starts, _choose_split_points(*sample, target))
        sizes, counts, splittable = _range_stats(key_stats, starts)
        needs_split = splittable & (sizes > _OVERSIZE_FACTOR * target)
        attempt = attempt + 1
    shard_ids = _assign_shards(starts, sizes, shards, tolerance)
    offsets = run_starts(counts)
    return ShardPlan(
        starts, shard_ids, offsets - offsets[np.searchsorted(shard_ids, shard_ids)]
    )


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), _MEMBER_BITS + 2)
    # A key's lower bits are never 0, so a split point with zero lower bits falls between groups.
    return (
        F.shiftleft(text_hash, _MEMBER_BITS)
        + 1
        + F.pmod(F.xxhash64("doc_id"), _MEMBER_MASK)
    )


def _range_ids(starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (np.searchsorted(starts, keys, "right") - 1).astype(np.int32)


def _sample_keys(
    key_stats: DataFrame,
    starts: np.ndarray,
    range_mask: np.ndarray,
    step: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about one key per ``step`` bytes of the selected ranges, with its weight in bytes."""
    sample_df = key_stats.filter(
        deterministic_uniform("key", F.lit(seed)) * step < F.col("size")
    )
    sorted_sample = sample_df.select("key", "size").toArrow().sort_by("key")
    keys, sizes = (column.to_numpy() for column in sorted_sample.columns)
    is_selected = range_mask[_range_ids(starts, keys)]
    return keys[is_selected], np.maximum(sizes[is_selected], step)


def _choose_split_points(
    keys: np.ndarray, weights: np.ndarray, target: float
) -> np.ndarray:
    """Choose a split point every ``target`` bytes. Only groups larger than that are split."""
    cum_weights = np.cumsum(weights)
    is_split = cum_weights // target > (cum_weights - weights) // target
    groups, group_ids = np.unique(keys & ~_MEMBER_MASK, return_inverse=True)
    is_oversized = np.bincount(group_ids, weights) > target
    inner_splits = keys[is_split & is_oversized[group_ids]]
    oversized_ends = groups[is_oversized] + _MEMBER_MASK + 1
    return np.concatenate(
        [groups[group_ids[is_split]], oversized_ends, inner_splits, inner_splits + 1]
    )


def _range_stats(
    key_stats: DataFrame, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's exact byte size and row count, and whether it has multiple keys."""

    @F.arrow_udf("int")
    def lookup_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(_range_ids(starts, keys.to_numpy()))

    totals = key_stats.groupBy(lookup_range_id("key")).agg(
        F.sum("size"), F.sum("rows"), (F.min("key") < F.max("key")).cast("int")
    )
    range_ids, *metrics = (column.to_numpy() for column in totals.toArrow().columns)
    stats = np.zeros((len(metrics), len(starts)), np.int64)
    stats[:, range_ids] = metrics
    return stats[0], stats[1], stats[2] > 0


def _assign_shards(
    starts: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Map ranges to shards, starting each shard at the split point nearest its ideal offset."""
    shard_size = sizes.sum() / shards
    offsets = run_starts(sizes)
    ideal_offsets = shard_size * np.arange(1, shards)
    group_boundaries = np.flatnonzero(starts & _MEMBER_MASK == 0)
    aligned_starts = group_boundaries[
        _nearest_indices(offsets[group_boundaries], ideal_offsets)
    ]
    in_tolerance = (
        np.abs(offsets[aligned_starts] - ideal_offsets) <= tolerance * shard_size
    )
    shard_starts = np.sort(
        np.where(in_tolerance, aligned_starts, _nearest_indices(offsets, ideal_offsets))
    )
    return np.searchsorted(shard_starts, np.arange(len(starts)), "right").astype(
        np.int32
    )


def _nearest_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.searchsorted((sorted_values[:-1] + sorted_values[1:]) / 2, targets)
