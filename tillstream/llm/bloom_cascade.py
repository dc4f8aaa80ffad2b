"""A Bloom filter cascade for exact set membership tests over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives, the
third the member keys that are false positives of the second, and so on until a level has no false
positives (Larisch et al., 2017). A key is a member if it passes an odd number of levels.

Executors set the bits and find the false positives; only the bit arrays are collected to the
driver. Their size is linear in the number of members and at most logarithmic in the universe size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.words import splitmix64
from tillstream.scratch import materialize, create_workspace

# One Bloom filter: its number of hash probes, and its bit array packed into 64-bit words.
Level = tuple[int, np.ndarray]

MAX_BYTES = 256 * 2**20

_LATER_ERROR_RATE = 2**-10


def fingerprint(key: Column) -> Column:
    """Return the 128-bit hash that identifies a key in a cascade."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> list[Level]:
    """Build the cascade from two DataFrames, each with fingerprints in a ``key`` column.

    Both may contain duplicates. Raises ``ValueError`` if the cascade would exceed ``max_bytes``,
    so the result is safe to broadcast.
    """
    levels: list[Level] = []
    with create_workspace(members.sparkSession, "cascade") as scratch:
        included, excluded = materialize(
            members.select("key").distinct(), scratch
        ), universe.select("key")
        while num_keys := included.count():
            error_rate = _LATER_ERROR_RATE
            if not levels:
                error_rate = min(error_rate, num_keys / max(universe.count(), 1))
            num_probes = math.ceil(-math.log2(error_rate))
            num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)
            if 8 * (num_words + sum(len(bits) for _, bits in levels)) > max_bytes:
                raise ValueError(
                    f"a cascade for this list needs more than {max_bytes} bytes"
                )
            levels.append(
                (num_probes, _set_bits(included, len(levels), num_probes, num_words))
            )
            false_positives = _filter_by_level(
                excluded, len(levels) - 1, levels[-1]
            ).subtract(included)
            included, excluded = materialize(false_positives, scratch), included
    return levels


def cascade_contains(levels: Sequence[Level], keys: pa.StructArray) -> np.ndarray:
    """Test each key for membership. Exact for the members and universe used to build the levels."""
    levels_passed = np.zeros(len(keys), np.int64)
    candidates = np.arange(len(keys))
    for depth, level in enumerate(levels):
        candidates = candidates[_matching_indices(keys.take(candidates), depth, level)]
        levels_passed[candidates] += 1
    return levels_passed % 2 == 1


def _probe_positions(
    keys: pa.StructArray, depth: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one probe of one level."""
    high, low = (half.to_numpy().view(np.uint64) for half in keys.flatten())
    position = splitmix64(splitmix64(high + np.uint64(depth << 8 | probe)) ^ low) % (
        64 * num_words
    )
    return (position // 64).astype(np.int64), np.uint64(1) << position % 64


def _matching_indices(keys: pa.StructArray, depth: int, level: Level) -> np.ndarray:
    """Return the indices of the keys that pass a level's Bloom filter."""
    num_probes, bits = level
    candidates = np.arange(len(keys))
    for probe in range(num_probes):
        word_idx, bit_mask = _probe_positions(
            keys.take(candidates), depth, probe, len(bits)
        )
        candidates = candidates[bits[word_idx] & bit_mask != 0]
    return candidates


def _set_bits(
    keys: DataFrame, depth: int, num_probes: int, num_words: int
) -> np.ndarray:
    def build_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bits = np.zeros(num_words, np.uint64)
        for batch in batches:
            for probe in range(num_probes):
                np.bitwise_or.at(
                    local_bits, *_probe_positions(batch["key"], depth, probe, num_words)
                )
        nonzero_idx = np.flatnonzero(local_bits)
        yield pa.record_batch(
            {"word": nonzero_idx, "mask": local_bits[nonzero_idx].view(np.int64)}
        )

    masks_by_word = keys.mapInArrow(build_masks, "word bigint, mask bigint").groupBy(
        "word"
    )
    merged = masks_by_word.agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(num_words, np.int64)
    bits[merged["word"].to_numpy()] = merged["mask"].to_numpy()
    return bits.view(np.uint64)


def _filter_by_level(keys: DataFrame, depth: int, level: Level) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                _matching_indices(batch["key"], depth, broadcast_level.value)
            )

    return keys.mapInArrow(filter_batches, keys.schema).distinct()
