"""Compare documents within tiles, the bounded work units of near-duplicate detection.

A tile holds at most a few hundred documents, one per row (a *seat*). Only pairs of a *left* and a
*right* row from different components are compared, and a row may be on both sides. Each tile is
first screened using only sketches. Texts are then fetched for rows that still have a candidate
match, and the tile emits a spanning forest of the verified matches: fewer edges than rows, never
all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.corpus import split_batches
from tillstream.llm.setsketch import JointLikelihood
from tillstream.llm.words import (
    RollingHash,
    Words,
    to_list_array,
    run_indices,
    run_starts,
    splitmix64,
)
from tillstream.session import get_shuffle_partitions

_PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``percent`` / 100.

    Sketches with ``registers`` registers generate the candidate pairs to verify. LSH banding and
    the likelihood test each have a false negative rate of at most ``miss_rate`` for pairs right at
    the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    registers: int = 256
    miss_rate: float = 1e-5


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and counts per text.

    ASCII letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)[words.owners]
    starts = np.flatnonzero(words.remaining() >= lengths)
    shingles = splitmix64(
        RollingHash(words.hashes()[words.ids]).of(starts, lengths[starts])
    )
    text_indices = words.owners[starts]
    is_first = ~pd.Series(shingles ^ splitmix64(text_indices)).duplicated().to_numpy()
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def screen(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``tile``, ``node``, ``component`` and ``partners`` for rows in a candidate pair.

    The input must also have ``is_left``, ``is_right``, ``n_shingles`` and ``registers`` columns.
    """
    schema = "tile bigint, node bigint, component bigint, partners array<bigint>"
    return _map_tiles(seats, lambda batch: _screen_batch(batch, similarity), schema)


def verify_candidates(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify screened rows by their text and return ``source`` to ``target`` component edges."""
    return _map_tiles(
        seats,
        lambda batch: _verify_batch(batch, similarity),
        "source long, target long",
    )


def _map_tiles(
    seats: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of complete tiles, as most are too small to process alone."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(batch_fn, _rebatch_by_tile(batches))

    partitioned_df = seats.repartition(
        get_shuffle_partitions(seats.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "node").mapInArrow(
        process_partition, schema
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], seats: int = 256
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows, ending each batch at the first tile boundary after row ``seats``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > seats:
            tiles = buffer["tile"].to_numpy()
            end = int(np.searchsorted(tiles, tiles[seats], "right"))
            if end == len(buffer):
                break
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer is not None and len(buffer):
        yield buffer


def _column_to_numpy(seats: pa.RecordBatch, name: str) -> np.ndarray:
    return seats[name].to_numpy(zero_copy_only=False)


def _screen_batch(
    seats: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sizes = _column_to_numpy(seats, "n_shingles")
    registers = np.frombuffer(b"".join(seats["registers"].to_pylist()), "<u2")
    registers = registers.reshape(len(seats), -1)
    threshold = similarity.percent / 100
    # Hoeffding bound: for a true match, P(register agreement < threshold - margin) <= miss_rate.
    margin = np.sqrt(-np.log(similarity.miss_rate) / (2 * similarity.registers))

    pairs = _candidate_pairs(seats)
    pairs = pairs[
        100 * sizes[pairs].min(axis=1) >= similarity.percent * sizes[pairs].max(axis=1)
    ]
    candidates = [pairs[:0]]
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        chunk = pairs[start : start + _PAIR_BATCH_SIZE]
        agreement = (registers[chunk[:, 0]] == registers[chunk[:, 1]]).mean(axis=1)
        chunk = chunk[agreement >= threshold - margin]
        likelihood = JointLikelihood(*registers[chunk.T], *sizes[chunk.T])
        candidates.append(chunk[likelihood.may_reach(threshold, similarity.miss_rate)])
    pairs = np.concatenate(candidates)

    left, right = pairs.T
    partners = to_list_array(
        seats["node"].take(right), np.bincount(left, minlength=len(seats))
    )
    result = seats.select(["tile", "node", "component"]).append_column(
        "partners", partners
    )
    return result.take(np.unique(pairs))


def _candidate_pairs(seats: pa.RecordBatch) -> np.ndarray:
    """Return the (left, right) row indices to compare, without duplicate pairs."""
    tiles = _column_to_numpy(seats, "tile")
    components = _column_to_numpy(seats, "component")
    is_left = _column_to_numpy(seats, "is_left")
    is_right = _column_to_numpy(seats, "is_right")
    tile_starts = np.searchsorted(tiles, tiles[is_left], "left")
    counts = np.searchsorted(tiles, tiles[is_left], "right") - tile_starts
    left = np.repeat(np.flatnonzero(is_left), counts)
    right = run_indices(tile_starts, counts)
    is_duplicate_pair = is_left[right] & is_right[left] & (right < left)
    is_candidate = (
        is_right[right] & ~is_duplicate_pair & (components[left] != components[right])
    )
    return np.column_stack([left[is_candidate], right[is_candidate]])


def _verify_batch(
    seats: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    row_shingles = []
    for batch in split_batches([seats]):
        shingles, sizes = shingle_sets(batch["text"], similarity.shingle_words)
        row_shingles += map(np.sort, np.split(shingles, run_starts(sizes)[1:]))
    tiles, nodes, components = (
        seats[name].to_pylist() for name in ("tile", "node", "component")
    )
    row_by_key = {key: row for row, key in enumerate(zip(tiles, nodes))}
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for left, partners in enumerate(seats["partners"].to_pylist()):
        for right in (row_by_key[tiles[left], partner] for partner in partners):
            roots = find_root(components[left]), find_root(components[right])
            if roots[0] != roots[1] and _meets_jaccard_threshold(
                row_shingles[left], row_shingles[right], similarity.percent
            ):
                parents[max(roots)] = min(roots)
    edges = {"source": list(parents), "target": list(map(find_root, parents))}
    return pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in edges.items()}
    )


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
