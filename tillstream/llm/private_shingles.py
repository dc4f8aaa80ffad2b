"""Count each document's private shingles: those that occur in no other component.

The count bounds similarity to any document outside the component without pairwise comparisons.
Shingles are shuffled as packed arrays, one per text batch and hash partition (``range``).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import split_batches
from tillstream.llm.tiles import shingle_sets
from tillstream.llm.words import pack_by_range

# Mean number of shingles per hash partition. A task holds one partition in memory at a time.
RANGE_SHINGLES = 500_000

# To avoid skew, a shingle in more texts per batch than this is emitted once and marked as shared.
_COMMON_SHINGLE_THRESHOLD = 8

_OCCURRENCES_SCHEMA = "shingle array<bigint>, node array<bigint>, component array<bigint>, common array<boolean>"


def count_private_shingles(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Return a lower bound on the ``private`` shingle count of each ``node``, omitting zeros.

    ``nodes`` must also have ``component``, ``n_shingles`` and ``text`` columns.
    """
    ranges = math.ceil(
        (nodes.agg(F.sum("n_shingles")).first()[0] or 1) / RANGE_SHINGLES
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_occurrences(batch, shingle_words, ranges)
            for batch in split_batches(batches)
        )

    return (
        nodes.select("node", "component", "text")
        .mapInArrow(pack_batches, f"range bigint, {_OCCURRENCES_SCHEMA}")
        .groupBy("range")
        .applyInArrow(_count_private, "node bigint, private bigint")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )


def _pack_occurrences(
    nodes: pa.RecordBatch, shingle_words: int, ranges: int
) -> pa.RecordBatch:
    shingles, sizes = shingle_sets(nodes["text"], shingle_words)
    distinct = np.unique_all(shingles := shingles.view(np.int64))
    is_common = (distinct.counts > _COMMON_SHINGLE_THRESHOLD)[distinct.inverse_indices]
    emit_indices = np.union1d(np.flatnonzero(~is_common), distinct.indices)
    row_indices = np.repeat(np.arange(len(nodes)), sizes)[emit_indices]
    occurrences = {
        "shingle": shingles[emit_indices],
        "node": nodes["node"].take(row_indices),
        "component": nodes["component"].take(row_indices),
        "common": is_common[emit_indices],
    }
    return pack_by_range(shingles[emit_indices] % ranges, occurrences)


def _count_private(packed: pa.Table) -> pa.Table:
    lists = packed.drop_columns("range")
    occurrences = pa.table(
        list(map(pc.list_flatten, lists.columns)), lists.column_names
    ).to_pandas()
    by_shingle = occurrences.groupby("shingle", sort=False)
    spans_components = by_shingle.component.transform(
        "min"
    ) < by_shingle.component.transform("max")
    is_shared = spans_components | by_shingle.common.transform("any")
    return pa.table(
        list(np.unique_counts(occurrences.node[~is_shared])), ["node", "private"]
    )
