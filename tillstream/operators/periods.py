"""Time range filters that prune a large table to the rows relevant to a small batch."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, to_micros, time_bucket_index

# Pruning is disabled for batches with at least this many distinct hours.
MAX_HOURS = 10_000
MAX_RANGES = 8


@dataclass(frozen=True)
class Periods:
    """A few epoch-microsecond ranges covering a batch's event times; None means unbounded."""

    ranges: Sequence[tuple[int, int]] | None

    @classmethod
    def covering(
        cls, df: DataFrame, time_col: str, margin: timedelta = timedelta()
    ) -> "Periods":
        """Build ranges covering all values of ``time_col``, padded by ``margin`` on both sides."""
        hours_df = (
            df.filter(F.isnotnull(time_col))
            .select(time_bucket_index(time_col, HOUR))
            .distinct()
        )
        hours = [row[0] for row in hours_df.take(MAX_HOURS)]
        if len(hours) == MAX_HOURS:
            return cls(None)
        ranges = [
            (
                first * to_micros(HOUR) - to_micros(margin),
                (last + 1) * to_micros(HOUR) + to_micros(margin),
            )
            for first, last in _split_at_largest_gaps(sorted(hours))
        ]
        return cls(ranges)

    def overlap(self, start_col: str, end_col: str | None = None) -> Column:
        """Test whether a row's timestamp or interval overlaps a range. Allows Parquet pushdown."""
        if self.ranges is None:
            return F.lit(True)
        conditions = (
            (F.col(end_col or start_col) >= F.timestamp_micros(F.lit(low)))
            & (F.col(start_col) <= F.timestamp_micros(F.lit(high)))
            for low, high in self.ranges
        )
        return reduce(operator.or_, conditions, F.lit(False))


def _split_at_largest_gaps(hours: list[int]) -> list[tuple[int, int]]:
    if not hours:
        return []
    gaps = [
        index for index in range(1, len(hours)) if hours[index] - hours[index - 1] > 1
    ]
    gaps.sort(key=lambda index: hours[index] - hours[index - 1], reverse=True)
    boundaries = [0, *sorted(gaps[: MAX_RANGES - 1]), len(hours)]
    return [
        (hours[start], hours[stop - 1])
        for start, stop in zip(boundaries, boundaries[1:])
    ]
