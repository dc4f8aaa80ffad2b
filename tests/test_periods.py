"""Tests that a batch's time ranges are limited in number and cover every relevant row."""

import pytest

from tests.support import at, make_df
from tillstream.functions.times import HOUR
from tillstream.operators.periods import MAX_HOURS, MAX_RANGES, Periods


def times(spark, timestamps):
    return make_df(spark, [(ts,) for ts in timestamps], "moment timestamp")


@pytest.mark.parametrize(
    "hours",
    [[0], [n * n for n in range(40)], range(MAX_HOURS + 1)],
    ids=["one", "gaps", "many"],
)
def test_periods_cover_all_timestamps_within_margin(spark, hours):
    batch_df = times(spark, [None, *(at(hours=hour) for hour in hours)])
    periods = Periods.covering(batch_df, "moment", margin=HOUR)
    within_margin = [at(hours=hour + offset) for hour in hours for offset in (-1, 0, 1)]
    assert times(spark, within_margin).filter(periods.overlap("moment")).count() == len(
        within_margin
    )
    assert periods.ranges is None or len(periods.ranges) <= MAX_RANGES


def test_periods_exclude_gap_to_outlier_timestamp(spark):
    periods = Periods.covering(times(spark, [at(), at(days=-20_000)]), "moment")
    assert (
        times(spark, [at(days=-1), at(days=1)])
        .filter(periods.overlap("moment"))
        .isEmpty()
    )


def test_batch_with_only_null_timestamps_matches_no_rows(spark):
    periods = Periods.covering(times(spark, [None]), "moment")
    assert times(spark, [at(), None]).filter(periods.overlap("moment")).isEmpty()
