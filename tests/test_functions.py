"""Tests for timestamp, key, amount and display-formatting column expressions."""

from datetime import UTC, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import NAN, NOON, at, make_df, collect_dicts, values
from tillstream.functions import display, ids, money, times


def assert_column_mapping(spark, column_fn, data_type, expected):
    df = make_df(spark, [(input_value,) for input_value in expected], f"x {data_type}")
    assert values(df, column_fn(F.col("x"))) == list(expected.values())


utc_datetimes = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)


@given(st.lists(utc_datetimes, min_size=30))
def test_time_functions_match_python_datetime(spark, timestamps):
    timestamps = [
        *timestamps,
        NOON,
        at(microseconds=-1),
        times.EPOCH - timedelta(microseconds=1),
    ]
    rows = [(ts, ts.replace(tzinfo=None)) for ts in timestamps]
    df = make_df(spark, rows, "x timestamp, y timestamp_ntz")
    actual_df = df.select(
        times.format_iso_time("x").alias("text"),
        times.parse_event_time(times.format_iso_time("x")).alias("parsed"),
        times.format_clock_time("x").alias("clock"),
        times.floor_time("x", times.MINUTE).alias("minute"),
        times.week_start(times.utc_date("x")).alias("monday"),
        times.ntz_to_utc(F.col("y")).alias("zoned"),
    )
    assert collect_dicts(actual_df) == [
        {
            "text": ts.isoformat(),
            "parsed": ts,
            "clock": f"{ts:%H:%M:%S}",
            "minute": ts.replace(second=0, microsecond=0),
            "monday": ts.date() - timedelta(days=ts.weekday()),
            "zoned": ts,
        }
        for ts in timestamps
    ]


def test_partial_and_invalid_timestamps_parse_to_null(spark):
    invalid = ["2025", "2025-03", "12:00:00", "now", "", "2025-13-01", None]
    noon_strings = ["2025-03-10T12:00", "2025-03-10T14:00+02", "2025-03-10 11:00-0100"]
    noon_strings += [
        "20250310T120000Z",
        "20250310T1300+0100",
        "2025-03-10T12:00:00.0000009999",
    ]
    expected = dict.fromkeys([*invalid, "2025-0310", "1741608000"]) | dict.fromkeys(
        noon_strings, NOON
    )
    expected["2025-03-10T12:00:00,5Z"] = at(milliseconds=500)
    assert_column_mapping(spark, times.parse_event_time, "string", expected)


def test_integer_key_is_four_big_endian_bytes(spark):
    valid_keys = {
        number: number.to_bytes(4, "big") for number in (0, 777, 2**31, 2**32 - 1)
    }
    assert_column_mapping(
        spark,
        ids.integer_key,
        "bigint",
        valid_keys | {-1: None, 2**32: None, None: None},
    )


def test_text_key_is_utf8_encoded(spark):
    assert_column_mapping(
        spark, ids.text_key, "string", {"guest-é": "guest-é".encode()}
    )


@given(st.lists(st.integers(-(2**31), 2**31 - 1) | st.integers(-70, 70), min_size=100))
def test_bitmaps_count_distinct_ids_exactly(spark, numbers):
    df = make_df(spark, [(number,) for number in numbers], "x int")
    bitmap_df = df.groupBy(ids.bitmap_word_index("x")).agg(
        ids.bitmap_word_agg("x").alias("bits")
    )
    assert values(bitmap_df, ids.bitmap_cardinality("bits")) == [len(set(numbers))]


def test_exact_half_cents_round_to_even(spark):
    assert_column_mapping(
        spark, money.round_to_cents, "double", {0.125: 0.12, 0.375: 0.38, 19.987: 19.99}
    )


def test_display_formatting(spark):
    assert_column_mapping(
        spark, display.format_count, "bigint", {0: "0", 1234567: "1,234,567"}
    )
    assert_column_mapping(
        spark, display.format_total, "double", {0.0: "$0.00", 1234.5: "$1,234.50"}
    )
    assert_column_mapping(
        spark,
        display.format_price,
        "double",
        {1234.5: "$1234.50", NAN: None, None: None},
    )
