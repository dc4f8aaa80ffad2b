"""Tests for the lenient message validation applied during ingestion."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.payload_cases import CASES
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_df,
    make_message,
    make_messages_df,
    payload,
    collect_dicts,
)
from tillstream.functions.times import instant
from tillstream.operators.cleaning import clean_events, rejected_messages
from tillstream.schema import EVENT_IDENTITY, EVENT_TYPES


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return the valid and rejected rows, each keyed by test case name."""
    messages_df = make_messages_df(
        spark, [make_message(i, c.text) for i, c in enumerate(CASES.values())]
    )
    valid_df = clean_events(
        messages_df, keep=["msg_offset"], clock=instant(at(seconds=9))
    )
    return [
        {list(CASES)[row.pop("msg_offset")]: row for row in collect_dicts(df)}
        for df in (valid_df, rejected_messages(messages_df))
    ]


@pytest.mark.parametrize("name", CASES)
def test_message_is_either_valid_or_rejected_with_reasons(outcomes, name):
    valid, rejected = outcomes
    assert (name in valid) != (name in rejected)
    assert rejected.get(name, {"reasons": []})["reasons"] == CASES[name].drop_reasons


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("valid", {}),
        ("without spaces", {}),
        ("extra field", {}),
        ("escaped type", {}),
        ("no zone", {}),
        ("other zone", {"event_ts": at(microseconds=123456)}),
        ("no clock", {"event_ts": at(hours=-12)}),
        ("impossible date", {"event_ts": None}),
        ("numeric time", {"event_ts": None}),
        ("no product", {"product_id": None}),
        ("numeric id", {"event_id": "7"}),
        ("id with punctuation", {"event_id": "a: 1, {b}"}),
        ("id with a quote", {"product_id": 'prod-"3'}),
        ("amount with exponent", {"amount": 150.0}),
    ],
)
def test_valid_message_is_parsed_into_typed_event(outcomes, name, changes):
    assert outcomes[0][name] == make_event(ingested_at=at(seconds=9), **changes)


def test_numeric_id_preserves_original_text(spark):
    literals = ["1e2", "-0", "0.12345678901234567890123", "7.50"]
    template = payload(event_id="?", product_id='1 "2" \\', note=[-1, float("-inf")])
    messages_df = make_messages_df(
        spark, [make_message(0, template.replace('"?"', n)) for n in literals]
    )
    actual = clean_events(messages_df).select("event_id", "product_id").collect()
    assert actual == [(literal, '1 "2" \\') for literal in literals]


def test_invalid_utf8_is_rejected_with_raw_bytes_preserved(spark):
    [row] = collect_dicts(
        rejected_messages(make_messages_df(spark, [make_message(0, b"\xff{}")]))
    )
    assert (row["msg_value"], row["reasons"]) == (b"\xff{}", ["not_object"])


ids = st.text() | st.from_regex(r"(evt|prod)-[0-9]{1,6}", fullmatch=True)
events = st.fixed_dictionaries(
    {
        "event_id": ids,
        "user_id": st.integers(-(2**31), 2**31 - 1),
        "event_type": st.sampled_from(EVENT_TYPES),
        "product_id": ids,
        "amount": st.floats(0, allow_infinity=False) | st.floats(0, 500),
        "event_ts": st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
    }
)
json_formats = st.fixed_dictionaries(
    {
        "ensure_ascii": st.booleans(),
        "sort_keys": st.booleans(),
        "separators": st.sampled_from([(", ", ": "), (",", ":"), (" ,\n", " : ")]),
    }
)


@given(st.lists(st.tuples(events, json_formats), min_size=40, max_size=40))
def test_events_round_trip_with_any_json_formatting(spark, examples):
    def serialize(event, json_options):
        fields = {name: event[name] for name in EVENT_IDENTITY[:-1]}
        return json.dumps(
            fields | {"timestamp": event["event_ts"].isoformat()}, **json_options
        )

    messages_df = make_messages_df(
        spark, [make_message(0, serialize(*example)) for example in examples]
    )
    expected_df = make_df(spark, [event for event, _ in examples]).select(
        *EVENT_IDENTITY
    )
    assert_same_rows(clean_events(messages_df).select(*EVENT_IDENTITY), expected_df)
