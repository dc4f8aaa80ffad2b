"""Tests for strict producer-side schema validation."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.payload_cases import CASES, FIELD_NAMES
from tests.support import (
    NAN,
    NOON,
    assert_same_rows,
    at,
    make_df,
    payload,
    collect_dicts,
    values,
)
from tillstream.functions.payloads import encode_json
from tillstream.operators.validation import (
    check_datetimes,
    require_valid,
    validate_payloads,
    validate_records,
)
from tillstream.schema import EVENT_FIELDS, EVENT_TYPES, Field


def run_validation(spark, payloads, **options):
    df = make_df(spark, [(text,) for text in payloads], "text string")
    return validate_payloads(df, F.col("text"), **options)


@pytest.fixture(scope="module")
def verdicts(spark):
    return {
        row["text"]: row
        for row in collect_dicts(
            run_validation(spark, [c.text for c in CASES.values()])
        )
    }


def test_event_schema_has_six_fields_and_four_event_types():
    assert tuple(field.name for field in EVENT_FIELDS) == FIELD_NAMES
    assert sorted(EVENT_TYPES) == ["add_to_cart", "click", "purchase", "view"]


@pytest.mark.parametrize("name", CASES)
def test_reports_all_violations(verdicts, name):
    case = CASES[name]
    assert verdicts[case.text]["violations"] == case.violations
    assert verdicts[case.text]["is_valid"] is not bool(case.violations)


def test_rejects_trailing_content_after_json_object(spark):
    payloads = [
        payload() + suffix
        for suffix in (" x", payload(), "}", "}]", ', "more": 1', '}, {"a": 1')
    ]
    assert values(run_validation(spark, payloads), "violations") == [
        ["not_object"]
    ] * len(payloads)


def test_timestamp_format_check_is_opt_in(spark):
    payloads = [payload(), payload(timestamp="2025-03-10")]
    assert values(run_validation(spark, payloads), "violations") == [[], []]
    format_checked_df = run_validation(spark, payloads, check_formats=True)
    assert values(format_checked_df, "violations") == [[], ["format:timestamp"]]


def test_validates_against_custom_schema(spark):
    fields = [
        Field("sku", "string", pattern="[A-Z]{3}"),
        Field("stock", "integer", minimum=10),
    ]
    payloads = ['{"sku": "ABC", "stock": 10}', '{"sku": "ABCD", "stock": 9}']
    assert values(run_validation(spark, payloads, fields=fields), "violations") == [
        [],
        ["minimum:stock", "pattern:sku"],
    ]


def test_record_validation_matches_json_payload_validation(spark):
    rows = [
        ("evt-1", 1, "view", "prod-1", 0.0, "now"),
        ("evt--1", 0, "View", "prod-", -1.0, None),
        (None, None, None, None, None, None),
        ("evt-1\n", 2**40, "click", "prod-1\n\n", NAN, ""),
    ]
    types = ("string", "bigint", "string", "string", "double", "string")
    typed_df = make_df(spark, rows, ", ".join(map(" ".join, zip(FIELD_NAMES, types))))
    assert_same_rows(
        validate_records(typed_df), validate_payloads(typed_df, encode_json())
    )


def test_require_valid_raises_with_violated_rule(spark):
    guarded_df = run_validation(spark, [payload(amount=-1)]).select(
        require_valid(F.col("text"))
    )
    with pytest.raises(PySparkException, match="minimum:amount"):
        guarded_df.collect()


def test_accepts_only_full_datetimes_with_timezone(spark):
    expected_instants = {
        "2025-03-10T12:00:00Z": NOON,
        "2025-03-10t12:00:00z": NOON,
        "2025-03-10T04:30:00.0000019999999-07:30": at(microseconds=1),
        "2025-03-10T12:00:00": None,
        "2025-03-10 12:00:00Z": None,
        "2025-03-10T12:00Z": None,
        "2025-03-10T12:00:00+0000": None,
        "2025-03-10T24:00:00Z": None,
        "2025-02-29T12:00:00Z": None,
        "2025-03-10T12:00:00Z\n": None,
    }
    payloads = [payload(timestamp=text) for text in (*expected_instants, None, 5)] + [
        "[]",
        None,
    ]
    checked_df = check_datetimes(
        make_df(spark, [(t,) for t in payloads], "text string"), F.col("text")
    )
    assert {
        row["time_text"]: row["instant"] for row in collect_dicts(checked_df)
    } == expected_instants
