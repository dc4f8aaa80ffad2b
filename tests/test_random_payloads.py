"""Compare strict and lenient validation with a Python reference on thousands of fuzzed payloads."""

import json
import re
from random import Random

import pytest

from tests.support import make_message, make_messages_df, payload, collect_dicts, values
from tillstream.operators.cleaning import rejected_messages
from tillstream.operators.consuming import inspect_messages
from tillstream.operators.quality import validate_strict_and_lenient
from tillstream.schema import EVENT_TYPES

NUMBERS = "0 -0 1 -1 1.0 0.5 1e2 1E-2 -1e-400 1e30 2147483648 -2147483649 4294967296 NaN".split()
NUMBERS += ["1" * 45, "0." + "0" * 50 + "1", "7." + "0" * 30]
STRINGS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1",
    "view",
    "purchase",
    "evt-",
    "evt-01",
    "prod-9\n",
    "é😀",
]
OTHERS = [
    "null",
    "true",
    "[]",
    "{}",
    '[1, {"amount": -1}]',
    '{"user_id": [[]], "event_id": 1}',
]
MALFORMED = ["01", "1.", ".5", "+1", "nul", "'a'", r'"\x"', '"\t"', "[1,]", "{", ""]
LITERALS = [*NUMBERS, *map(json.dumps, STRINGS), *OTHERS] * 3 + MALFORMED
VALID_FIELD_LITERALS = {
    name: json.dumps(value) for name, value in json.loads(payload()).items()
}


def make_fuzzed_payload(rng):
    fields = dict(VALID_FIELD_LITERALS)
    for name in rng.sample(
        [*VALID_FIELD_LITERALS, "note", "", "Amount"], rng.randint(1, 3)
    ):
        fields[name] = rng.choice([*LITERALS, *[None] * 10])
    colon, comma = rng.choice(
        [(": ", ", "), (": ", ", "), (":", ","), (" :\t", "\r\n,")]
    )
    encoded_fields = [
        f'"{name}"{colon}{value}' for name, value in fields.items() if value is not None
    ]
    if rng.random() < 0.3:
        rng.shuffle(encoded_fields)
    text = "{" + comma.join(encoded_fields) + "}"
    return text[: rng.randrange(len(text))] if rng.random() < 0.05 else text


def try_parse_json(text, allow_nan):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=None if allow_nan else reject_constant)
    except ValueError:
        return None


def is_number(value):
    return type(value) in (int, float)


def violations(text):
    parsed = try_parse_json(text, allow_nan=False)
    if parsed is None:
        return ["not_object"]
    codes = {f"required:{name}" for name in VALID_FIELD_LITERALS if name not in parsed}
    for name, value in parsed.items():
        if name not in VALID_FIELD_LITERALS:
            codes.add("extra_field")
        elif name in ("user_id", "amount"):
            if not is_number(value) or (name == "user_id" and value % 1):
                codes.add(f"type:{name}")
            if is_number(value) and value < (1 if name == "user_id" else 0):
                codes.add(f"minimum:{name}")
        elif not isinstance(value, str):
            codes.add(f"type:{name}")
        elif prefix := {"event_id": "evt-", "product_id": "prod-"}.get(name):
            if not re.search(f"^{prefix}[0-9]+$", value):
                codes.add(f"pattern:{name}")
        if name == "event_type" and value not in EVENT_TYPES:
            codes.add("enum:event_type")
    return sorted(codes)


def drop_reasons(text):
    parsed = try_parse_json(text, allow_nan=True)
    if parsed is None:
        return ["not_object"]
    user_id = parsed.get("user_id")
    amount = parsed.get("amount")
    checks = {
        "event_id": parsed.get("event_id") is not None,
        "user_id": type(user_id) is int and -(2**31) <= user_id < 2**31,
        "event_type": parsed.get("event_type") in EVENT_TYPES,
        "amount": is_number(amount) and not amount < 0,
    }
    return [name for name, passed in checks.items() if not passed]


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    return [make_fuzzed_payload(rng) for _ in range(20_000)]


@pytest.fixture(scope="module")
def messages(spark, texts):
    return make_messages_df(
        spark, [make_message(offset, text) for offset, text in enumerate(texts)]
    )


def test_strict_validation_matches_reference(messages, texts):
    actual_violations = values(
        validate_strict_and_lenient(messages).orderBy("msg_offset"), "violations"
    )
    for text, codes in zip(texts, actual_violations, strict=True):
        assert codes == violations(text), text


def test_lenient_validation_matches_reference(messages, texts):
    reasons_by_offset = {
        row["msg_offset"]: row["reasons"]
        for row in collect_dicts(rejected_messages(messages))
    }
    for offset, text in enumerate(texts):
        assert reasons_by_offset.get(offset, []) == drop_reasons(text), text


def test_inspection_status_matches_reference(messages, texts):
    actual_statuses = values(inspect_messages(messages).orderBy("msg_offset"), "status")
    for text, status in zip(texts, actual_statuses, strict=True):
        assert status == (
            "bad_json" if try_parse_json(text, allow_nan=True) is None else "json"
        ), text
