"""Synthetic payloads and their expected validation results. Most are intentionally invalid."""

from typing import NamedTuple

from tests.support import ABSENT, NAN, payload

FIELD_NAMES = ("event_id", "user_id", "event_type", "product_id", "amount", "timestamp")
NOT_OBJECT = ["not_object"]


class PayloadCase(NamedTuple):
    text: str | None
    violations: list[str]
    drop_reasons: list[str]


def payload_with_literals(**literals):
    """Build a payload with the given fields set to raw JSON literals."""
    text = payload(**{name: f"<{name}>" for name in literals})
    for name, literal in literals.items():
        text = text.replace(f'"<{name}>"', literal)
    return text


CASES = {
    "valid": PayloadCase(payload(), [], []),
    "without spaces": PayloadCase(
        payload().replace(": ", ":").replace(", ", ","), [], []
    ),
    "padded": PayloadCase(f" \n{payload()}\t", [], []),
    "reordered": PayloadCase('{"amount": 2.5, ' + payload(amount=ABSENT)[1:], [], []),
    "escaped type": PayloadCase(
        payload_with_literals(event_type=r'"\u0076iew"'), [], []
    ),
    "escaped key": PayloadCase(payload().replace("amount", r"\u0061mount"), [], []),
    "zero amount": PayloadCase(payload(amount=0), [], []),
    "minus zero amount": PayloadCase(payload_with_literals(amount="-0.0"), [], []),
    "amount with exponent": PayloadCase(payload_with_literals(amount="1.5e2"), [], []),
    "unreadable time": PayloadCase(payload(timestamp="soon"), [], []),
    "impossible date": PayloadCase(payload(timestamp="2025-02-30T00:00:00Z"), [], []),
    "other zone": PayloadCase(
        payload(timestamp="2025-03-10T17:30:00.123456789+05:30"), [], []
    ),
    "no zone": PayloadCase(payload(timestamp="2025-03-10 12:00:00"), [], []),
    "no clock": PayloadCase(payload(timestamp="2025-03-10"), [], []),
    "id with final line feed": PayloadCase(payload(event_id="evt-7\n"), [], []),
    "largest stored user": PayloadCase(payload(user_id=2**31 - 1), [], []),
    "user above 31 bits": PayloadCase(payload(user_id=2**31), [], ["user_id"]),
    "user above 32 bits": PayloadCase(payload(user_id=2**32), [], ["user_id"]),
    "user above 64 bits": PayloadCase(payload(user_id=2**70), [], ["user_id"]),
    "user with zero fraction": PayloadCase(payload(user_id=5.0), [], ["user_id"]),
    "user with fraction": PayloadCase(
        payload(user_id=1.5), ["type:user_id"], ["user_id"]
    ),
    "user below one": PayloadCase(
        payload(user_id=0.5), ["minimum:user_id", "type:user_id"], ["user_id"]
    ),
    "user zero": PayloadCase(payload(user_id=0), ["minimum:user_id"], []),
    "negative user": PayloadCase(payload(user_id=-(2**31)), ["minimum:user_id"], []),
    "quoted user": PayloadCase(payload(user_id="5"), ["type:user_id"], ["user_id"]),
    "boolean user": PayloadCase(payload(user_id=True), ["type:user_id"], ["user_id"]),
    "nested user": PayloadCase(
        payload(user_id={"amount": [1]}), ["type:user_id"], ["user_id"]
    ),
    "null user": PayloadCase(payload(user_id=None), ["type:user_id"], ["user_id"]),
    "unknown type": PayloadCase(
        payload(event_type="refund"), ["enum:event_type"], ["event_type"]
    ),
    "capitalised type": PayloadCase(
        payload(event_type="View"), ["enum:event_type"], ["event_type"]
    ),
    "padded type": PayloadCase(
        payload(event_type="view "), ["enum:event_type"], ["event_type"]
    ),
    "null type": PayloadCase(
        payload(event_type=None), ["enum:event_type", "type:event_type"], ["event_type"]
    ),
    "negative amount": PayloadCase(
        payload(amount=-0.01), ["minimum:amount"], ["amount"]
    ),
    "quoted amount": PayloadCase(payload(amount="2.5"), ["type:amount"], ["amount"]),
    "quoted NaN": PayloadCase(payload(amount="NaN"), ["type:amount"], ["amount"]),
    "bare NaN": PayloadCase(payload(amount=NAN), NOT_OBJECT, []),
    "no event id": PayloadCase(
        payload(event_id=ABSENT), ["required:event_id"], ["event_id"]
    ),
    "id off its pattern": PayloadCase(
        payload(event_id="order-7"), ["pattern:event_id"], []
    ),
    "empty id": PayloadCase(payload(event_id=""), ["pattern:event_id"], []),
    "id with other digits": PayloadCase(
        payload_with_literals(event_id='"evt-٧"'), ["pattern:event_id"], []
    ),
    "id with final return": PayloadCase(
        payload(event_id="evt-7\r"), ["pattern:event_id"], []
    ),
    "id with punctuation": PayloadCase(
        payload(event_id="a: 1, {b}"), ["pattern:event_id"], []
    ),
    "id with a quote": PayloadCase(
        payload(product_id='prod-"3'), ["pattern:product_id"], []
    ),
    "numeric id": PayloadCase(payload(event_id=7), ["type:event_id"], []),
    "no product": PayloadCase(payload(product_id=ABSENT), ["required:product_id"], []),
    "null product": PayloadCase(payload(product_id=None), ["type:product_id"], []),
    "no time": PayloadCase(payload(timestamp=ABSENT), ["required:timestamp"], []),
    "numeric time": PayloadCase(payload(timestamp=2025), ["type:timestamp"], []),
    "extra field": PayloadCase(
        payload(coupon={"user_id": "x" * 30_000}), ["extra_field"], []
    ),
    "renamed field": PayloadCase(
        payload().replace("user_id", "User_Id"),
        ["extra_field", "required:user_id"],
        ["user_id"],
    ),
    "several faults": PayloadCase(
        payload(user_id="5", product_id="", amount=-1),
        ["minimum:amount", "pattern:product_id", "type:user_id"],
        ["user_id", "amount"],
    ),
    "empty object": PayloadCase(
        "{}",
        sorted(f"required:{name}" for name in FIELD_NAMES),
        ["event_id", "user_id", "event_type", "amount"],
    ),
    "null": PayloadCase(None, NOT_OBJECT, NOT_OBJECT),
    "empty": PayloadCase("", NOT_OBJECT, NOT_OBJECT),
    "plain text": PayloadCase("heartbeat", NOT_OBJECT, NOT_OBJECT),
    "number": PayloadCase("42", NOT_OBJECT, NOT_OBJECT),
    "JSON null": PayloadCase("null", NOT_OBJECT, NOT_OBJECT),
    "array": PayloadCase(f"[{payload()}]", NOT_OBJECT, NOT_OBJECT),
    "encoded twice": PayloadCase(
        '"{}"'.format(payload().replace('"', r"\"")), NOT_OBJECT, NOT_OBJECT
    ),
    "cut in a string": PayloadCase(payload()[:-9], NOT_OBJECT, NOT_OBJECT),
    "cut in a nested value": PayloadCase(
        payload(timestamp={"day": 10})[:-4], NOT_OBJECT, NOT_OBJECT
    ),
    "without its last brace": PayloadCase(payload()[:-1], NOT_OBJECT, NOT_OBJECT),
    "single quotes": PayloadCase(payload().replace('"', "'"), NOT_OBJECT, NOT_OBJECT),
    "leading zero": PayloadCase(
        payload_with_literals(user_id="05"), NOT_OBJECT, NOT_OBJECT
    ),
}
