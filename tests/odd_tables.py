"""A small synthetic dataset of edge cases.

It includes nulls in every nullable column, duplicate rows, ties, timestamps on minute, day and
threshold boundaries, and key skew: one user accounts for a third of the events.
"""

from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random

from tests.payload_cases import CASES
from tests.support import NAN, make_event, make_message, payload
from tillstream.schema import DEFAULT_TOPIC, EVENT_TYPES
from tillstream.settings import DEFAULT_GROUP

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
USERS = [777] * 6 + [-(2**31), -1, 0, 1, 2, 3, 63, 64, 65, 128, 4000, 2**31 - 1]
PRODUCTS = ["prod-1"] * 4 + [
    "prod-2",
    "prod-10",
    "PROD-1",
    " prod-1",
    "",
    "ｐ",
    "😀",
    None,
]
AMOUNTS = [0.0, 0.004, 1.0, 19.99, 19.99, 250.0, 1234.5, NAN]
EVENT_GAPS = [
    timedelta(minutes=m) + t * MICROSECOND
    for m in (0, 1, 10, 30, 60, 1440)
    for t in (-1, 0, 1)
]
KEYS = [None, b"", b"5", b"777", (5).to_bytes(4), (777).to_bytes(4)]
FIRST_OFFSETS = (0, 2**16 - 20, 2**32 - 20)


def stored_events(seed=1, visits=150):
    rng, rows = Random(seed), []
    for _ in range(visits):
        user_id = rng.choice(USERS)
        product_id = rng.choice(PRODUCTS)
        event_ts = BASE_TIME + timedelta(
            days=rng.randrange(27), minutes=rng.choice([0, 700, 1410])
        )
        for event_type in (
            "view",
            "view",
            "click",
            "add_to_cart",
            "purchase",
            "Purchase",
        ):
            event_ts += rng.choice(EVENT_GAPS)
            kafka_ts = event_ts + rng.choice([-1, 1, 1]) * rng.choice(EVENT_GAPS)
            implausible_ts = datetime(1970, 1, 1, tzinfo=UTC) - rng.choice(EVENT_GAPS)
            row = make_event(
                event_type,
                event_id=rng.choice(["", "evt-1\n", *(f"evt-{n}" for n in range(60))]),
                user_id=user_id,
                product_id=product_id if rng.random() < 0.7 else rng.choice(PRODUCTS),
                amount=rng.choice(AMOUNTS),
                kafka_ts=kafka_ts,
                event_ts=rng.choices([event_ts, None, implausible_ts], [20, 1, 1])[0],
                ingested_at=kafka_ts.replace(second=0, microsecond=0)
                + rng.choice(EVENT_GAPS[1::3]),
            )
            rows += [row] * rng.choices([0, 1, 2], [2, 7, 1])[0]
            if rng.random() < 0.05:
                rows.append(row | {"kafka_ts": kafka_ts + timedelta(days=1)})
    return rows + [make_event("purchase", user_id=777)] * 60


def imported_events():
    rng = Random(2)
    timestamp_columns = ("event_ts", "ingested_at")
    return [
        row
        | {
            name: row[name] and row[name].replace(tzinfo=None)
            for name in timestamp_columns
        }
        | {"channel": rng.choice([None, "", "web", "Web", "店"])}
        for row in stored_events(visits=10) + stored_events(seed=2, visits=10)
    ]


def topic_messages():
    rng = Random(3)
    messages = [(case.text, None) for case in CASES.values()] * 2 + [
        (b"\xff\xfe{}", None)
    ]
    for row in rng.sample(stored_events(), 120) * 2:
        fields = {
            name: row[name]
            for name in ("event_id", "user_id", "event_type", "product_id")
        }
        timestamp = row["event_ts"] and row["event_ts"].isoformat()
        text = payload(**fields, amount=row["amount"], timestamp=timestamp)
        messages.append((text, rng.choice([row["kafka_ts"], None])))
    rng.shuffle(messages)

    offsets, rows = list(FIRST_OFFSETS), []
    for i, (value, timestamp) in enumerate(messages):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 2**21], [30, 3, 1])[0]
        default_ts = BASE_TIME + timedelta(days=27, hours=i + rng.randint(-5, 5))
        rows.append(
            make_message(
                offsets[partition],
                value,
                msg_key=rng.choice(KEYS),
                topic=DEFAULT_TOPIC if rng.random() < 0.95 else "audit",
                partition_id=partition,
                msg_ts=timestamp if timestamp and partition == 0 else default_ts,
            )
        )
    late_ts = BASE_TIME + timedelta(days=40)
    return [*rows, make_message(9, msg_key=None, partition_id=7, msg_ts=late_ts)]


def group_offsets():
    rng, commit_ids = Random(4), count()
    messages = topic_messages()
    rows = [(next(commit_ids), "archive", "unknown", 0, 5, BASE_TIME)]
    for group, partitions in (
        (DEFAULT_GROUP, (0, 2)),
        ("billing", (0, 1, 2, 7)),
        ("idle", (1,)),
    ):
        group_messages = [row for row in messages if row["partition_id"] in partitions]
        for message in rng.choices(group_messages, k=30):
            offset = message["msg_offset"] + rng.choice([-1, 0, 1])
            position = (message["topic"], message["partition_id"], offset)
            rows.append((next(commit_ids), group, *position, BASE_TIME))
    rows.append((next(commit_ids), "idle", DEFAULT_TOPIC, 1, 3, BASE_TIME))
    rows.append((next(commit_ids), "billing", DEFAULT_TOPIC, 7, 10, BASE_TIME))
    return rows


def outbox_payloads():
    texts = [
        text for case in CASES.values() for text in (payload(), case.text, payload())
    ]
    return [(2 * i + 1, i // 3, text) for i, text in enumerate(texts)]


def event_drafts():
    rng, rows = Random(5), []
    valid_fields = {"event_no": 0, "user_id": 2**32 - 1, "product_no": 12}
    overrides = [
        {},
        {"event_no": -1},
        {"product_no": -1},
        {"user_id": 0},
        {"user_id": 2**32},
    ]
    overrides += [
        {"event_type": "View"},
        *({"raw_amount": a} for a in (NAN, float("inf"), -0.006)),
    ]
    overrides += [
        {name: None}
        for name in (*valid_fields, "event_type", "raw_amount", "occurred_at")
    ]
    for step in range(5):
        for run_id, override in enumerate(overrides):
            draft = valid_fields | {
                "draft_id": len(rows) * 3,
                "run_id": run_id,
                "event_type": rng.choice(EVENT_TYPES),
                "raw_amount": rng.choice([0.125, 0.375, -0.004, 19.987, 12345678.9]),
                "occurred_at": BASE_TIME + rng.choice(EVENT_GAPS),
            }
            rows.append(draft | override if step == run_id % 4 else draft)
    return rows


def table_commits():
    operations = ("append", "append", "compact", "vacuum")
    return [
        (v, BASE_TIME + timedelta(days=v), operations[v % 4])
        for v in range(28)
        if v != 5
    ]


def _file_path(index):
    return ("", "", "", "day=1/", "_tmp/", "a/.", "a_")[
        index % 7
    ] + f"part-{index}.parquet"


def commit_files():
    rng, versions = Random(6), [*range(26), 40]
    sizes = [-1, 0, 1, 5_000, 2**25, 2**26 - 1, 2**26, 2**26 + 1, 2**27 - 1, 2**27]
    return [
        (
            version,
            _file_path(n),
            action_index % 2 == 0,
            rng.choice(sizes),
            rng.choice([None, 0, 70]),
        )
        for n in range(150)
        for action_index, version in enumerate(
            sorted(rng.sample(versions, rng.randint(1, 3)))
        )
    ]


def folder_files():
    rng = Random(7)
    cutoff = BASE_TIME + timedelta(days=21)
    return [
        (_file_path(n), rng.randrange(3), cutoff + rng.choice([-1, 0, 1]) * MICROSECOND)
        for n in range(20, 200)
    ]


EDGE_CASE_TABLES = {
    builder.__name__: builder
    for builder in (
        topic_messages,
        group_offsets,
        outbox_payloads,
        event_drafts,
        stored_events,
        imported_events,
        table_commits,
        commit_files,
        folder_files,
    )
}
