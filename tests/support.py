"""Helpers for building test data and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA, STORED_SCHEMA
from tillstream.sources.datasets import SCHEMAS, table_path

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
NAN = float("nan")

# Sentinel value that omits a field from the payload.
ABSENT = object()


def at(**offset):
    return NOON + timedelta(**offset)


def payload(**overrides):
    """Return an event as JSON, applying ``overrides`` to valid defaults."""
    defaults = {
        "event_id": "evt-7",
        "user_id": 5,
        "event_type": "view",
        "product_id": "prod-3",
        "amount": 2.5,
        "timestamp": NOON.isoformat(),
    }
    return json.dumps(
        {k: v for k, v in (defaults | overrides).items() if v is not ABSENT}
    )


def make_message(offset, value=ABSENT, **overrides):
    """Build a Kafka message row. The default value is a valid event with an offset-based ID."""
    value = payload(event_id=f"evt-{offset}") if value is ABSENT else value
    return {
        "msg_key": (5).to_bytes(4),
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": DEFAULT_TOPIC,
        "partition_id": 0,
        "msg_offset": offset,
        "msg_ts": NOON,
        "ts_type": 0,
    } | overrides


def make_event(event_type="view", **overrides):
    """Build a row for the event table."""
    return {
        "event_id": "evt-7",
        "user_id": 5,
        "event_type": event_type,
        "product_id": "prod-3",
        "amount": 2.5,
        "kafka_ts": NOON,
        "event_ts": NOON,
        "ingested_at": NOON,
    } | overrides


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema=STORED_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_messages_df(spark, rows):
    return make_df(spark, rows, MESSAGE_SCHEMA)


def write_parquet_file(path, rows, schema=STORED_SCHEMA):
    """Write one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df, column):
    return df.select(column).toArrow().column(0).to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Compare two Arrow tables or DataFrames, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def _column_types(table):
    def describe_type(dtype):
        if pa.types.is_timestamp(dtype):
            return "instant" if dtype.tz else "wall clock"
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row):
        non_floats = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return non_floats, [
            (repr(v), 0) if v is None or math.isnan(v) else ("", v) for v in floats
        ]

    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
