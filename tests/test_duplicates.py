"""Tests for event ID collisions between distinct events. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, at, make_event, make_df
from tillstream.operators import duplicates
from tillstream.operators.duplicates import id_collisions


def test_unskewed_ids_use_one_shuffle_and_one_sort(spark, capsys):
    id_collisions(make_df(spark, [make_event(), make_event(user_id=6)])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort") == 1


@pytest.mark.parametrize(
    "piece_rows", [1, 4, 10_000], ids=["all hot", "some hot", "none hot"]
)
def test_skew_does_not_affect_counts_of_nulls_nans_zeros_and_duplicates(
    spark, monkeypatch, piece_rows
):
    monkeypatch.setattr("tillstream.operators.skew.PIECE_ROWS", piece_rows)
    nulls = dict.fromkeys(["user_id", "event_type", "product_id", "amount", "event_ts"])
    overrides = {
        "redelivered": [{}, {}, {"kafka_ts": at(hours=1)}],
        "nulls": [nulls, nulls],
        "amounts": [{"amount": amount} for amount in (NAN, 0.0, None, -0.0, NAN)],
        "zeros": [
            {"amount": 0.0},
            {"amount": -0.0, "event_ts": at(days=1)},
            {"amount": -0.0},
        ],
        "nobody": [nulls, {"user_id": None}],
        "": [{}, {"product_id": ""}, {"product_id": None}, {"event_type": "click"}],
        None: [{"user_id": user} for user in (None, 5, -1, 5, None)],
    }
    rows = [
        make_event(event_id=event_id, **fields)
        for event_id in overrides
        for fields in overrides[event_id]
    ]
    assert sorted(
        map(tuple, id_collisions(make_df(spark, rows)).collect()), key=str
    ) == [
        ("", 4, 4, 1),
        ("amounts", 3, 5, 1),
        ("nobody", 2, 2, 0),
        ("zeros", 2, 3, 1),
        (None, 3, 5, 2),
    ]


def test_empty_input_has_no_collisions(spark):
    assert id_collisions(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("hot_id", ["evt-7", None])
def test_hot_id_rows_are_not_sorted_in_single_task(spark, monkeypatch, hot_id):
    row_id = F.col("id")
    sorted_row_counts = []
    count_in_order = duplicates._count_in_order
    event_id = F.when(row_id % 5 == 0, hot_id).otherwise(row_id.cast("string"))
    replicated_df = spark.range(200_000).crossJoin(make_df(spark, [make_event()]))
    events_df = replicated_df.withColumns(
        {"event_id": event_id, "amount": row_id.cast("double")}
    )

    def count_in_order_spy(df):
        sorted_row_counts.append(df.count())
        return count_in_order(df)

    monkeypatch.setattr(duplicates, "_count_in_order", count_in_order_spy)
    assert id_collisions(events_df).collect() == [(hot_id, 40_000, 40_000, 1)]
    assert sorted_row_counts == [160_000]
