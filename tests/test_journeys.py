"""Compare funnels and cart conversion with a Python reference for every short event sequence."""

from itertools import product

from tests.support import at, make_event, make_df, collect_dicts
from tillstream.operators.carts import cart_outcomes, funnel_by_product

FUNNEL = ("view", "click", "add_to_cart", "purchase")


def steps_reached(journey):
    step_count, last_step_minute = 0, -1
    for minute, event_type in journey:
        if (
            FUNNEL[step_count : step_count + 1] == (event_type,)
            and minute > last_step_minute
        ):
            step_count = step_count + 1
            last_step_minute = minute
    return step_count


def test_funnel_matches_reference_for_all_six_event_sequences_with_and_without_ties(
    spark,
):
    minute_offsets = [(0, 1, 2, 3, 4, 5), (0, 0, 1, 2, 3, 3), (0, 1, 2, 2, 3, 4)]
    journeys = [
        list(zip(minutes, types))
        for minutes in minute_offsets
        for types in product(FUNNEL, repeat=6)
    ]
    rows = [
        make_event(event_type, product_id=str(journey_id), event_ts=at(minutes=minute))
        for journey_id, journey in enumerate(journeys)
        for minute, event_type in journey
    ]
    funnels = collect_dicts(funnel_by_product(make_df(spark, rows)))
    assert {int(row.pop("product_id")): list(row.values()) for row in funnels} == {
        journey_id: [1] * step_count + [0] * (4 - step_count)
        for journey_id, step_count in enumerate(map(steps_reached, journeys))
        if step_count
    }


def test_cart_conversion_window_is_exactly_24_hours_across_date_boundaries(spark):
    timestamps = [
        at(hours=hour, microseconds=micros)
        for hour in (0, 12, 24, 36)
        for micros in (-1, 0, 1)
    ]
    journeys = list(product(timestamps, repeat=3))
    rows = [
        make_event(event_type, user_id=user_id, event_ts=ts)
        for user_id, journey in enumerate(journeys)
        for event_type, ts in zip(("add_to_cart", "purchase", "purchase"), journey)
    ]
    carts = collect_dicts(cart_outcomes(make_df(spark, rows)).orderBy("user_id"))
    assert [cart["converted"] for cart in carts] == [
        any(
            0 <= (purchase_ts - cart_ts).total_seconds() <= 86_400
            for purchase_ts in purchase_timestamps
        )
        for cart_ts, *purchase_timestamps in journeys
    ]
