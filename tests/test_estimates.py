"""Tests that compare sketches with exact results and evaluate models on held-out events."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from tests.odd_tables import stored_events
from tests.support import make_event, make_df, collect_dicts, run_sql, values
from tillstream.models.conversion import score_carts
from tillstream.models.forecast import forecast_next_week
from tillstream.models.segments import ACTIVITY_COLUMNS, segment_users
from tillstream.plans import estimates, estimates_sql, live, live_sql
from tillstream.plans.estimates import CUTOFF


@pytest.mark.parametrize("data", ["odd", "empty", "large"])
@pytest.mark.parametrize(
    ("query", "exact_sql", "keys"),
    [
        (
            estimates.approx_unique_users,
            estimates_sql.EXACT_USERS_BY_PERIOD,
            ["grain", "period_start"],
        ),
        (live.stream_approx_unique_users, live_sql.EXACT_HOURLY_USERS, ["hour_start"]),
    ],
    ids=["stored", "streamed"],
)
def test_user_estimates_are_within_five_percent(
    spark, data_dirs, data, query, exact_sql, keys
):
    actual = collect_dicts(query(spark, data_dirs[data]).orderBy(*keys))
    expected = run_sql(data_dirs[data], exact_sql).sort_by(
        [(key, "ascending") for key in keys]
    )
    for row, expected_row in zip(actual, expected.to_pylist(), strict=True):
        estimate = row.pop("approx_users")
        exact_count = expected_row.pop("users")
        assert row == expected_row
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


@pytest.mark.parametrize("data", ["odd", "empty", "large"])
def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dirs, data):
    days = run_sql(data_dirs[data], estimates_sql.SORTED_AMOUNTS_BY_DAY).to_pylist()
    amounts_by_day = {day["event_day"]: day["amounts"] for day in days}
    actual = collect_dicts(estimates.approx_amount_quantiles(spark, data_dirs[data]))
    assert len(actual) == 6 * len(amounts_by_day)
    for row in actual:
        amounts = amounts_by_day[row["event_day"]]
        amount = row["approx_amount"]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.005 * len(amounts) + 1
        assert row["purchases"] == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row["pct"] * len(amounts) / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("data", ["sample", "large"])
def test_segments_are_compact_and_users_match_nearest_centroid(spark, data_dirs, data):
    users = estimates.user_segments(spark, data_dirs[data]).toArrow().to_pandas()
    features = np.log1p(users[list(ACTIVITY_COLUMNS)].to_numpy())
    labels = users["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 4


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_low_cardinality_input_yields_one_segment_per_activity_profile(spark, kinds):
    rows = [
        make_event(user_id=user)
        for user in range(500)
        for _ in range(max(1, kinds - user))
    ]
    assert set(values(segment_users(make_df(spark, rows)), "segment")) == set(
        range(kinds)
    )


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, data_dirs):
    carts = (
        estimates.cart_conversion_model(spark, data_dirs["large"]).toArrow().to_pandas()
    )
    converted = carts["converted"]
    probability = carts["probability"]
    u_statistic = (
        probability.rank()[converted].sum()
        - converted.sum() * (converted.sum() + 1) / 2
    )
    assert probability.between(0, 1).all()
    assert u_statistic / (converted.sum() * (~converted).sum()) >= 0.62
    assert abs(probability.mean() - converted.mean()) <= 0.08


def test_cart_score_has_no_target_leakage(spark):
    cart_ts = CUTOFF + timedelta(hours=1)
    history = [
        row for row in stored_events() if row["event_ts"] and row["event_ts"] < CUTOFF
    ]
    history.append(make_event("add_to_cart", event_ts=cart_ts))
    [abandoned_cart], [converted_cart] = (
        collect_dicts(
            score_carts(make_df(spark, rows), CUTOFF, CUTOFF + timedelta(days=1))
        )
        for rows in (history, [*history, make_event("purchase", event_ts=cart_ts)])
    )
    assert converted_cart["converted"] and not abandoned_cart["converted"]
    assert converted_cart["probability"] == pytest.approx(abandoned_cart["probability"])


def test_forecast_outperforms_flat_baseline(spark, data_dirs):
    predictions = (
        estimates.traffic_forecast(spark, data_dirs["large"]).toArrow().to_pandas()
    )
    mae = (
        predictions[["forecast", "baseline"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert (predictions["forecast"] >= 0).all()
    assert mae["forecast"] <= 0.6 * mae["baseline"]


def test_forecast_ignores_events_in_forecast_window(spark):
    baseline_df, spike_df = (
        forecast_next_week(
            make_df(
                spark, stored_events() + [make_event(event_ts=CUTOFF)] * spike_size
            ),
            CUTOFF,
        )
        for spike_size in (0, 500)
    )
    assert sorted(values(spike_df, "forecast")) == pytest.approx(
        sorted(values(baseline_df, "forecast"))
    )


@pytest.mark.parametrize("data", ["odd", "empty", "large"])
def test_recommendations_are_complete_unseen_and_outperform_popularity_baseline(
    spark, data_dirs, data
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for row in run_sql(data_dirs[data], estimates_sql.PRODUCT_INTERACTIONS).to_pylist():
        (history if row["in_history"] else holdout)[row["user_id"]].add(
            row["product_id"]
        )
    for row in collect_dicts(
        estimates.product_recommendations(spark, data_dirs[data]).orderBy("place")
    ):
        recommended[row["user_id"]].append(row["product_id"])
        assert row["place"] == len(recommended[row["user_id"]])

    popularity = Counter(product for seen in history.values() for product in seen)
    assert recommended.keys() <= history.keys()
    for user, seen in history.items():
        unseen = {
            product for product in recommended[user] if product in popularity
        } - seen
        assert (
            len(unseen)
            == len(recommended[user])
            == min(10, len(popularity) - len(seen))
        )

    if data == "large":
        ranking = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = {
            u: list(islice((p for p in ranking if p not in history[u]), 10))
            for u in history
        }
        hits, baseline_hits = (
            sum(not holdout[user].isdisjoint(predictions[user]) for user in history)
            for predictions in (recommended, baseline)
        )
        assert hits >= 1.25 * baseline_hits
