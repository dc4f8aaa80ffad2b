"""Tests for product families: parity with brute force and scaling with high-volume buyers."""

from itertools import combinations
from random import Random

import pytest

from tests.support import make_event, make_df
from tillstream.operators import families
from tillstream.operators.baskets import Baskets


def compute_families(spark, buyers):
    rows = [
        make_event("purchase", user_id=user, product_id=p)
        for p in buyers
        for user in buyers[p]
    ]
    families_df = families.product_families(Baskets(make_df(spark, rows)))
    return dict(families_df.select("product_id", "group_id").collect())


def reference_families(buyers, overlap_denominator=10):
    labels = {product: product for product in buyers}
    for a, b in combinations(buyers, 2):
        overlap = len(buyers[a] & buyers[b])
        is_linked = overlap >= 2 and overlap_denominator * overlap >= max(
            len(buyers[a]), len(buyers[b])
        )
        if is_linked and labels[a] != labels[b]:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                product: low if label == high else label
                for product, label in labels.items()
            }
    return labels


def test_families_match_reference_with_skewed_buyers(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(families, "HEAVY_BASKET", 3)
    rng, users = Random(0), range(-5, 1500)
    weights = [1 / (rank + 3) ** 0.55 for rank in range(len(users))]
    sizes = rng.choices([1, 2, 4, 8, 15, 25, 45], k=300)
    buyers = {
        f"prod-{n}": set(rng.choices(users, weights, k=k)) for n, k in enumerate(sizes)
    }
    expected = reference_families(buyers)
    assert (
        compute_families(spark, buyers) == expected
        and 50 < len(set(expected.values())) < 250
    )


@pytest.mark.parametrize("accounts", [2, 3])
def test_pair_count_stays_linear_when_accounts_buy_every_product(
    spark, monkeypatch, accounts
):
    pair_counts = []
    pair_by_buyer = families.pair_by_buyer

    def pair_by_buyer_spy(*args):
        pair_counts.append((pairs_df := pair_by_buyer(*args)).count())
        return pairs_df

    monkeypatch.setattr(families, "pair_by_buyer", pair_by_buyer_spy)
    regular_buyers = {
        n: range(100 * (n // 2 + 1), 100 * (n // 2 + 1) + n % 35) for n in range(1000)
    }
    buyers = {
        f"prod-{n}": {*range(accounts), *user_ids}
        for n, user_ids in regular_buyers.items()
    }
    assert compute_families(spark, buyers) == reference_families(buyers)
    assert sum(pair_counts) <= sum(map(len, buyers.values()))
