"""Tests for PageRank and connected components against reference solutions."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.support import make_df, collect_dicts, run_sql
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.plans.behaviour import product_rank
from tillstream.plans.behaviour_sql import BROWSING_STEPS
from tillstream.scratch import materialize


def reference_page_rank(nodes, edges):
    """Solve for the PageRank stationary distribution using a dense transition matrix."""
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0), np.ones(num_nodes)
    )
    return dict(zip(nodes, scores / scores.sum()))


def l1_error(scores_df, expected):
    scores = dict(scores_df.collect())
    assert scores.keys() == expected.keys()
    return sum(abs(scores[node] - expected[node]) for node in expected)


@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_product_rank_converges_to_stationary_distribution(spark, data_dirs, data):
    transitions = run_sql(data_dirs[data], BROWSING_STEPS).to_pylist()
    edges = [
        (row["source"], row["target"], 1)
        for row in transitions
        if row["source"] is not None
    ]
    expected = reference_page_rank(
        sorted({row["target"] for row in transitions}), edges
    )
    assert l1_error(product_rank(spark, data_dirs[data]), expected) < 1e-9


def test_page_rank_handles_hub_cycle_and_dangling_nodes_without_broadcast(
    spark, hot_keys
):
    nodes = list(range(40))
    edges = [(spoke, 0, 1) for spoke in range(4, 30)]
    edges += [(0, spoke, spoke) for spoke in range(1, 35)]
    edges += [(1, 2, 1), (2, 3, 1), (3, 1, 1)]
    scores_df = page_rank(
        make_df(spark, [(node,) for node in nodes], "node int"),
        make_df(spark, edges, "source int, target int, weight int"),
    )
    assert l1_error(scores_df, reference_page_rank(nodes, edges)) < 1e-9


def test_page_rank_never_broadcasts_scores(spark, monkeypatch, capsys):
    def explain_and_materialize(df, folder=None):
        # Execute first so the plan shows the join strategies that AQE chose at runtime.
        df.collect()
        df.explain("formatted")
        return materialize(df, folder)

    monkeypatch.setattr(
        "tillstream.operators.graphs.materialize", explain_and_materialize
    )
    nodes = [0, 1, 2, 3]
    edges = [(0, 1, 1), (0, 2, 3), (1, 2, 1)]
    scores_df = page_rank(
        make_df(spark, [(node,) for node in nodes], "node int"),
        make_df(spark, edges, "source int, target int, weight int"),
    )
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert not re.findall(r"BroadcastExchange\nInput .*\bx\d*#", plans)
    assert l1_error(scores_df, reference_page_rank(nodes, edges)) < 1e-9


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, request, salted
):
    if salted:
        request.getfixturevalue("hot_keys")
    nodes = Random(0).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    isolated_nodes = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    actual_df = connected_components(
        make_df(spark, [(node,) for node in nodes], "node int"),
        make_df(spark, edges, "source int, target int"),
    )
    expected_components = [chain, star, *([node] for node in isolated_nodes)]
    assert sorted(
        (row["node"], row["component"]) for row in collect_dicts(actual_df)
    ) == sorted(
        (node, min(component))
        for component in expected_components
        for node in component
    )
