"""Tests for Bloom filter cascades and URL rules. All hosts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import PAGE_SCHEMA
from tests.support import make_df, collect_dicts
from tillstream.llm import bloom_cascade
from tillstream.llm.bloom_cascade import cascade_contains, build_cascade, fingerprint
from tillstream.llm.url_filter import apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"


def keys(ids_df):
    return ids_df.select("id", fingerprint(F.col("id").cast("string")).alias("key"))


def test_cascade_is_exact_over_universe_despite_per_level_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_cascade, "_LATER_ERROR_RATE", 0.1)
    universe_df = keys(spark.range(50_000))
    levels = build_cascade(
        keys(spark.range(0, 60_000, 7)), universe_df.union(universe_df)
    )
    table = universe_df.toArrow()
    is_member = cascade_contains(levels, table["key"].combine_chunks())
    assert len(levels) > 3 and (is_member == (table["id"].to_numpy() % 7 == 0)).all()


def test_raises_when_cascade_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="100 bytes"):
        build_cascade(keys(spark.range(1000)), keys(spark.range(10)), max_bytes=100)


def test_verdicts_match_brute_force_rule_evaluation(spark):
    rng = Random(0)

    def generate_address(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "net"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_address(3, 2), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    addresses = [generate_address(4, 3) for _ in range(3000)]
    pages_df = make_df(
        spark, enumerate(f"x://{h.upper()}{p}?/x" for h, p in addresses), PAGE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df.repartition(3), make_df(spark, rules, RULE_SCHEMA)
    )
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row in collect_dicts(result_df):
        host, path = addresses[row["page_id"]]
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(None, "allow")
        )[-2:]


def test_handles_edge_case_rules_and_pages(spark):
    rules = [("Shop.Test", None, "block"), (None, "/", "block"), ("test", "/", None)]
    rows = [(1, "x://shop.test"), (1, "x://shop.test"), (None, "x://test/"), (2, None)]
    pages_df = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    result_df = apply_url_rules(pages_df, make_df(spark, rules, RULE_SCHEMA)).drop(
        "host", "path"
    )
    blocked_row = (1, "shop.test", "block")
    assert result_df.collect() == [
        blocked_row,
        blocked_row,
        (None, None, "allow"),
        (2, None, "allow"),
    ]


def test_applies_default_verdict_when_rules_are_empty(spark):
    pages_df = make_df(spark, [(1, "x://shop.test/")], PAGE_SCHEMA)
    [row] = collect_dicts(
        apply_url_rules(pages_df, make_df(spark, [], RULE_SCHEMA), unlisted="block")
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
