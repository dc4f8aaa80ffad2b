"""Allow or block pages by host and path rules, without joining pages to rules.

A URL's lookup keys are its candidate rules: every host suffix combined with every path prefix.
One Bloom filter cascade, built over the keys of all pages, gives an exact membership test for the
rule list, and a second identifies the blocking rules. Pages are then evaluated without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bloom_cascade import cascade_contains, build_cascade, fingerprint
from tillstream.llm.words import run_starts

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, unlisted: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block") columns. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host. A rule listed with both verdicts blocks. A
    null rule path matches every path; rules without a host or verdict are ignored.

    Unmatched pages get a null ``rule`` and the default verdict ``unlisted``. So do pages whose
    ``url`` is null or lacks "://"; their host and path are empty. Each row is evaluated
    independently, regardless of its id, other columns or URL length.
    """
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    host_depths, path_lengths = valid_rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    valid_rules = valid_rules.withColumn("key", _rule_key(F.struct("host", "path")))

    url = F.coalesce("url", F.lit(""))
    keyed_pages = (
        pages.select(
            "page_id",
            _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn("possible", _candidate_rules(host_depths, path_lengths))
        .withColumn("keys", F.transform("possible", _rule_key))
    )
    rule_cascade = build_cascade(
        valid_rules, keyed_pages.select(F.explode("keys").alias("key"))
    )
    block_cascade = build_cascade(
        valid_rules.filter(F.col("verdict") == "block"), valid_rules
    )
    cascades = pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))

    @F.arrow_udf("place int, blocks boolean")
    def find_first_match(keys: pa.Array) -> pa.Array:
        return _first_matching_rule(keys, *cascades.value)

    matched_rule = F.get("possible", F.col("found.place"))
    verdict = F.when(F.col("found.blocks"), "block").when(
        matched_rule.isNotNull(), "allow"
    )
    return keyed_pages.withColumn("found", find_first_match("keys")).select(
        "page_id",
        "host",
        "path",
        F.concat(matched_rule["host"], matched_rule["path"]).alias("rule"),
        verdict.otherwise(unlisted).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _rule_key(rule: Column) -> Column:
    return fingerprint(F.concat_ws("?", rule["host"], rule["path"]))


def _candidate_rules(host_depths: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Build candidate rules for the given host depths and path lengths, in precedence order."""

    def to_sorted_array(values: Sequence[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def build_rule(host: Column, path: Column) -> Column:
        sort_key = (F.length(host) + F.length(path)).alias("length"), F.length(
            host
        ).alias("tie")
        return F.struct(*sort_key, host.alias("host"), path.alias("path"))

    def get_host_suffix(depth: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -depth)

    hosts = F.array_distinct(F.transform(to_sorted_array(host_depths), get_host_suffix))
    paths = F.array_distinct(
        F.transform(to_sorted_array(path_lengths), lambda n: F.left("path", n))
    )
    rules = F.transform(
        hosts, lambda host: F.transform(paths, lambda path: build_rule(host, path))
    )
    return F.sort_array(F.flatten(rules), asc=False)


def _first_matching_rule(
    keys: pa.ListArray, rule_cascade: list, block_cascade: list
) -> pa.StructArray:
    """Return the index of each page's first matching key (-1 if none) and whether it blocks."""
    flat_keys = keys.flatten()
    counts = pc.list_value_length(keys).to_numpy()
    hits = np.flatnonzero(cascade_contains(rule_cascade, flat_keys))
    pages, first_hit = np.unique(
        np.repeat(np.arange(len(keys)), counts)[hits], return_index=True
    )
    match_index = np.full(len(keys), -1, np.int32)
    is_blocked = np.zeros(len(keys), bool)
    match_index[pages] = hits[first_hit] - run_starts(counts)[pages]
    is_blocked[pages] = cascade_contains(block_cascade, flat_keys.take(hits[first_hit]))
    return pa.StructArray.from_arrays([match_index, is_blocked], ["place", "blocks"])
