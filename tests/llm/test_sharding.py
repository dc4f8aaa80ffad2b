"""Tests that shards are balanced by byte size and have contiguous slots."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_corpus_df, documents_with_invalid_ids
from tests.support import assert_same_rows, values
from tillstream.llm import sharding
from tillstream.llm.sharding import assign_shards, plan_shards, write_shards


def make_skewed_texts(count):
    rng = Random(0)
    return [f"{i} " + "é" * int(rng.lognormvariate(3, 1)) for i in range(count)]


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_are_balanced_despite_hot_key(spark):
    texts = (
        make_skewed_texts(3000) * 2
        + ["the same text over and over, in a third of all rows"] * 3000
    )
    sharded_pdf = assign_shards(make_corpus_df(spark, texts), 8).toPandas()
    assert sorted(sharded_pdf.doc_id) == list(range(len(texts)))
    assert_contiguous_slots(sharded_pdf)
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and np.allclose(sizes, sizes.mean(), rtol=0.025)
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [texts[-1]]


def test_oversized_ranges_from_undersampling_are_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 0.05)
    keys_df = spark.range(20_000).selectExpr(
        "shiftleft(id, 30) + 1 key", "1L size", "1L rows"
    )
    plan = plan_shards(keys_df, shards=1, ranges=100, tolerance=0)
    assert np.diff(plan.first_slots, append=20_000).max() <= 3 * 200


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs_df = make_corpus_df(spark, make_skewed_texts(500))
    repartitioned_df = docs_df.repartition(7, F.xxhash64("text"))
    assert_same_rows(
        assign_shards(docs_df, 3, ranges=1),
        assign_shards(repartitioned_df, 3, ranges=1),
    )


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    texts = make_skewed_texts(300)
    write_shards(
        assign_shards(make_corpus_df(spark, texts), 3), str(tmp_path / "shards")
    )
    written_texts = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_texts += [row["text"] for row in rows]
    assert sorted(written_texts) == sorted(texts)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_handles_fewer_rows_than_shards(spark, count):
    sharded_pdf = assign_shards(make_corpus_df(spark, [None] * count), 8).toPandas()
    assert (
        list(sharded_pdf["size"]) == [1] * count
        and sharded_pdf.shard.between(0, 7).all()
    )
    assert_contiguous_slots(sharded_pdf)


def test_assigns_slots_to_edge_case_rows_and_preserves_extra_columns(unruly):
    sharded_df = assign_shards(unruly, 4)
    assert sorted(sharded_df.columns) == sorted(unruly.columns)
    assert set(values(sharded_df, "key")) == {"own key"}
    assert Counter(values(sharded_df, "doc_id")) == Counter(
        row[0] for row in documents_with_invalid_ids()
    )
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())
