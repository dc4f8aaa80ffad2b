"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    make_document,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, values, write_parquet_file
from tillstream.scratch import materialize
from tillstream.sources.datasets import table_path


def run_stages(spark, docs_df, data_dir):
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df)
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_document(n, generate_text(n, 200), source="abc"[n % 3]) for n in range(120)
    ]
    texts_to_drop = {
        200: "buy now " * 50,
        201: generate_text(1, 200),
        202: generate_text(2, 200) + " and more",
        203: f"{generate_text('leak')} {generate_text('question', 30)}",
    }
    rows = clean_docs + [make_document(*pair) for pair in texts_to_drop.items()]
    docs_df = spark.read.parquet(
        write_parquet_file(table_path(tmp_path, "documents"), rows, DOCUMENT_SCHEMA)
    )
    write_parquet_file(
        table_path(tmp_path, "benchmark"),
        [(0, generate_text("question", 30))],
        BENCHMARK_SCHEMA,
    )

    *filtered_dfs, mixed_df, sharded_df = run_stages(spark, docs_df, str(tmp_path))
    for result_df, remaining_ids in zip(filtered_dfs, ([201, 202, 203], [203], [])):
        assert_same_rows(
            result_df,
            docs_df.filter((docs_df.doc_id < 120) | docs_df.doc_id.isin(remaining_ids)),
        )
    word_counts = Counter()
    for row in collect_dicts(mixed_df):
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert row["text"] in clean_docs[row["doc_id"]][1] and row["n_chars"] == len(
            row["text"]
        )
    assert mixed_df.dtypes == docs_df.dtypes and word_counts == {
        "a": 15_000,
        "b": 6_000,
        "c": 3_000,
    }
    assert_same_rows(sharded_df.select(docs_df.columns), mixed_df)
    assert set(values(sharded_df, "shard")) == set(range(8))

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_empty_corpus_produces_empty_shards(spark, corpus_dirs):
    sharded_df = corpus_pipeline.run(spark, corpus_dirs["empty"])
    assert sharded_df.isEmpty() and sharded_df.columns[-3:] == ["size", "shard", "slot"]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, corpus_dirs, unruly, stage
):
    result_df = stage(spark, unruly, corpus_dirs["odd"])
    assert sorted(result_df.columns) == sorted(unruly.columns)
    rows = collect_dicts(result_df.select("doc_id", "row", "kept"))
    assert {(row["row"], row["kept"]) for row in rows} == {("own row", "own kept")}
    assert {None, 8, 20} <= {row["doc_id"] for row in rows}
