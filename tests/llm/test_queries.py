"""Tests comparing corpus queries with reference SQL on sample, edge-case and empty datasets."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tillstream.llm import queries, queries_sql
from tillstream.llm.subwords import Subwords, read_ranks
from tillstream.llm.words import Words
from tillstream.scratch import materialize
from tillstream.sources.datasets import table_path

ALL_DOC_IDS_SQL = "SELECT doc_id FROM documents"

REFERENCE_SQL = {
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.repeated_lines_removed: ALL_DOC_IDS_SQL,
    queries.shard_assignments: queries_sql.RECORD_CHECKSUMS,
    queries.predicted_languages: ALL_DOC_IDS_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.personal_data_spans: ALL_DOC_IDS_SQL,
    queries.repetition_verdicts: queries_sql.REPETITION_COUNTS,
    queries.source_mix: queries_sql.SOURCE_SIZES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_leaks: ALL_DOC_IDS_SQL,
}


def checksum(text):
    return zlib.crc32(text.encode())


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.create_function("crc32", checksum, ["VARCHAR"], "BIGINT")
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def result(spark, corpus_dirs):
    """Run all queries for a dataset concurrently, since small queries spend most time waiting."""
    futures = {}

    def run_query(query, data):
        return query(spark, corpus_dirs[data]).toArrow()

    def get_result(query, data="sample"):
        if data not in futures:
            futures[data] = {q: pool.submit(run_query, q, data) for q in REFERENCE_SQL}
        return futures[data][query].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result


@pytest.fixture(scope="module")
def beside_documents(result, corpus_dirs):
    docs_pdf = pq.read_table(table_path(corpus_dirs["sample"], "documents")).to_pandas()
    return lambda query: docs_pdf.merge(
        result(query).to_pandas(), on="doc_id", suffixes=("", "2")
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["odd", "empty", "sample"])
def test_query_matches_reference_sql_on_shared_columns(
    result, corpus_dirs, query, data
):
    expected = run_sql(corpus_dirs[data], REFERENCE_SQL[query])
    assert_same_rows(result(query, data).select(expected.column_names), expected)


def test_predicts_language_of_held_out_documents(beside_documents):
    held_out = beside_documents(queries.predicted_languages).query("held_out")
    assert len(held_out) > 100 and (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert held_out.score.between(0, 1).all()


def test_model_beats_subword_unigram_baseline_on_held_out_texts(beside_documents):
    held_out = beside_documents(queries.language_model_scores).query("held_out")
    token_ids, _ = Subwords(read_ranks()).encode(
        Words.of(pc.ascii_lower(pa.array(list(held_out.text))))
    )
    unigram_log_likelihood = np.log10(
        np.bincount(token_ids)[token_ids] / len(token_ids)
    ).sum()
    assert held_out.n_subwords.sum() == len(token_ids)
    assert 0.8 * unigram_log_likelihood < held_out.score.sum() < 0


def test_model_is_competitive_with_word_unigram_baseline_despite_encoding_oov_words(
    result,
):
    held_out = result(queries.language_model_scores).to_pandas().query("held_out")
    assert held_out.score.sum() > 1.01 * held_out.base_score.sum()


def test_flags_exactly_the_documents_containing_benchmark_text(result, corpus_dirs):
    contaminated_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    expected = set(
        run_sql(corpus_dirs["sample"], contaminated_sql)["doc_id"].to_pylist()
    )
    flagged_pdf = result(queries.benchmark_leaks).to_pandas().query("contaminated")
    assert expected and set(flagged_pdf.doc_id) == expected


def test_source_mix_uses_5_2_1_weights_and_meets_targets(beside_documents):
    mix_pdf = beside_documents(queries.source_mix)
    sources = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "sum"}
    )
    assert ((sources.taken - sources.target).abs() <= 0.5).all()
    assert sources.target.sum() == pytest.approx(mix_pdf["size"].sum())
    target_per_weight = sources.target / ([5, 2, 1] * len(sources))[: len(sources)]
    assert target_per_weight[sources.target < 3 * sources["size"]].std() < 1e-6


def test_pii_digest_matches_sha256_of_plain_spans(beside_documents):
    plain_pdf = beside_documents(queries.personal_data_spans).query("n_disguised == 0")
    assert (
        plain_pdf.n_email.sum()
        and plain_pdf.n_ip.sum()
        and plain_pdf.n_card.sum()
        and plain_pdf.n_phone.sum()
    )
    for row in plain_pdf.itertuples():
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_card == row.spans.count("card:")


@pytest.mark.parametrize(
    "query",
    [queries.repeated_lines_removed, queries.source_mix, queries.benchmark_leaks],
    ids=lambda query: query.__name__,
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, corpus_dirs, written_plans, query
):
    materialize(query(spark, corpus_dirs["odd"]))
    assert not re.search(
        "EvalPython|InPandas|InArrow|RDD|Cartesian|NestedLoop", str(written_plans)
    )
