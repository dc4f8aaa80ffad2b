"""Tests for deduplication of multi-line chunks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    documents_with_invalid_ids,
)
from tests.support import collect_dicts
from tillstream.llm import line_dedup
from tillstream.llm.line_dedup import ChunkingConfig, remove_repeated_chunks


def lines(seed, count):
    return generate_text(seed, 5 * count, line_words=5).split("\n")


def reference_removed_lines(texts, chunking):
    """Yield each text's 1-based line numbers in previously seen spans, using a brute-force scan."""
    seen = set()
    for doc_lines in (text.split("\n") for text in texts):
        removed = set()
        for start, end in combinations(range(len(doc_lines) + 1), 2):
            span = tuple(doc_lines[start:end])
            if (
                span in seen
                and sum(bool(line.strip()) for line in span) >= chunking.min_lines
            ):
                removed.update(range(start, end))
            seen.add(span)
        yield sorted(index + 1 for index in removed)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(mean_lines=5, min_lines=3)]
)
def test_removed_lines_match_sequential_reference(spark, chunking):
    rng = Random(0)
    passages = [lines(seed, rng.randint(1, 9)) for seed in range(30)] + [
        [""],
        [" ", ""],
    ]
    texts = ["\n".join(sum(rng.choices(passages, k=5), [])) for _ in range(150)]
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts), chunking)
    )
    for doc_id, removed in enumerate(reference_removed_lines(texts, chunking)):
        numbered_lines = enumerate(texts[doc_id].split("\n"), 1)
        assert actual[doc_id]["removed_lines"] == removed
        assert actual[doc_id]["text"] == "\n".join(
            line for n, line in numbered_lines if n not in removed
        )


def test_removes_duplicate_passage_regardless_of_offset_or_frequency(spark, hot_keys):
    passage = lines("passage", 20)
    contexts = [
        (lines(f"before {n}", n + 1), lines(f"after {n}", 3)) for n in range(40)
    ]
    texts = ["\n".join(prefix + passage + suffix) for prefix, suffix in contexts]
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts)), "text"
    )
    assert actual[0] == texts[0]
    assert all(actual[n] == "\n".join(sum(contexts[n], [])) for n in range(1, 40))


def test_removes_short_duplicate_passages_embedded_in_other_text(spark):
    passages = [lines(f"passage {n}", 2 + n % 7) for n in range(140)]
    contexts = [
        (lines(f"before {n}", 1 + n % 3), lines(f"after {n}", 2)) for n in range(280)
    ]
    texts = [
        "\n".join(prefix + passage + suffix)
        for (prefix, suffix), passage in zip(contexts, passages * 2)
    ]
    deduped_texts = ["\n".join(prefix + suffix) for prefix, suffix in contexts[140:]]
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts)), "text"
    )
    assert actual == dict(enumerate(texts[:140] + deduped_texts))


def test_collapses_consecutive_identical_lines(spark):
    texts = ["\n".join(lines(seed, 1) * (3 + seed % 9)) for seed in range(40)]
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts)), "text"
    )
    assert actual == {seed: lines(seed, 1)[0] for seed in range(40)}


def test_extends_match_until_lines_differ(spark):
    passage = lines("passage", 4)
    padded = [""] * 9 + passage + [" "] * 9
    texts = [
        passage,
        ["one", "", *padded, " ", "two"],
        ["three", "\t", *padded, "\t", "four"],
    ]
    texts = ["\n".join(doc_lines) for doc_lines in texts]
    docs = make_corpus_df(spark, texts)
    actual = collect_by_doc_id(remove_repeated_chunks(docs.union(docs)), "text")
    assert actual[0] == texts[0]
    assert actual[1].split("\n") == ["one", *[""] * 10, *[" "] * 10, "two"]
    assert actual[2].split("\n") == ["three", "\t", "\t", "four"]


def test_removes_all_lines_from_duplicate_multiline_documents(spark):
    texts = ["\n".join(lines(seed, 2 + seed % 6)) for seed in range(60)]
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts * 2)), "text"
    )
    assert actual == dict(enumerate(texts + [""] * 60))


def test_keeps_duplicate_single_lines_and_blank_lines(spark):
    texts = [
        f"{generate_text(2 * n)}\nHome\n{generate_text(2 * n + 1)}" + "\n" * 9
        for n in range(30)
    ]
    assert collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_keeps_distinct_chunks_on_fingerprint_collision(spark, monkeypatch):
    original_chunks = line_dedup._chunks
    monkeypatch.setattr(
        line_dedup,
        "_chunks",
        lambda *args: original_chunks(*args).withColumn("fingerprint", F.lit(0)),
    )
    texts = ["\n".join(lines(seed, 20)) for seed in range(5)]
    assert collect_by_doc_id(
        remove_repeated_chunks(make_corpus_df(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_identical_edge_case_rows_are_not_deduplicated_against_each_other(unruly):
    actual = collect_dicts(remove_repeated_chunks(unruly))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in documents_with_invalid_ids()
    )
    assert [row["text"] for row in actual if row["doc_id"] == 20] == [
        generate_text(7)
    ] * 3
    texts = {row["doc_id"]: (row["text"], row["n_lines"]) for row in actual}
    assert [texts[doc_id] for doc_id in (0, 1, 9)] == [(None, 0), ("", 1), ("", 5)]
    assert texts[8][0] == generate_text(2, 40_000)
