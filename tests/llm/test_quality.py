"""Tests for repetition coverage, checked against a reference implementation."""

from collections import Counter
from random import Random

import pytest

from tests.llm.texts import (
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    generate_text,
    documents_with_invalid_ids,
    split_words,
)
from tests.support import collect_dicts, values
from tillstream.llm.quality import RepetitionRules, drop_repetitive, evaluate_repetition


def reference_ngram_coverage(text, n):
    words = split_words(text)
    seen = set()
    covered = set()
    for start in range(len(words) - n + 1):
        ngram = tuple(words[start : start + n])
        if ngram in seen:
            covered.update(range(start, start + n))
        seen.add(ngram)
    return sum(len(words[i]) for i in covered) / max(sum(map(len, words)), 1)


def reference_line_coverage(text):
    lines = [line for line in text.split("\n") if split_words(line)]
    total_chars = sum(map(len, lines))
    return (total_chars - sum(map(len, set(lines)))) / max(total_chars, 1)


def test_coverage_matches_reference_implementation(spark):
    rng = Random(0)
    fragments = ["a ", "bb ", "é😀 ", "a\n", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    for doc_id, row in collect_by_doc_id(
        evaluate_repetition(make_corpus_df(spark, texts))
    ).items():
        text = texts[doc_id]
        assert row["line_coverage"] == pytest.approx(reference_line_coverage(text))
        for n in RepetitionRules().max_coverage:
            assert row[f"coverage_{n}"] == pytest.approx(
                reference_ngram_coverage(text, n)
            )


def test_coverage_rejects_repetitive_texts_that_pass_base_rules(spark):
    words = generate_words(0, 30)
    cases = {
        generate_text(1, 500): True,
        generate_text(1, 200) + "\n" + generate_text(1, 12): True,
        " ".join(f"unbeatable discount offers {word}" for word in words): False,
        "\n".join(f"Advertisement\n{word}" for word in words): False,
    }
    result_df = evaluate_repetition(make_corpus_df(spark, cases)).orderBy("doc_id")
    assert not any(values(result_df, "base_failed"))
    assert values(result_df, "kept") == list(cases.values())


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeat(num_words):
        return " ".join(["a b c d e", *generate_words(0, num_words - 10), "a b c d e"])

    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        make_text_with_repeat(49),
        make_text_with_repeat(50),
    ]
    assert collect_by_doc_id(
        evaluate_repetition(make_corpus_df(spark, texts)), "kept"
    ) == {0: 0, 1: 1, 2: 0, 3: 1}


def test_text_exceeding_batch_size_is_evaluated_in_full(spark):
    half = generate_text(0, 150_000)
    [row] = collect_dicts(
        evaluate_repetition(make_corpus_df(spark, [f"{half}\n{half}"]))
    )
    assert (row["n_repeat_words"], row["coverage_10"], row["line_coverage"]) == (
        300_000,
        0.5,
        0.5,
    )


def test_edge_case_rows_are_evaluated_independently(unruly):
    rows = collect_dicts(evaluate_repetition(unruly))
    expected = Counter(
        (row[0], len(split_words(row[1]))) for row in documents_with_invalid_ids()
    )
    assert Counter((row["doc_id"], row["n_words"]) for row in rows) == expected
    assert all(row["base_failed"] for row in rows if not row["n_words"])

    filtered_df = drop_repetitive(unruly)
    assert filtered_df.schema == unruly.schema
    assert Counter(values(filtered_df, "doc_id")) == Counter(
        r["doc_id"] for r in rows if r["kept"]
    )
