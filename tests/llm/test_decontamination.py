"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

from collections import Counter
from random import Random

import pytest

from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    generate_text,
    documents_with_invalid_ids,
)
from tests.support import make_df, collect_dicts, values
from tillstream.llm import decontamination
from tillstream.llm.decontamination import drop_contaminated, detect_contamination

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and then {3} {4} to the river with {5}. "
    "How many {6} has {7} walked when {8} finally turns back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 12, "miles", 5, "miles", "Ben", "miles", "Ana", "Ben"
)
NUMERIC_TEXT = "3 14 15 92 65 35 89 79 32 38 46 26 43 38 32"
SHORT_QUESTION = "Which planet has the tallest volcano?"


def test_detects_literal_and_reparameterised_copies_but_not_similar_texts(spark):
    cases = {
        ORIGINAL_QUESTION: "literal",
        ORIGINAL_QUESTION.lower(): "literal",
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): "literal",
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "km", "seven", "km", "Li", "km", "Zoë", "Li"
        ): "changed",
        QUESTION_TEMPLATE.format(
            "Ben", 3, "miles", 4, "miles", "Ana", "miles", "Ben", "Ana"
        ): "changed",
        QUESTION_TEMPLATE.format(
            "Zoë", 1, "km", 7, "hours", "Li", "euros", "Omar", "Kim"
        ): None,
        "Everyone walks to the market and then to the river, and finally turns back.": None,
        NUMERIC_TEXT: "literal",
        " ".join(map(str, range(100))): None,
        SHORT_QUESTION: "literal",
        "Which planet has the tallest tower?": None,
        "True or false?": None,
    }
    items = [ORIGINAL_QUESTION, NUMERIC_TEXT, SHORT_QUESTION, "True or false?"]
    benchmark_df = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    texts = [
        f"{generate_text(n)} {text} {generate_text(-n - 1)}"
        for n, text in enumerate(cases)
    ]
    actual = collect_by_doc_id(
        detect_contamination(make_corpus_df(spark, texts), benchmark_df)
    )
    for doc_id, (text, match_type) in enumerate(cases.items()):
        flags = actual[doc_id]["contaminated"], actual[doc_id]["reparameterised"]
        assert flags == (match_type is not None, match_type == "changed"), text


def test_item_variants_in_one_document_are_matched_independently(spark):
    name_pairs = [("Al", "Bo"), ("Cy", "Di")]
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "km", 2, "km", b, "km", a, b)
        for a, b in name_pairs
    ]
    benchmark_df = make_df(spark, [(7, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
    [actual] = collect_dicts(
        detect_contamination(make_corpus_df(spark, ["\n".join(variants)]), benchmark_df)
    )
    assert (actual["item_ids"], actual["coverage"]) == ([7], 1)


@pytest.mark.parametrize("broadcast", [True, False])
def test_partial_copy_detection_matches_brute_force(
    spark, monkeypatch, no_broadcasts, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", 0)
    rng = Random(0)
    items = [generate_words(seed, rng.randint(8, 40)) for seed in range(20)]

    def sample_excerpt():
        start = rng.randrange(10)
        return rng.choice(items)[start : start + rng.randint(5, 20)]

    def contains_item(words, item):
        ngrams = {tuple(words[i : i + 8]) for i in range(len(words))}
        starts = [i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in ngrams]
        return len({i + offset for i in starts for offset in range(8)}) >= min(
            13, 0.8 * len(item)
        )

    texts = [sample_excerpt() + ["filler"] + sample_excerpt() for _ in range(200)]
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    actual = collect_by_doc_id(
        detect_contamination(make_corpus_df(spark, map(" ".join, texts)), benchmark_df),
        "item_ids",
    )
    expected = [
        [n for n, item in enumerate(items) if contains_item(words, item)]
        for words in texts
    ]
    assert actual == dict(enumerate(expected)) and 0 < sum(map(bool, expected)) < len(
        texts
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, unruly):
    longest_text_suffix = " ".join(generate_words(2, 40_000)[-20:])
    items = [
        (None, generate_text(5, 20)),
        (1, generate_text(7)),
        (1, generate_text(7)),
        (1, generate_text(8)),
        (2, None),
        (3, ""),
    ]
    benchmark_df = make_df(spark, [*items, (4, longest_text_suffix)], BENCHMARK_SCHEMA)
    actual = collect_dicts(detect_contamination(unruly, benchmark_df))
    assert len(actual) == len(documents_with_invalid_ids())
    flagged = Counter(
        (row["doc_id"], *row["item_ids"]) for row in actual if row["contaminated"]
    )
    assert flagged == {(None, None): 1, (20, 1): 3, (21, 1): 1, (8, 4): 1}

    clean_df = drop_contaminated(unruly, benchmark_df)
    assert clean_df.columns == unruly.columns
    expected = Counter(row["doc_id"] for row in actual if not row["contaminated"])
    assert Counter(values(clean_df, "doc_id")) == expected


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        make_corpus_df(spark, [ORIGINAL_QUESTION]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result_df, "contaminated") == {0: False}
