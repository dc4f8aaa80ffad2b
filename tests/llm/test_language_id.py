"""Test the conditional random field against brute-force enumeration and on held-out texts."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    make_corpus_df,
    make_document,
    generate_text,
    documents_with_invalid_ids,
)
from tests.support import make_df, collect_dicts
from tillstream.llm.crf import HASHED_FEATURES, Features, forward_backward
from tillstream.llm.language_id import fit_language_tagger, identify_languages


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["north"] * 200 + ["south"] * 20 + ["east"] * 5
    rows = [
        make_document(n, generate_text(n, language=lang), lang)
        for n, lang in enumerate(languages)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_language_tagger(labelled, sample_texts=90)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_feature_gradient_is_transpose_of_scoring():
    rng = np.random.default_rng(0)
    features = Features(pa.array(["Holm,", "a", "42", "ñaña"]), pa.array(["holm"]))
    weights = rng.normal(size=(HASHED_FEATURES + 1, 2))
    direction = rng.normal(size=(4, 2))
    expected = (features.scores(weights) * direction).sum()
    assert (features.gradient(direction, weights) * weights).sum() == pytest.approx(
        expected
    )


def test_classifies_held_out_texts_despite_class_imbalance(spark, tagger):
    languages = list(SYLLABLES) * 30
    texts = [generate_text(f"unseen {n}", 3, lang) for n, lang in enumerate(languages)]
    actual = collect_by_doc_id(
        identify_languages(make_corpus_df(spark, texts), tagger), "lang_pred"
    )
    assert actual == dict(enumerate(languages))


def test_labels_words_in_code_switched_text(spark, tagger):
    rng = Random(0)
    spans = [(lang, rng.randint(3, 12)) for lang in list(SYLLABLES) * 40]
    text = " ".join(
        generate_text(f"mixed {n}", count, lang)
        for n, (lang, count) in enumerate(spans)
    )
    [actual] = collect_dicts(identify_languages(make_corpus_df(spark, [text]), tagger))
    labels = [
        segment["lang"]
        for segment in actual["segments"]
        for _ in range(segment["n_words"])
    ]
    expected = [lang for lang, count in spans for _ in range(count)]
    assert np.mean(np.array(labels) == expected) > 0.98
    assert actual["score"] == pytest.approx(
        expected.count(actual["lang_pred"]) / len(expected), abs=0.02
    )


def test_learned_transitions_label_ambiguous_word_from_context(spark, tagger):
    texts = [
        f"{generate_text(1, 4, lang)} 1234 {generate_text(2, 4, lang)}"
        for lang in SYLLABLES
    ]
    actual = collect_by_doc_id(
        identify_languages(make_corpus_df(spark, texts), tagger), "segments"
    )
    for doc_id, lang in enumerate(SYLLABLES):
        assert actual[doc_id] == [{"lang": lang, "first_word": 0, "n_words": 9}]


def test_fitting_is_independent_of_row_order(labelled, tagger):
    refitted = fit_language_tagger(labelled.repartition(5, "text"), sample_texts=90)
    assert all(
        (refitted.weights[name] == value).all()
        for name, value in tagger.weights.items()
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_df(
        spark, [make_document(1, "word", None), make_document(2, "12")], DOCUMENT_SCHEMA
    )
    result_df = identify_languages(docs, fit_language_tagger(docs))
    assert collect_by_doc_id(result_df, "lang_pred") == {1: "und", 2: "und"}


def test_fits_and_predicts_on_edge_case_rows(unruly):
    actual = collect_dicts(identify_languages(unruly, fit_language_tagger(unruly)))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in documents_with_invalid_ids()
    )
    undetermined = [row for row in actual if row["lang_pred"] == "und"]
    assert Counter(row["doc_id"] for row in undetermined) == Counter(
        [0, 1, 2, 5, None, None]
    )
    assert not any(row["score"] or row["segments"] for row in undetermined)
    [longest_doc] = (row for row in actual if row["doc_id"] == 8)
    assert sum(segment["n_words"] for segment in longest_doc["segments"]) == 40_000
