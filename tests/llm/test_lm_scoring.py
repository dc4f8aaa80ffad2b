"""Test the attention model against a per-token reference, and test training it on a corpus."""

import math
import subprocess
import sys
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.texts import (
    collect_by_doc_id,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    documents_with_invalid_ids,
    split_words,
)
from tests.support import collect_dicts
from tillstream.llm import lm_scoring, unigrams
from tillstream.llm.attention import START_TOKEN, Network, Scorer, ModelShape, Windows
from tillstream.llm.lm_scoring import TrainingConfig, score_texts, train_language_model
from tillstream.llm.subwords import Subwords, read_ranks
from tillstream.llm.words import Words

TINY_SHAPE = ModelShape(
    inputs=7, groups=2, members=3, width=4, hidden=6, context=5, stride=3
)
COLOURS = "red green blue white black brown".split()


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in TINY_SHAPE.initial_weights(rng).items()
    }
    return Network(
        {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}, TINY_SHAPE
    )


def random_texts(lengths):
    inputs = np.random.default_rng(1).integers(1, TINY_SHAPE.inputs, sum(lengths))
    return inputs, inputs % TINY_SHAPE.outputs, np.array(lengths)


def reference_next_token_log_probs(weights, context):
    """Compute next-token log probabilities without windowing, masking or batching."""
    embeddings = weights["embedding"][context]
    scores = (
        embeddings @ (embeddings[-1] @ weights["match"]) / math.sqrt(TINY_SHAPE.width)
    )
    bias = weights["distance"][: len(embeddings)][::-1]
    attention = np.exp2(scores - scores.max() + bias)
    residual = (
        embeddings[-1] + attention / attention.sum() @ embeddings @ weights["value"]
    )
    state = residual + np.maximum(residual @ weights["expand"], 0) @ weights["contract"]
    group_logits, member_logits = (
        state @ weights[level] + weights[f"{level}_prior"]
        for level in ("group", "member")
    )
    group_offsets = (
        group_logits
        - np.logaddexp2.reduce(group_logits)
        - np.logaddexp2.reduce(member_logits, axis=1)
    )
    return (member_logits + group_offsets[:, None]).ravel() * math.log(2)


def echoes(seed, faithful=True):
    """Generate "X is still Y ." phrases, where Y is X if ``faithful`` and random otherwise."""
    rng = Random(seed)
    pairs = [rng.choices(COLOURS, k=2) for _ in range(20)]
    return " ".join(
        f"{first} is still {first if faithful else other} ." for first, other in pairs
    )


@pytest.fixture(scope="module")
def model(spark):
    config = TrainingConfig(start_texts=100, start_steps=300, share=1)
    return train_language_model(
        make_corpus_df(spark, map(echoes, range(300))), training=config
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_windows_score_each_token_once_from_preceding_tokens_in_same_text(
    network, scale
):
    network.weights["match"] *= scale
    inputs, _, lengths = texts = random_texts([1, 3, 4, 11, 2, 250])
    pad_length = TINY_SHAPE.context - TINY_SHAPE.stride + 1
    expected = []
    for text in np.split(inputs, np.cumsum(lengths)[:-1]):
        padded = [START_TOKEN] * pad_length + list(text)
        for position, token in enumerate(text):
            context = padded[
                position - position % TINY_SHAPE.stride : position + pad_length
            ]
            expected.append(
                reference_next_token_log_probs(network.weights, context)[
                    token % TINY_SHAPE.outputs
                ]
            )
    actual = Scorer(network.weights, TINY_SHAPE).log_probabilities(
        Windows.over(*texts, TINY_SHAPE)
    )
    assert len(actual) == len(inputs) and np.allclose(actual, expected)


def test_gradients_match_finite_differences(network):
    windows = Windows.over(*random_texts([4, 9]), TINY_SHAPE)
    for name, gradient in network.gradients(windows).items():
        for index in np.ndindex(gradient.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                network.weights[name][index] += step
                scores = Scorer(network.weights, TINY_SHAPE).log_probabilities(windows)
                losses.append(-scores.sum() / math.log(2))
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            ), name


@pytest.mark.parametrize("width", [5, 6])
def test_batch_gradients_equal_sum_of_window_gradients(width):
    shape = ModelShape(
        inputs=7, groups=4, members=2, width=width, hidden=6, context=5, stride=3
    )
    network = Network(shape.initial_weights(np.random.default_rng(0)), shape)
    windows = Windows.over(*random_texts([1, 4, 38]), shape)
    window_grads = [network.gradients(window) for window in windows.batches(1)]
    for name, gradient in network.gradients(windows).items():
        assert np.allclose(
            gradient, sum(grads[name] for grads in window_grads), atol=1e-5
        ), name


def test_training_step_reuses_buffers():
    shape = ModelShape()
    rng = np.random.default_rng(0)
    network = Network(shape.initial_weights(rng), shape)
    ids = rng.integers(shape.outputs, size=5000)
    batch = Windows.over(ids, ids, np.array([len(ids)]), shape).draw(rng)
    tracemalloc.start()
    try:
        network.learn(batch, 0.01)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * 2**20


def test_training_steps_do_not_allocate_batch_sized_arrays():
    shape = ModelShape()
    rng = np.random.default_rng(0)
    network = Network(shape.initial_weights(rng), shape)
    ids = rng.integers(shape.outputs, size=5000)
    windows = Windows.over(ids, ids, np.array([len(ids)]), shape)
    embeddings = network.weights["embedding"][windows.draw(rng).inputs]
    tracemalloc.start()
    try:
        for batch in windows.batches():
            network.learn(batch, 0.01)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < embeddings.nbytes


def test_scores_and_gradients_are_independent_of_batch_size():
    shape = ModelShape()
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in shape.initial_weights(rng).items()
    }
    network = Network(weights, shape)
    scorer = Scorer(weights, shape)
    # Skew the targets so that most fall into the first group and the last groups are empty.
    ids = rng.zipf(1.5, 9000) % (shape.outputs // 2)
    windows = Windows.over(ids, ids, np.array([1, 3999, 5000]), shape)
    window_scores = [scorer.log_probabilities(window) for window in windows.batches(1)]
    assert np.allclose(scorer.log_probabilities(windows), np.concatenate(window_scores))
    batch_grads = [network.gradients(batch) for batch in windows.batches(7)]
    for name, gradient in network.gradients(windows).items():
        assert np.allclose(gradient, sum(grads[name] for grads in batch_grads)), name


def test_network_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tillstream'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps((Network, Scorer))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )


@pytest.mark.parametrize(("limit", "spellings"), [(1, 3), (2**20, 1)])
def test_encoding_reuses_tokenization_and_preserves_batch_boundaries(
    monkeypatch, limit, spellings
):
    texts = [["Red green", ""], ["red"], [""], ["blue\nred", "green", "blue"]]
    batches = [pa.record_batch({"text": batch_texts}) for batch_texts in texts]
    tokenizer = Subwords(read_ranks())
    tokenize_counts = Counter()
    expected = [
        tokenizer.encode(lm_scoring._split_lowercase_words(batch["text"]))
        for batch in batches
    ]

    def count_and_tokenize(words):
        tokenize_counts.update(words.to_pylist())
        return Subwords.spell(tokenizer, words)

    monkeypatch.setattr(tokenizer, "spell", count_and_tokenize)
    monkeypatch.setattr(lm_scoring, "_SPELLING_BYTES", limit)
    np.testing.assert_equal(
        list(lm_scoring._encode_batches(iter(batches), tokenizer)), expected
    )
    assert tokenize_counts["red"] == spellings


def test_subword_encoding_round_trips():
    ranks = read_ranks()
    tokenizer = Subwords(ranks)
    texts = [row[1] or "" for row in edge_case_documents()]
    id_to_token = {rank: token for token, rank in ranks.items()} | {
        tokenizer.end: b"\n"
    }
    chunks = tokenizer.encode_in_parts(Words.of(pa.array(texts)), part_words=50)
    ids, lengths = map(np.concatenate, zip(*chunks))
    for text, token_ids in zip(
        texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True
    ):
        expected = "".join(f" {word}" for word in split_words(text)) + "\n"
        assert b"".join(map(id_to_token.get, token_ids)).decode() == expected


def test_token_probabilities_sum_to_one_within_each_class(model):
    vocabulary = model.vocabulary
    sums = np.bincount(
        vocabulary.classes, np.exp(vocabulary.log_shares), model.shape.outputs
    )
    assert np.allclose(sums, 1)


def test_attention_learns_dependency_on_earlier_word(spark, model):
    actual = collect_by_doc_id(
        score_texts(make_corpus_df(spark, [echoes("new"), echoes("new", False)]), model)
    )
    optimal_score = 20 * math.log10(1 / len(COLOURS))
    assert 1.4 * optimal_score < actual[0]["score"] < optimal_score
    assert (
        actual[1]["score"] < 2 * optimal_score
        and actual[0]["base_score"] < actual[0]["score"]
    )


def test_distributed_training_improves_on_warm_start(spark):
    train_df = make_corpus_df(spark, map(echoes, range(3000)))
    test_df = make_corpus_df(spark, [echoes("new")])
    configs = (TrainingConfig(start_steps=3, share=fraction) for fraction in (0, 1))
    models = (train_language_model(train_df, training=config) for config in configs)
    before, after = (score_texts(test_df, model).first().score for model in models)
    assert after > before + 5


def test_trains_on_all_texts_by_default(spark, monkeypatch):
    window_count = spark.sparkContext.accumulator(0)

    class CountingNetwork(Network):
        def learn(self, windows, rate):
            window_count.add(len(windows))
            super().learn(windows, rate)

    monkeypatch.setattr(lm_scoring, "Network", CountingNetwork)
    texts = [generate_text(seed, 10 + seed) for seed in range(64)]
    trained_model = train_language_model(
        make_corpus_df(spark, texts), training=TrainingConfig(start_steps=0)
    )
    encoded = Subwords(read_ranks()).encode(Words.of(pa.array(texts)))
    assert window_count.value == len(
        trained_model.vocabulary.windows(*encoded, trained_model.shape)
    )


def test_counts_are_exact_for_words_outside_broadcast_vocabulary(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(unigrams, "COMMON_WORDS", 5)
    texts = [generate_text(seed, 300) for seed in range(12)]
    counts = Counter(split_words(" ".join(texts[:10]))) + Counter({" ": 10})
    unigram_model = unigrams.count_words(make_corpus_df(spark, texts[:10]))
    for row in collect_dicts(
        unigrams.unigram_scores(make_corpus_df(spark, texts), unigram_model)
    ):
        token_counts = np.array(
            [counts[token] for token in [*split_words(texts[row["doc_id"]]), " "]]
        )
        expected = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert (row["n_known"], row["base_score"]) == (
            sum(token_counts > 0),
            pytest.approx(expected),
        )


def test_edge_case_row_scores_depend_only_on_text(unruly, model):
    actual = collect_dicts(score_texts(unruly, model))
    expected = Counter(
        (row[0], len(split_words(row[1])) + 1) for row in documents_with_invalid_ids()
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in actual) == expected
    assert all(-math.inf < row["score"] < 0 for row in actual)
    for equivalent_ids in ([0, 1, 2], [3, 4], [9, 10, -(2**63)], [20]):
        scores = [row["score"] for row in actual if row["doc_id"] in equivalent_ids]
        assert len(scores) > 1 and np.allclose(scores, scores[0], rtol=1e-5)
