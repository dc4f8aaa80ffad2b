"""Test SetSketch, and check near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    collect_by_doc_id,
    make_corpus_df,
    generate_words,
    documents_with_invalid_ids,
    split_words,
)
from tests.support import make_df, collect_dicts, values
from tillstream.llm import near_dedup, private_shingles
from tillstream.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tillstream.llm.setsketch import (
    BASE,
    RATE,
    JointLikelihood,
    choose_band_width,
    merge,
    compute_sketches,
)
from tillstream.llm.tiles import SimilarityConfig


def build_sketches(*sets):
    return compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 256
    )


def random_elements(*shape):
    return np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)


def reference_clusters(texts, shingle_words):
    shingles = []
    for words in (split_words(text.lower()) for text in texts):
        starts = range(max(len(words) - shingle_words, 0) + 1)
        shingles.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


@pytest.fixture
def seats(monkeypatch):
    """Capture the input row count of each candidate screening pass."""
    row_counts = []
    original_screen = near_dedup.screen
    monkeypatch.setattr(
        near_dedup,
        "screen",
        lambda df, *args: row_counts.append(df.count()) or original_screen(df, *args),
    )
    return row_counts


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(5000)
    left, right, union, empty = build_sketches(
        elements[:3], elements[2:], elements[::-1], elements[:0]
    )
    assert (merge(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize("size", [1, 100, 100_000])
def test_registers_are_distributed_like_exponential_minima(size):
    [registers] = build_sketches(random_elements(size))
    assert np.mean(BASE ** -registers.astype(float)) * RATE * size == pytest.approx(
        1, abs=0.25
    )


@pytest.mark.parametrize(
    ("own", "others", "common"), [(10, 10, 80), (0, 20, 80), (40, 10, 50)]
)
def test_joint_likelihood_estimates_jaccard_and_keeps_pairs_at_threshold(
    own, others, common
):
    unions = random_elements(300, 100)
    left = build_sketches(*unions[:, : own + common])
    right = build_sketches(*unions[:, own:])
    sizes = np.full(300, own + common), np.full(300, others + common)
    likelihood = JointLikelihood(left, right, *sizes)
    assert likelihood.estimate().mean() == pytest.approx(common / 100, abs=0.015)
    assert likelihood.estimate().std() <= 1.05 * (left == right).mean(axis=1).std()
    assert set(likelihood.may_reach(0.8, 1e-5)) == {common >= 80}


def test_chooses_widest_band_within_false_negative_rate():
    assert choose_band_width(256, 0.8, 1e-5) == 6
    with pytest.raises(ValueError, match="4 registers"):
        choose_band_width(4, 0.8, 1e-5)


@pytest.mark.parametrize("length", [2, 5])
def test_clusters_match_all_pairs_reference(spark, monkeypatch, request, length):
    if length == 2:
        request.getfixturevalue("hot_keys")
        monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
        monkeypatch.setattr(near_dedup, "_BROADCAST_IDS", 0)
    rng, num_words = Random(0), 30 * length
    chain = generate_words("chain", 2000)
    texts = [
        chain[i : i + num_words]
        for i in range(0, 30 * num_words // 12, num_words // 12)
    ]
    for seed in range(10):
        variants = [generate_words(seed, num_words)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 5))
            )
        texts += variants
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    actual = collect_by_doc_id(
        cluster_near_duplicates(make_corpus_df(spark, texts), SimilarityConfig(length)),
        "component_id",
    )
    assert (
        actual == reference_clusters(texts, length)
        and 20 < len(set(actual.values())) < 200
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    at_threshold, below_threshold = (
        [f"{prefix}{n}" for n in range(1000)] for prefix in "ab"
    )
    texts = map(
        " ".join,
        [at_threshold, at_threshold[:800], below_threshold, below_threshold[:799]],
    )
    result_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert collect_by_doc_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_screening_scales_linearly_with_large_cluster_and_boilerplate(
    spark, monkeypatch, seats
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 16)
    rng = Random(0)
    original = generate_words("copied", 100)
    boilerplate = generate_words("all", 70)
    texts = [apply_random_edits(original, rng, 2) for _ in range(1500)]
    texts += [boilerplate + [f"own{n}.{i}" for i in range(30)] for n in range(1500)]
    result_df = cluster_near_duplicates(
        make_corpus_df(spark, map(" ".join, texts)), SimilarityConfig(2)
    )
    assert collect_by_doc_id(result_df, "component_id") == {
        n: n * (n >= 1500) for n in range(3000)
    }
    assert sum(seats) < 10 * len(texts)


def test_clusters_and_deduplicates_edge_case_rows(unruly):
    actual = collect_dicts(cluster_near_duplicates(unruly))
    duplicate_to_canonical = {4: 3, 9: -(2**63), 10: -(2**63)}
    ids = [row[0] for row in documents_with_invalid_ids()]
    expected = Counter(
        (n, duplicate_to_canonical.get(n, n), n not in duplicate_to_canonical)
        for n in ids
    )
    assert (
        Counter((row["doc_id"], row["component_id"], row["kept"]) for row in actual)
        == expected
    )

    deduped_df = drop_near_duplicates(unruly)
    assert deduped_df.columns == unruly.columns
    assert Counter(values(deduped_df, "doc_id")) == Counter(
        n for n in ids if n not in duplicate_to_canonical
    )


def test_private_shingle_counts_exclude_shingles_shared_across_components(
    spark, monkeypatch
):
    monkeypatch.setattr(private_shingles, "RANGE_SHINGLES", 5)
    texts = {(1, 1): "a b c d", (2, 1): "a b e", (3, 3): "c f g all"}
    texts |= {(node, 4): "all" for node in range(4, 40)}
    rows = [(*ids, len(text.split()), text) for ids, text in texts.items()]
    nodes_df = make_df(
        spark, rows, "node bigint, component bigint, n_shingles bigint, text string"
    )
    result_df = private_shingles.count_private_shingles(
        nodes_df.repartition(2), shingle_words=1
    )
    assert dict(result_df.collect()) == {1: 3, 2: 3, 3: 2}
