"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a label sums three learned terms: its affix weights, its mean character
n-gram weights, and its lexicon weight. Learned transition scores between adjacent labels propagate
context along the text, and the forward-backward algorithm gives exact marginals.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.adam import Adam, Weights
from tillstream.llm.words import (
    RollingHash,
    Words,
    run_indices,
    run_starts,
    run_sums,
    splitmix64,
)

AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)
HASHED_FEATURES = 2**16
LEXICON_WORDS_PER_LABEL = 2000

_SEQUENCES, _SEQUENCE_WORDS = 64, 64
_LANGUAGE_SWITCH_RATE = 0.05
_LEARNING_RATE = 0.1


class Features:
    """Sparse features of distinct words, stored per group as flat indices and per-word counts."""

    def __init__(self, words: pa.Array, lexicon: pa.Array):
        normalized = normalize_words(words)
        lengths = pc.utf8_length(normalized).to_numpy().astype(np.int64)
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], normalized), ""
        )[0].as_py()
        rolling_hash = RollingHash(
            splitmix64(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        )
        starts = run_starts(lengths)

        def hash_ngrams(salt: int, offsets: np.ndarray, length: int) -> np.ndarray:
            hashes = splitmix64(rolling_hash.of(offsets, length) + np.uint64(salt))
            return (hashes % HASHED_FEATURES).astype(np.int64)

        self.has_letter = lengths > 0
        self._groups: list[tuple[np.ndarray, np.ndarray]] = []
        for length in AFFIX_LENGTHS:
            has_affix = lengths >= length
            for salt, offsets in ((1, starts), (2, starts + lengths - length)):
                self._groups.append(
                    (
                        hash_ngrams(salt, offsets[has_affix], length),
                        has_affix.astype(np.int64),
                    )
                )
        for length in NGRAM_LENGTHS:
            counts = np.maximum(lengths - length + 1, 0)
            self._groups.append(
                (hash_ngrams(3, run_indices(starts, counts), length), counts)
            )
        lexicon_ids = pc.index_in(normalized, lexicon).fill_null(-1).to_numpy()
        is_known = lexicon_ids >= 0
        self._groups.append(
            (HASHED_FEATURES + lexicon_ids[is_known], is_known.astype(np.int64))
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's emission score for each label."""
        return sum(
            run_sums(weights.take(indices, axis=0), counts)
            / np.maximum(counts, 1)[:, None]
            for indices, counts in self._groups
        )

    def gradient(self, d_scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from the emission scores to the feature weights."""
        d_weights = np.zeros_like(weights)
        for indices, counts in self._groups:
            d_features = np.repeat(
                d_scores / np.maximum(counts, 1)[:, None], counts, axis=0
            )
            for label in range(weights.shape[1]):
                np.add.at(
                    d_weights[:, label],
                    indices,
                    d_features[:, label].astype(weights.dtype),
                )
        return d_weights


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(words, r"\PL+", ""))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label marginals and the expected count of each transition.

    ``scores`` holds concatenated sequences of the given ``lengths``. They are packed by time step,
    longest first, so that each step of the recursion is vectorised over all active sequences.
    """
    positions = run_indices(np.zeros_like(lengths), lengths)
    batch_sizes = np.bincount(positions)
    starts = run_starts(batch_sizes)
    packed = starts[positions] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    emissions = np.empty(scores.shape)
    emissions[packed] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions - transitions.max())
    ones = np.ones(transitions.shape)
    steps = list(zip(starts.tolist(), starts[1:].tolist(), batch_sizes[1:].tolist()))

    # Rescale both passes at every step to prevent underflow on long texts.
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, start, size in steps:
        alpha = (
            forward[prev : prev + size].dot(exp_trans) * emissions[start : start + size]
        )
        np.divide(alpha, alpha.dot(ones), out=forward[start : start + size])
    for prev, start, size in reversed(steps):
        beta = (backward[start : start + size] * emissions[start : start + size]).dot(
            exp_trans.T
        )
        np.divide(beta, beta.dot(ones), out=backward[prev : prev + size])

    successor_idx = np.flatnonzero(positions)
    left = forward.take(packed[successor_idx - 1], axis=0)
    right = (backward * emissions).take(packed[successor_idx], axis=0)
    expected_counts = exp_trans * (
        (left / ((left @ exp_trans * right) @ ones)).T @ right
    )
    marginals = (forward * backward).take(packed, axis=0)
    return marginals / (marginals @ ones), expected_counts


def label_words(
    words: Words, weights: Weights, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's label probabilities and whether it contains a letter."""
    features = Features(words.vocabulary, lexicon)
    scores = features.scores(weights["features"]).take(words.ids, axis=0)
    marginals, _ = forward_backward(scores, weights["transitions"], words.counts)
    return marginals, features.has_letter[words.ids]


def fit(
    words_by_label: Sequence[pa.Array], steps: int, seed: int = 0
) -> tuple[Weights, pa.Array]:
    """Train the CRF by maximising conditional likelihood, and return its weights and lexicon.

    Each training text has a single label, so code-switched sequences are synthesised from them.
    """
    lexicon = pa.concat_arrays(
        [_most_frequent_words(words) for words in words_by_label]
    ).unique()
    all_words = pa.concat_arrays(words_by_label)
    sizes = np.array(list(map(len, words_by_label)))
    one_hot = np.eye(len(sizes))
    weights = {
        "features": np.zeros((HASHED_FEATURES + len(lexicon), len(sizes)), np.float32),
        "transitions": np.zeros_like(one_hot),
    }
    optimiser = Adam(weights)
    rng = np.random.default_rng(seed)
    lengths = np.full(_SEQUENCES, _SEQUENCE_WORDS)
    for step in range(steps):
        labels, word_idx = _sample_mixed_sequences(sizes, rng)
        features = Features(all_words.take(word_idx.ravel()), lexicon)
        scores = features.scores(weights["features"])
        marginals, expected_counts = forward_backward(
            scores, weights["transitions"], lengths
        )
        observed_counts = (
            one_hot[labels[:, :-1].ravel()].T @ one_hot[labels[:, 1:].ravel()]
        )
        gradients = {
            "features": features.gradient(
                marginals - one_hot[labels.ravel()], weights["features"]
            ),
            "transitions": expected_counts - observed_counts,
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return weights, lexicon


def _most_frequent_words(words: pa.Array) -> pa.Array:
    word_counts = pa.Table.from_struct_array(normalize_words(words).value_counts())
    repeated = word_counts.filter((pc.field("counts") > 1) & (pc.field("values") != ""))
    ranked = repeated.sort_by([("counts", "descending"), ("values", "ascending")])
    return ranked["values"].combine_chunks()[:LEXICON_WORDS_PER_LABEL]


def _sample_mixed_sequences(
    sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample code-switched sequences of contiguous spans; return their labels and word indices."""
    span_ids = np.cumsum(
        rng.random(_SEQUENCES * _SEQUENCE_WORDS) < _LANGUAGE_SWITCH_RATE
    )
    labels = rng.integers(len(sizes), size=span_ids[-1] + 1)[span_ids]
    offsets = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids] + np.arange(
        len(span_ids)
    )
    word_idx = run_starts(sizes)[labels] + offsets % sizes[labels]
    return labels.reshape(_SEQUENCES, -1), word_idx.reshape(_SEQUENCES, -1)
