"""Score texts with a causal self-attention language model trained on the corpus.

The model takes subword ids as input. A full softmax would dominate the cost, so the network
predicts a subword's *class*, and its probability within that class is estimated from corpus counts.
Frequent subwords get their own class. The probabilities of all ids sum to one.

Training has three stages. First, word counts are computed over all training texts and converted to
subword counts. Next, the network is warm-started on a fixed-size sample. Finally, each task
continues training from those weights on its own partition, and Spark averages the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.adam import Weights
from tillstream.llm.attention import START_TOKEN, Network, Scorer, ModelShape, Windows
from tillstream.llm.corpus import split_batches, deterministic_uniform, sanitized_text
from tillstream.llm.subwords import Subwords, read_ranks
from tillstream.llm.unigrams import WordCounts, count_words, unigram_scores
from tillstream.llm.words import Words, run_sums

_SPARSE_VECTOR_SCHEMA = "index bigint, value double"
_SMOOTHING_COUNT = 0.01
_START_RATE, _TASK_RATE = 0.04, 0.002
_WARMUP_RATIO = 0.05
_WEIGHT_DECAY = 0.1

# Tokenization is more efficient on large batches, which contain more repeated words.
_SPELLING_BYTES = 6 * 2**20

# To avoid overfitting a small sample, cap training at a base step count plus about five epochs.
_LEAST_STEPS, _STEPS_PER_WINDOW = 300, 0.08


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for warm-start and distributed training.

    The warm start runs up to ``start_steps`` steps on excerpts of ``excerpt_chars`` characters from
    at most ``start_texts`` texts. Distributed training then uses every text in full, which costs
    several times as much as scoring. Set ``share`` below 1 to use a random fraction of the texts.
    """

    start_texts: int = 2000
    excerpt_chars: int = 4000
    start_steps: int = 2400
    share: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps each subword id to its input id, output class and within-class log probability."""

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, is_word_start: np.ndarray, shape: ModelShape
    ) -> "Vocabulary":
        """Bucket rare ids into shared inputs and classes, keeping word-initial ids separate."""
        counts = counts + _SMOOTHING_COUNT
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        inputs = np.where(
            ranks < shape.inputs - 3, ranks + 3, START_TOKEN + 1 + is_word_start
        )

        # Word-initial and continuation subwords each get half the groups. The last group in each
        # half splits the rare ids into classes of equal probability mass.
        classes = np.zeros_like(ranks)
        n_singletons = shape.outputs // 2 - shape.members
        for is_initial in (False, True):
            common, rare = np.split(
                order[is_word_start[order] == is_initial], [n_singletons]
            )
            mass_before = (np.cumsum(counts[rare]) - counts[rare]) / counts[rare].sum()
            classes[common] = np.arange(len(common))
            classes[rare] = n_singletons + mass_before * shape.members
        classes += is_word_start * (shape.outputs // 2)
        log_shares = np.log(counts / np.bincount(classes, counts)[classes])
        return cls(inputs.astype(np.int32), classes.astype(np.int32), log_shares)

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray, shape: ModelShape
    ) -> Windows:
        return Windows.over(
            self.inputs.take(ids), self.classes.take(ids), lengths, shape
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. All fields have a fixed size except ``words``, which stays distributed."""

    words: WordCounts
    ranks: Broadcast
    vocabulary: Vocabulary
    shape: ModelShape
    weights: Weights


def train_language_model(
    documents: DataFrame,
    ranks_path: str | None = None,
    shape: ModelShape = ModelShape(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on the ``text`` of every row, including duplicates. Null text is treated as empty.

    ``ranks_path`` points to the subword rank file, which is only needed on the driver. If the input
    is empty, the model keeps its initial weights.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    tokenizer = Subwords(ranks.value)
    word_counts = count_words(documents)
    subword_counts = _count_subwords(word_counts, ranks, tokenizer.end)
    vocabulary = Vocabulary.from_counts(subword_counts, tokenizer.opens_word, shape)
    sample = _split_lowercase_words(
        _sample_excerpts(documents, word_counts.texts, training)
    )
    warm_start_weights = _train_warm_start(
        vocabulary.windows(*tokenizer.encode(sample), shape), shape, training
    )
    weights = _train_distributed(
        documents, ranks, vocabulary, shape, warm_start_weights, training
    )
    return LanguageModel(word_counts, ranks, vocabulary, shape, weights)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's ``score``, the log10 probability of its ``n_subwords`` subwords.

    The score covers the ASCII-lowercased words and an end-of-text token. As a baseline, the result
    includes the add-one smoothed unigram ``base_score`` over the same ``n_tokens`` tokens (words
    plus end-of-text), of which ``n_known`` were seen in training.

    Null or empty text has only the end-of-text token, and long texts are not truncated. Duplicate
    rows get identical results, null ids are treated like any other id, and other columns are not read.
    """
    ranks = model.ranks
    vocabulary = model.vocabulary
    shape = model.shape
    weights = model.weights

    def score_batch(words: Words) -> dict:
        scorer = Scorer(weights, shape)
        totals = []
        counts = []
        for ids, lengths in _get_tokenizer(ranks).encode_in_parts(words):
            class_log_probs = scorer.log_probabilities(
                vocabulary.windows(ids, lengths, shape)
            )
            totals.append(
                run_sums(class_log_probs + vocabulary.log_shares.take(ids), lengths)
            )
            counts.append(lengths)
        return {
            "n_subwords": np.concatenate(counts),
            "score": np.concatenate(totals) / np.log(10),
        }

    return unigram_scores(
        documents, model.words, score_batch, ["score double", "n_subwords bigint"]
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _get_tokenizer(ranks: Broadcast) -> Subwords:
    """Return the tokenizer, cached on the worker's broadcast object because it is slow to build."""
    if not hasattr(ranks, "subwords"):
        ranks.subwords = Subwords(ranks.value)
    return ranks.subwords


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Subwords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and lengths per batch, combining adjacent batches to tokenize shared words once."""
    for first_batch in batches:
        texts, n_bytes = [first_batch["text"]], first_batch.nbytes
        while n_bytes < _SPELLING_BYTES and (batch := next(batches, None)) is not None:
            texts.append(batch["text"])
            n_bytes += batch.nbytes
        boundaries = np.cumsum([len(batch_texts) for batch_texts in texts])[:-1]
        yield from tokenizer.encode_between(
            _split_lowercase_words(pa.concat_arrays(texts)), boundaries
        )


def _count_subwords(word_counts: WordCounts, ranks: Broadcast, end: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end + 1)
        for batch in batches:
            ids, lengths = _get_tokenizer(ranks).spell(batch["word"])
            totals += np.bincount(
                ids, np.repeat(batch["count"].to_numpy(), lengths), end + 1
            )
        yield _to_sparse_batch(totals)

    counts = _sum_sparse_vectors(
        word_counts.table.mapInArrow(count_partition, _SPARSE_VECTOR_SCHEMA), end + 1
    )
    counts[end] = word_counts.texts
    return counts


def _sample_excerpts(
    documents: DataFrame, count: int, training: TrainingConfig
) -> pa.Array:
    sample_key = deterministic_uniform("doc_id", "text", F.lit(training.seed)).alias(
        "chance"
    )
    max_offset = F.greatest(F.length("text") - training.excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", F.pmod(F.hash("chance"), max_offset + 1) + 1, training.excerpt_chars
    )
    is_sampled = F.col("chance") * count < training.start_texts
    sampled_df = documents.select(sample_key, sanitized_text()).filter(is_sampled)
    excerpts_df = sampled_df.select("chance", excerpt.alias("text")).orderBy("chance")
    return excerpts_df.limit(training.start_texts).toArrow()["text"].combine_chunks()


def _train_warm_start(
    windows: Windows, shape: ModelShape, training: TrainingConfig
) -> Weights:
    """Train with learning rate warmup and linear decay to zero. Weight decay excludes biases."""
    rng = np.random.default_rng(training.seed)
    network = Network(shape.initial_weights(rng), shape)
    decay_params = network.weights.keys() - {"distance", "group_prior", "member_prior"}
    steps = min(
        training.start_steps, _LEAST_STEPS + int(_STEPS_PER_WINDOW * len(windows))
    )
    for step in range(steps if len(windows) else 0):
        learning_rate = (
            _START_RATE * min((step + 1) / _WARMUP_RATIO, steps - step) / steps
        )
        network.learn(windows.draw(rng), learning_rate)
        for name in decay_params:
            network.weights[name] *= 1 - learning_rate * _WEIGHT_DECAY
    return network.weights


def _train_distributed(
    documents: DataFrame,
    ranks: Broadcast,
    vocabulary: Vocabulary,
    shape: ModelShape,
    start: Weights,
    training: TrainingConfig,
) -> Weights:
    """Train from ``start`` on each partition and average the results, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network({name: value.copy() for name, value in start.items()}, shape)
        rng = np.random.default_rng(training.seed)
        n_windows = 0
        for ids, lengths in _encode_batches(
            split_batches(batches), _get_tokenizer(ranks)
        ):
            windows = vocabulary.windows(ids, lengths, shape)
            for minibatch in windows[rng.permutation(len(windows))].batches():
                network.learn(minibatch, _TASK_RATE)
            n_windows += len(windows)
        yield _to_sparse_batch(
            n_windows
            * np.concatenate([[1.0], *map(np.ravel, network.weights.values())])
        )

    sampled_df = documents.filter(
        deterministic_uniform("text", "doc_id", F.lit(training.seed)) < training.share
    )
    end_offsets = np.cumsum([1, *(value.size for value in start.values())])
    entries_df = sampled_df.select(sanitized_text()).mapInArrow(
        train_partition, _SPARSE_VECTOR_SCHEMA
    )
    total_windows, *weighted_sums = np.split(
        _sum_sparse_vectors(entries_df, end_offsets[-1]), end_offsets[:-1]
    )
    if not total_windows.item():
        return start
    return {
        name: (total / total_windows).reshape(value.shape).astype(value.dtype)
        for (name, value), total in zip(start.items(), weighted_sums)
    }


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"index": indices, "value": vector[indices]})


def _sum_sparse_vectors(entries_df: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors in a shuffle so that only one vector is collected to the driver."""
    totals = entries_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length)
    vector[totals["index"].to_numpy()] = totals["value"].to_numpy()
    return vector
