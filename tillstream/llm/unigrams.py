"""Exact corpus word counts and unigram scoring with add-one (Laplace) smoothing.

A text's tokens are its words, with ASCII letters lowercased, followed by one end-of-text token.
The vocabulary can be any size. A bounded set of the most frequent words is broadcast, which
removes all hot keys from the join that looks up the remaining words.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import map_texts, split_batches, sanitized_text
from tillstream.llm.words import Words, to_list_array, pack_by_range
from tillstream.scratch import materialize
from tillstream.session import get_shuffle_partitions

COMMON_WORDS = 2**18

# Counting and lookups benefit from large batches, where more words repeat.
_COUNT_BYTES = 8 * 2**20
_LOOKUP_BYTES = 4 * 2**20

_RANGES_PER_TASK = 16


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of ``count`` per ``word``, plus corpus totals that include end-of-text tokens."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int


def count_words(documents: DataFrame) -> WordCounts:
    """Count tokens across all rows. A null text contributes only its end-of-text token."""
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BYTES):
            words = Words.of(pc.ascii_lower(batch["text"]))
            partial_counts = {"word": words.vocabulary, "count": np.bincount(words.ids)}
            yield pack_by_range(words.hashes() % num_ranges, partial_counts)

    counts_df = materialize(
        documents.select(sanitized_text())
        .mapInArrow(
            count_partition, "range bigint, word array<string>, count array<bigint>"
        )
        .repartition("range")
        .select("range", "count", F.posexplode("word").alias("place", "word"))
        .groupBy("range", "word")
        .agg(F.sum(F.get("count", "place")).alias("count"))
        .drop("range")
    )
    num_words, vocab_size = counts_df.agg(F.sum("count"), F.count("*")).first()
    num_texts = documents.count()
    return WordCounts(
        counts_df,
        num_texts,
        (num_words or 0) + num_texts,
        vocab_size + min(num_texts, 1),
    )


def unigram_scores(
    documents: DataFrame,
    counts: WordCounts,
    extra_columns_fn: Callable[[Words], dict] = lambda words: {},
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_tokens``, ``n_known`` and log10 probability ``base_score``.

    To avoid another pass over the texts, ``extra_columns_fn`` can compute additional columns,
    declared as DDL strings in ``extra_fields``.
    """
    common_words = documents.sparkSession.sparkContext.broadcast(
        _most_common_words(counts.table)
    )

    def score_common_words(texts: pa.Array) -> dict:
        words = Words.of(pc.ascii_lower(texts))
        indices = pc.index_in(words.vocabulary, common_words.value["word"])
        frequencies = common_words.value["count"].take(indices).fill_null(0).to_numpy()
        is_rare = (frequencies == 0)[words.ids]
        return extra_columns_fn(words) | {
            "n_tokens": words.counts + 1,
            "n_known": words.total(~is_rare),
            "base_score": words.total(np.log10(frequencies + 1)[words.ids]),
            "rare": to_list_array(
                words.vocabulary.take(words.ids[is_rare]), words.total(is_rare)
            ),
        }

    fields = [
        "n_tokens bigint, n_known bigint, base_score double, rare array<string>",
        *extra_fields,
    ]
    texts_df = documents.select("doc_id", sanitized_text())
    scored_df = map_texts(
        texts_df, score_common_words, ", ".join(fields), _LOOKUP_BYTES
    )
    common_scores = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    # Sorting by hash first avoids nearly all string comparisons in the join.
    word_hash = F.xxhash64("word")
    rare_scores = (
        common_scores.select("row", F.explode("rare").alias("word"))
        .withColumn("hash", word_hash)
        .join(counts.table.withColumn("hash", word_hash), ["hash", "word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
    )
    num_known = F.col("n_known") + F.col("rare_known") + min(counts.texts, 1)
    log_numerator = (
        F.col("base_score") + F.col("rare_sum") + math.log10(counts.texts + 1)
    )
    score = log_numerator - F.col("n_tokens") * math.log10(
        counts.tokens + counts.distinct + 1
    )
    return (
        common_scores.join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_sum"])
        .withColumns({"n_known": num_known, "base_score": score})
        .drop("row", "rare", "rare_known", "rare_sum")
    )


def _most_common_words(counts_df: DataFrame) -> pa.Table:
    """Return up to ``COMMON_WORDS`` top words, using a histogram to avoid a single-task sort."""
    bucket = F.floor(16 * F.log2("count")).alias("level")
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    cum_counts = accumulate(num_words for _, num_words in histogram)
    over_limit = (
        row.level for row, total in zip(histogram, cum_counts) if total > COMMON_WORDS
    )
    return counts_df.filter(bucket > next(over_limit, -1)).toArrow().combine_chunks()
