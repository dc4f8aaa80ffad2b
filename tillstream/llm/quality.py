"""Quality filters that reject repetitive documents.

The rules measure the fraction of characters covered by repeated word n-grams, for several values
of n, and by duplicate lines. Each text is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import WORD_PATTERN, map_texts, split_batches, sanitized_text
from tillstream.llm.words import RollingHash, Words, run_sums, splitmix64

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy to be kept.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in repeated windows of ``repeat_window`` words. ``max_coverage`` maps an n-gram length
    to the maximum fraction of word characters in n-grams that duplicate an earlier one. Short
    n-grams recur in any long prose, so their thresholds are high. The other thresholds allow for a
    legitimately repeated sentence or heading.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 4: 0.3, 5: 0.15, 7: 0.14, 10: 0.13}
    )
    max_line_coverage: float = 0.3


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return repetition metrics and a ``kept`` flag for each document.

    The metrics include counts, ``coverage_<n>`` for each n-gram length, and ``line_coverage``.
    Null or empty text has no words, scores 0 on every metric and fails the base rules. Each row is
    evaluated independently on its full text, regardless of its id and other columns. Thresholds
    are inclusive.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    coverage_columns = (
        *(f"coverage_{n}" for n in sorted(rules.max_coverage)),
        "line_coverage",
    )
    schema_fields = [f"{name} bigint" for name in count_columns] + [
        "base_failed boolean",
        "kept boolean",
    ]
    schema_fields += [f"{name} double" for name in coverage_columns]
    text_df = documents.select("doc_id", sanitized_text())
    return map_texts(
        text_df, lambda texts: _apply_rules(texts, rules), ", ".join(schema_fields)
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows kept by ``evaluate_repetition``, preserving all input columns."""

    @F.arrow_udf("boolean")
    def is_kept(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [_apply_rules(batch["text"], rules)["kept"] for batch in batches]
            )
        )

    return documents.where(is_kept(sanitized_text()))


def _apply_rules(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    metrics = _compute_word_metrics(Words.of(texts), rules) | _compute_line_metrics(
        texts
    )
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    keep_mask = ~base_failed & (metrics["line_coverage"] <= rules.max_line_coverage)
    for length, threshold in rules.max_coverage.items():
        keep_mask &= metrics[f"coverage_{length}"] <= threshold
    return metrics | {"base_failed": base_failed, "kept": keep_mask}


def _compute_word_metrics(
    words: Words, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()[words.ids]
    word_chars = words.total(word_lengths)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.total(symbol_counts),
    }

    rolling_hash = RollingHash(splitmix64(words.owners << 32 | words.ids))
    remaining = words.remaining()
    starts = np.arange(len(words.ids))
    for length in sorted({rules.repeat_window, *rules.max_coverage}):
        # An n-gram can only repeat if its prefix does, so the first pass prunes most positions.
        starts = starts[remaining[starts] >= length]
        hashes = pd.Series(rolling_hash.of(starts, length))
        is_repeated = hashes.duplicated(keep=False).to_numpy()
        starts = starts[is_repeated]
        if length == rules.repeat_window:
            metrics["n_repeat_words"] = words.total(
                _compute_coverage(words, starts, length)
            )
        if length in rules.max_coverage:
            duplicate_starts = starts[hashes[is_repeated].duplicated().to_numpy()]
            covered_chars = words.total(
                word_lengths * _compute_coverage(words, duplicate_starts, length)
            )
            metrics[f"coverage_{length}"] = covered_chars / np.maximum(word_chars, 1)
    return metrics


def _compute_coverage(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    covered = np.zeros(len(words.ids), bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = pc.list_value_length(lines_by_text).to_numpy()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    row_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_keys = pd.Series(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = line_keys.duplicated().to_numpy() & has_word
    lengths = pc.utf8_length(lines).to_numpy() * has_word
    coverage = run_sums(lengths * is_duplicate, line_counts) / np.maximum(
        run_sums(lengths, line_counts), 1
    )
    return {
        "n_dup_lines": run_sums(is_duplicate, line_counts),
        "line_coverage": coverage,
    }
