"""Language identification for whole documents and for segments of mixed-language documents.

A conditional random field (CRF) is fitted on a bounded sample of labelled texts and broadcast. Model
size depends only on the number of languages. Inference is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.adam import Weights
from tillstream.llm.corpus import (
    BATCH_BYTES,
    WORD_PATTERN,
    with_column_evaluated_once,
    map_texts,
    deterministic_uniform,
    sanitized_text,
)
from tillstream.llm.crf import fit, label_words
from tillstream.llm.words import Words, to_list_array, run_starts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF whose labels are indices into ``languages``."""

    languages: list[str]
    weights: Weights
    lexicon: pa.Array


def fit_language_tagger(
    labelled_df: DataFrame,
    sample_texts: int = 8000,
    excerpt_words: int = 128,
    steps: int = 100,
) -> LanguageTagger:
    """Fit a tagger on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``sample_texts`` texts, stratified equally by language, and takes
    ``excerpt_words`` words from a random offset in each. The sample is independent of row order.
    """
    valid_df = labelled_df.select("lang", sanitized_text()).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageTagger([], {}, pa.array([], pa.string()))
    sample = _sample_excerpts(
        labelled_df, counts, max(sample_texts // len(counts), 1), excerpt_words
    )
    languages = sorted(counts)
    excerpts = (
        sample.filter(pc.field("lang") == language)["words"] for language in languages
    )
    words = [pc.list_flatten(word_lists).combine_chunks() for word_lists in excerpts]
    return LanguageTagger(languages, *fit(words, steps))


def identify_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Predict ``lang_pred``, ``score`` and ``segments`` for each document from its text.

    The predicted language has the highest expected share of the words containing a letter, and the
    score is that share. Ties go to the first language in sort order. A segment is a run of
    consecutive words (0-indexed) with the same most likely language.

    Long texts are not truncated. Null texts and texts without letters get "und", score 0 and no
    segments, as do all texts if the tagger had no training data. Each row is labelled
    independently, regardless of its id and other columns.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(vars(tagger))
    texts_df = documents.select("doc_id", sanitized_text())
    # Memory per word grows with the number of languages, so scale the batch size down.
    batch_bytes = BATCH_BYTES // (1 + len(tagger.languages) // 8)
    return map_texts(
        texts_df,
        lambda texts: _predict(texts, **broadcast_tagger.value),
        _PREDICTION_SCHEMA,
        batch_bytes,
    )


def _sample_excerpts(
    labelled_df: DataFrame,
    counts: dict[str, int],
    max_per_lang: int,
    excerpt_words: int,
) -> pa.Table:
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([max_per_lang / n for n in counts.values()])
    )
    sampled_df = labelled_df.select(
        "lang",
        deterministic_uniform("doc_id", "text").alias("chance"),
        sanitized_text(),
    ).filter(
        (F.col("chance") < F.try_element_at(fractions, "lang"))
        & F.col("text").rlike(r"\p{L}")
    )
    start = (
        F.pmod(
            F.hash("chance"), F.greatest(F.size("words") - excerpt_words, F.lit(0)) + 1
        )
        + 1
    )
    return (
        with_column_evaluated_once(
            sampled_df, "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        )
        .select("lang", "chance", F.slice("words", start, excerpt_words).alias("words"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("chance"))
        )
        .filter(F.col("rank") <= max_per_lang)
        .toArrow()
        .sort_by("rank")
    )


def _predict(
    texts: pa.Array, languages: list[str], weights: Weights, lexicon: pa.Array
) -> dict:
    if not languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "segments": []}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    words = Words.of(texts)
    label_names = pa.array([*languages, UNDETERMINED])
    marginals, has_letter = label_words(words, weights, lexicon)
    n_alpha_words = words.total(has_letter)
    shares = (
        words.total(marginals * has_letter[:, None])
        / np.maximum(n_alpha_words, 1)[:, None]
    )
    return {
        "lang_pred": label_names.take(
            np.where(n_alpha_words > 0, shares.argmax(axis=1), len(languages))
        ),
        "score": np.minimum(shares.max(axis=1), 1),
        "segments": _build_segments(
            words, marginals.argmax(axis=1), label_names, n_alpha_words > 0
        ),
    }


def _build_segments(
    words: Words, labels: np.ndarray, label_names: pa.Array, text_mask: np.ndarray
) -> pa.Array:
    starts = np.flatnonzero(
        np.diff(words.owners * len(label_names) + labels, prepend=-1)
    )
    lengths = np.diff(starts, append=len(labels))
    segment_mask = text_mask[words.owners[starts]]
    starts, text_indices = starts[segment_mask], words.owners[starts[segment_mask]]
    fields = [
        label_names.take(labels[starts]),
        starts - run_starts(words.counts)[text_indices],
        lengths[segment_mask],
    ]
    segments = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
    return to_list_array(segments, np.bincount(text_indices, minlength=len(text_mask)))
