"""Deduplicate repeated line sequences across a corpus using content-defined chunking.

A rolling hash over the last few line hashes determines whether a chunk ends after a line.
Boundaries therefore depend only on nearby lines, and a passage is chunked the same way wherever it
appears. Multi-line chunks are counted by fingerprint, and only duplicates are fetched and compared
byte by byte with their first occurrence.

Boundaries can be far apart and rarely align with the start or end of a passage. Every non-blank
line therefore also starts a chunk of the minimum removable size, which is counted on its own and
with any number of adjacent blank lines. These chunks fully cover a repeated passage regardless of
the boundaries, and are fetched only when no longer duplicate chunk contains them.

Only built-in DataFrame functions are used. Texts are shuffled only by document, so a frequent
passage cannot cause skew, and the comparison join is salted for frequent chunks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    with_column_evaluated_once,
    row_key_columns,
)
from tillstream.operators.skew import find_hot_keys, join_lookup, salted_join
from tillstream.scratch import materialize

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**31 - 1

_CHUNK_COLUMNS = [*ROW_KEY, "start", "length", "fingerprint"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking of lines.

    A rolling hash over ``window`` lines produces a boundary every ``mean_lines`` lines on average.
    A chunk spans from each boundary to the first one at least ``min_lines`` lines later, so no
    boundary depends on an earlier one. Chunks with more than ``min_lines`` non-blank lines are
    counted, as is every run of exactly ``min_lines`` non-blank lines. Only ``min_lines`` affects
    which lines are removed.
    """

    window: int = 2
    mean_lines: int = 2
    min_lines: int = 2


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and are 1-indexed. A line is removed if it belongs to a sequence
    with at least ``min_lines`` non-blank lines that also starts earlier. Occurrences are ordered by
    id and then line number, so duplicates within a document are removed too. Null ids sort last,
    and a hash of the text breaks ties between equal ids.
    Rows with the same id and text count as one document: they are not deduplicated against each
    other, and all are returned. Null text stays null and has zero lines. Other columns are not read.
    """
    texts = documents.select(*row_key_columns(), "doc_id", "text")
    base_chunks_df = materialize(_chunks(texts, chunking))
    chunks_df = base_chunks_df.select(_CHUNK_COLUMNS).unionByName(
        materialize(_extend_over_blank_lines(base_chunks_df))
    )
    location = F.struct(*ROW_KEY, "start", "length")
    first_location = F.min(location).alias("first")
    repeated_df = materialize(
        chunks_df.groupBy("fingerprint")
        .agg(first_location, F.count("*").alias("count"))
        .filter("count > 1")
    )
    occurrences_df = join_lookup(chunks_df, repeated_df, ["fingerprint"], load="count")
    duplicates_df = materialize(
        _drop_nested_duplicates(occurrences_df.filter(location != F.col("first")))
    )
    removals_df = _verify_duplicate_lines(
        _extract_chunk_bodies(texts, duplicates_df),
        find_hot_keys(repeated_df, ["fingerprint"]),
    )

    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained_lines = F.array_except(
        F.sequence(F.lit(1), F.size("lines")), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_lines, lambda line_no: F.element_at("lines", line_no)),
        "\n",
    )
    return _with_lines(texts.join(removals_df, ROW_KEY, "left")).select(
        "doc_id",
        F.coalesce(deduped_text, "text").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        removed_lines.alias("removed_lines"),
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    return with_column_evaluated_once(texts, "lines", F.split("text", "\n"))


def _chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the ``start``, ``length`` and ``fingerprint`` of every candidate chunk.

    Minimum-size chunks include hashes of the blank lines ``before`` and ``after``, nearest first.
    """

    def is_boundary(line_no: Column) -> Column:
        rolling_hash = F.lit(0).cast("bigint")
        for lag in range(chunking.window, 0, -1):
            line_hash = F.coalesce(
                F.get("hashes", line_no - lag) % _HASH_MODULUS, F.lit(0)
            )
            rolling_hash = F.pmod(rolling_hash * _HASH_BASE + line_hash, _HASH_MODULUS)
        return (rolling_hash % chunking.mean_lines == 0) | (line_no == F.size("hashes"))

    def build_chunk(
        start: Column, length: Column, n_before: Column | int, n_after: Column | int
    ) -> Column:
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.xxhash64(F.slice("hashes", start, length)).alias("fingerprint"),
            F.reverse(F.slice("hashes", start - n_before, n_before)).alias("before"),
            F.slice("hashes", start + length, n_after).alias("after"),
        )

    def build_content_defined_chunk(_: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), F.lit(0)) + 1
        lengths = (
            F.get("ends", index + offset) - start + 1
            for offset in range(chunking.min_lines)
        )
        valid_lengths = (
            F.when(n_lines >= chunking.min_lines, n_lines) for n_lines in lengths
        )
        length = F.coalesce(*valid_lengths, F.lit(0))
        non_blank_lines = F.filter(
            F.slice("lines", start, length), lambda line: line.rlike(WORD_PATTERN)
        )
        return F.when(
            F.size(non_blank_lines) > chunking.min_lines,
            build_chunk(start, length, 0, 0),
        )

    def build_min_size_chunk(start: Column, index: Column) -> Column:
        end = F.get("worded", index + chunking.min_lines - 1)
        prev_non_blank = F.coalesce(F.get("worded", index - 1), F.lit(0))
        next_non_blank = F.coalesce(
            F.get("worded", index + chunking.min_lines), F.size("hashes") + 1
        )
        n_before = start - prev_non_blank - 1
        n_after = next_non_blank - end - 1
        return F.when(
            end.isNotNull(), build_chunk(start, end - start + 1, n_before, n_after)
        )

    hashed_df = with_column_evaluated_once(
        _with_lines(texts),
        "hashes",
        F.transform("lines", lambda line: F.xxhash64(line)),
    )
    line_numbers = F.sequence(F.lit(1), F.array_size("hashes"))
    boundaries_df = with_column_evaluated_once(
        hashed_df, "ends", F.filter(line_numbers, is_boundary)
    )
    non_blank_line_numbers = F.filter(
        line_numbers, lambda line_no: F.element_at("lines", line_no).rlike(WORD_PATTERN)
    )
    chunks = F.concat(
        F.transform("ends", build_content_defined_chunk),
        F.transform("worded", build_min_size_chunk),
    )
    return (
        with_column_evaluated_once(boundaries_df, "worded", non_blank_line_numbers)
        .select(*ROW_KEY, F.inline(chunks))
        .filter(F.col("start").isNotNull())
    )


def _extend_over_blank_lines(chunks_df: DataFrame) -> DataFrame:
    """Return every extension of each chunk by one or more adjacent blank lines on a single side."""
    sides = F.explode(F.create_map(F.lit(True), "before", F.lit(False), "after"))
    blank_lines_df = (
        chunks_df.select(*_CHUNK_COLUMNS, sides.alias("is_before", "hashes"))
        .select(
            *_CHUNK_COLUMNS, "is_before", F.posexplode("hashes").alias("place", "hash")
        )
        .distinct()
    )
    side_window = Window.partitionBy(*ROW_KEY, "start", "is_before").orderBy("place")
    running_hash = F.bit_xor(F.xxhash64("is_before", "place", "hash")).over(side_window)
    n_added = F.col("place") + 1
    return blank_lines_df.select(
        *ROW_KEY,
        (F.col("start") - F.when(F.col("is_before"), n_added).otherwise(0)).alias(
            "start"
        ),
        (F.col("length") + n_added).alias("length"),
        F.xxhash64("fingerprint", running_hash).alias("fingerprint"),
    )


def _drop_nested_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Drop duplicate chunks that are contained in another duplicate in the same document."""
    end = F.col("start") + F.col("length")
    doc_window = Window.partitionBy(ROW_KEY).orderBy(
        "start", F.desc("length"), "fingerprint"
    )
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates_df.withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .filter(end > F.col("covered"))
        .select(*_CHUNK_COLUMNS, "first")
    )


def _extract_chunk_bodies(texts: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Extract the ``body`` of each duplicate chunk and of its first occurrence for comparison."""
    originals_df = duplicates_df.select(
        "first.*", "fingerprint", F.lit(True).alias("is_first")
    ).distinct()
    doc_chunks_df = (
        duplicates_df.select(*_CHUNK_COLUMNS, F.lit(False).alias("is_first"))
        .unionByName(originals_df)
        .groupBy(ROW_KEY)
        .agg(
            F.collect_list(
                F.struct("fingerprint", "start", "length", "is_first")
            ).alias("chunks")
        )
    )
    body = F.slice("lines", F.col("start"), F.col("length")).alias("body")
    return materialize(
        _with_lines(texts.join(doc_chunks_df, ROW_KEY))
        .select(*ROW_KEY, "lines", F.inline("chunks"))
        .select(*ROW_KEY, "fingerprint", "start", "is_first", body)
    )


def _verify_duplicate_lines(bodies_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Return ``removed_lines`` for documents with a chunk that exactly matches its original."""
    originals_df = bodies_df.filter("is_first").select(
        "fingerprint", F.col("body").alias("original")
    )
    duplicates_df = bodies_df.filter(~F.col("is_first"))
    line_numbers = F.sequence("start", F.col("start") + F.size("body") - 1)
    return (
        salted_join(duplicates_df, originals_df, hot_keys_df)
        .filter(F.col("body") == F.col("original"))
        .select(*ROW_KEY, F.explode(line_numbers).alias("number"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )
