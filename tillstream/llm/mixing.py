"""Mix data sources according to target weights, in blocks of a fixed number of words.

1. Each source's documents are concatenated and split into numbered blocks.
2. The output is a sequence of slots, partitioned into shards. Each shard's slot count per source
   is sampled from a multinomial conditioned on the totals: individual shards vary randomly, but
   the overall mix matches its target word counts exactly.
3. A pseudorandom permutation maps a source's n-th slot to a block, so no block is repeated until
   every block has been used once.
4. Slots are joined to document spans on block number.

Planning uses only built-in functions on document sizes. Randomness is hash-based, so reruns and
task retries are deterministic, and texts are shuffled only when requested. Only the table with one
row per source is processed in a single task, which scales to a few million sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_divide
from tillstream.llm.corpus import (
    ROW_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    with_column_evaluated_once,
    row_key_columns,
)
from tillstream.operators.ordered import BLOCK, with_preceding_aggregate
from tillstream.operators.skew import join_lookup, repeat_rows
from tillstream.scratch import materialize

_DOCUMENT_KEY = [*ROW_KEY, "source_key"]
_SHUFFLE_ROUNDS = 24
_BUCKET_BITS = 12
_WORD_START_PATTERN = f"(?<={WHITESPACE_PATTERN})(?!{WHITESPACE_PATTERN}|\\z)"


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    ``sources`` holds each source's size and target. ``layout`` holds each document's ``offset``
    within its source. ``slots`` holds the source, ``epoch``, ``block_no`` and ``words`` for each
    ``slot`` of each ``shard``.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the document spans in each slot: ``n_words`` from the 0-indexed ``first_word``."""
        offset = F.col("offset")
        end = F.col("offset") + F.col("size")
        block_numbers = F.sequence(
            *(floor_divide(pos, self.block_words) for pos in (offset, end - 1))
        )
        block_start = F.col("block_no") * self.block_words
        piece_start = F.greatest(offset, block_start)
        return (
            self.layout.filter("size > 0")
            .withColumn("block_no", F.explode(block_numbers))
            .join(self.slots, ["source_key", "block_no"])
            .withColumn("first_word", piece_start - offset)
            .withColumn(
                "n_words", F.least(end, block_start + F.col("words")) - piece_start
            )
            .filter("n_words > 0")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``taken`` word count, including repeats, and its source's target."""
        join_keys = ["source_key", "offset", "size"]
        word_counts_df = (
            self.pieces().groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
        )
        usage_df = self.layout.join(word_counts_df, join_keys, "left").fillna(
            0, ["taken"]
        )
        return join_lookup(
            usage_df, self.sources, ["source_key"], load="documents"
        ).select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return each row of the plan's input once per epoch in which it is sampled.

        Partially sampled texts are trimmed to the selected words, preserving their whitespace.
        """
        selections = self.pieces().groupBy(*_DOCUMENT_KEY, "offset", "size", "epoch")
        selections = selections.agg(
            (F.sum("n_words") < F.col("size")).alias("is_cut"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "pieces"
            ),
        )
        df = _join_used_documents(
            documents, selections.select(*_DOCUMENT_KEY, "is_cut", "pieces")
        )
        words_with_whitespace = F.split(
            F.regexp_replace("row.text", f"\\A{WHITESPACE_PATTERN}+", ""),
            _WORD_START_PATTERN,
        )
        df = df.select("row", F.inline("uses"))
        df = with_column_evaluated_once(
            df, "words", F.when(F.col("is_cut"), words_with_whitespace)
        )
        trimmed_text = F.array_join(F.flatten(F.transform("pieces", _slice_words)), "")
        row = F.col("row").withField("text", F.coalesce(trimmed_text, "row.text"))
        return with_column_evaluated_once(df, "taken", row).select("taken.*")

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return training blocks: the ``source`` and ``words`` for each ``shard`` and ``slot``."""
        pieces_df = self.pieces().select(
            *_DOCUMENT_KEY, "shard", "slot", "offset", "first_word", "n_words"
        )
        words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0)
        piece = F.struct("use.offset", _slice_words(F.col("use")).alias("words"))
        return (
            with_column_evaluated_once(
                _join_used_documents(documents, pieces_df), "words", words
            )
            .withColumn("use", F.explode("uses"))
            .select("use.shard", "use.slot", "row.source", piece.alias("piece"))
            .groupBy("shard", "slot", "source")
            .agg(
                F.flatten(F.sort_array(F.collect_list("piece"))["words"]).alias("words")
            )
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, given a ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other
    sources by weight. Each source contributes its target, rounded to the nearest word. Only a
    source's last block and last slot can be partial.

    Sources without a positive weight contribute nothing. Null or empty texts have size 0 and are
    never sampled; long texts span multiple blocks. Duplicate rows count as separate documents, and
    their relative order does not affect the result. Null sources and null ids are treated like any
    other value. Other columns are not read.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes_df = materialize(
        documents.select(
            *row_key_columns(),
            _source_key(),
            "doc_id",
            "source",
            word_count.alias("size"),
        )
    )
    sources_df = materialize(
        _compute_targets(doc_sizes_df, weights, budget, max_epochs)
    )
    slots_df = _assign_slots(
        materialize(_compute_quotas(sources_df, block_words)),
        block_words,
        shard_blocks,
        seed,
    )
    return MixPlan(
        sources_df,
        materialize(_assign_offsets(doc_sizes_df, seed)),
        materialize(slots_df),
        block_words,
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang et al., 2012), which needs no lookup table or sort.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), count) - value, count)
        should_swap = F.xxhash64(key, round_no, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _compute_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling over one row per source.

    Each source gets ``level * weight`` words, capped at its capacity. With sources sorted in the
    order they saturate, the level is the maximum required for any number of saturated sources.
    """
    positive_weights_df = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources_df = doc_sizes_df.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(F.try_divide(capacity, weight), "source_key")
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    remaining_words = (
        budget * F.sum("source_size").over(global_window)
        - F.sum(capacity).over(running_window)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    return (
        sources_df.join(positive_weights_df, "source_key", "left")
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", F.least(capacity, F.max("level").over(global_window) * weight)
        )
        .drop("level")
    )


def _assign_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset``, using a bucketed prefix sum to parallelise large sources."""
    sort_key = F.xxhash64(*ROW_KEY, F.lit(seed))
    bucketed_df = doc_sizes_df.drop("source").withColumn(
        BLOCK, F.shiftright(sort_key, 64 - _BUCKET_BITS)
    )
    offsets_df = with_preceding_aggregate(
        bucketed_df,
        "offset",
        F.sum,
        F.col("size"),
        keys=["source_key"],
        order=[sort_key, *ROW_KEY],
    )
    return offsets_df.fillna(0, ["offset"]).drop(BLOCK)


def _compute_quotas(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Compute the word count (``quota``) and slot count (``draws``) of each contributing source."""

    def count_blocks(n_words: Column) -> Column:
        return floor_divide(n_words + block_words - 1, block_words)

    quota, size = F.col("quota"), F.col("source_size")
    full_epochs = F.expr("quota div source_size")
    cumulative_draws = F.sum("draws").over(Window.orderBy("source_key"))
    return (
        sources_df.select(
            "source_key", size, F.round("target").cast("bigint").alias("quota")
        )
        .filter(quota > 0)
        .withColumn("n_blocks", count_blocks(size))
        .withColumn(
            "draws", full_epochs * F.col("n_blocks") + count_blocks(quota % size)
        )
        .withColumn("draws_before", cumulative_draws - F.col("draws"))
    )


def _count_shard_slots(quotas_df: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the slot ``count`` per shard and source, and the source's total in ``earlier`` shards."""
    total_slots = quotas_df.agg(F.sum("draws")).first()[0] or 1
    draws_df = repeat_rows(
        quotas_df.select("source_key", "draws", "draws_before"), F.col("draws"), "n"
    )
    position = permute_index(
        F.col("draws_before") + F.col("n") - 1, F.lit(total_slots), F.lit(seed)
    )
    counts_df = materialize(
        with_column_evaluated_once(draws_df, "position", position)
        .groupBy(
            floor_divide(F.col("position"), shard_blocks).alias("shard"), "source_key"
        )
        .count()
    )
    bucket = floor_divide(F.col("shard"), math.isqrt(total_slots // shard_blocks) + 1)
    cumulative_df = with_preceding_aggregate(
        counts_df.withColumn(BLOCK, bucket),
        "earlier",
        F.sum,
        F.col("count"),
        keys=["source_key"],
        order=["shard"],
    )
    return cumulative_df.fillna(0, ["earlier"]).drop(BLOCK)


def _assign_slots(
    quotas_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    counts_df = _count_shard_slots(quotas_df, shard_blocks, seed)
    first_draw = F.col("earlier")
    position = F.col("place")
    size = F.col("source_size")
    # Keep a source's partial block last in each epoch so the word count before any draw is known.
    full_blocks = floor_divide(size, block_words)
    permuted_block = permute_index(
        position, full_blocks, F.xxhash64("source_key", "epoch", F.lit(seed))
    )
    words_before = F.col("epoch") * size + position * block_words
    n_words = F.least(
        F.lit(block_words), size - position * block_words, F.col("quota") - words_before
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_key", "draw", F.lit(seed)), "source_key", "draw"
    )
    return (
        join_lookup(counts_df, quotas_df, ["source_key"], load="draws")
        .withColumn(
            "draw", F.explode(F.sequence(first_draw, first_draw + F.col("count") - 1))
        )
        .withColumns(
            {"epoch": F.expr("draw div n_blocks"), "place": F.expr("draw % n_blocks")}
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_key",
            "epoch",
            F.when(position < full_blocks, permuted_block)
            .otherwise(position)
            .alias("block_no"),
            n_words.alias("words"),
        )
    )


def _join_used_documents(documents: DataFrame, uses_df: DataFrame) -> DataFrame:
    """Return one row per used document, with its columns in a ``row`` struct and a ``uses`` array."""
    doc_uses_df = uses_df.groupBy(_DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*uses_df.drop(*_DOCUMENT_KEY).columns)).alias("uses")
    )
    keyed_df = documents.select(
        *row_key_columns(), _source_key(), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy(_DOCUMENT_KEY).orderBy("key_id")
    )
    return (
        keyed_df.join(doc_uses_df, _DOCUMENT_KEY)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def _slice_words(piece: Column) -> Column:
    return F.slice(
        "words", (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")
    )
