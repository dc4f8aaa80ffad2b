"""Detect benchmark contamination in a corpus, even where numbers, names or units were changed.

Texts are normalised to *templates*: lower-case tokens in which every number, name and unit is a
typed placeholder, or *slot*. Sliding windows (n-grams) of the document templates are hash-joined to
those of the benchmark items. Matching windows with the same alignment form a run. A run is accepted
if its substitutions are consistent: where the item repeats a value, the document repeats its
replacement.

Only built-in DataFrame functions are used. If the benchmark index is measured to be small, it is
broadcast, so the join needs no shuffle and only matching windows leave the scan stage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    ROW_KEY,
    with_column_evaluated_once,
    row_key_columns,
    without,
)
from tillstream.scratch import materialize

NUMBER, NAME, UNIT = "#number", "#name", "#unit"

# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, currency, etc. Plurals formed with "s" are also matched.
UNIT_WORDS = """mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
inch inches foot feet yard mile mg kg milligram gram kilogram ton tonne ounce oz pound lb ml
milliliter liter millilitre litre gallon quart pint cup second minute hour day week month year
dollar cent euro yen rupee percent degree mph kph acre hectare watt volt joule calorie""".split()

_TOKEN = r"[0-9]++(?:[.,][0-9]++)*+|\p{L}[\p{L}\p{M}]*+"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Accepted windows of ``window`` tokens must cover ``enough_tokens`` of the item's tokens, or the
    fraction ``enough_share`` of them. An item shorter than a window must match in full, and one
    shorter than ``min_tokens`` is ignored. A window that is mostly placeholders would match any
    numeric table, so it must match literally. A run is accepted if the ratio of the item's distinct
    slot values to the distinct (value, replacement) pairs is at least ``min_consistency``.
    """

    window: int = 8
    min_tokens: int = 6
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.8


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag each document as ``contaminated`` if it contains the ``text`` of a benchmark item.

    The result also has the matched ``item_ids``, their maximum ``coverage``, and whether any match
    was ``reparameterised``. Copies are detected regardless of case, whitespace and punctuation.

    Null and empty texts match nothing, on either side, and long texts are not truncated. Null ids
    are treated like any other id. Duplicate documents each get the same result, duplicate items
    count once, and an empty benchmark flags nothing. Other columns are not read.
    """
    matches_by_document = (
        _match_benchmark_items(documents, benchmark, config)
        .groupBy(ROW_KEY)
        .agg(
            F.array_distinct(F.sort_array(F.collect_list("item"))["item_id"]).alias(
                "item_ids"
            ),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        documents.select(*row_key_columns(), "doc_id")
        .join(matches_by_document, ROW_KEY, "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags, preserving all columns."""
    return without(documents, _match_benchmark_items(documents, benchmark, config))


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    index = materialize(_build_benchmark_index(benchmark, config))
    row_bytes = (
        100
        + F.octet_length(F.to_json(F.struct("item", "values")))
        + 16 * F.col("width")
    )
    widths, index_bytes = index.agg(F.collect_set("width"), F.sum(row_bytes)).first()
    index = F.broadcast(index) if (index_bytes or 0) <= _BROADCAST_BYTES else index

    templates = _with_template(
        documents.select(*row_key_columns(), "text"), names=F.lit(True)
    )
    exploded_widths = F.explode(F.lit(sorted(widths)).cast("array<int>"))
    windows = _explode_windows(
        templates.withColumn("width", exploded_widths), config.window
    )
    matches = windows.select(
        *ROW_KEY,
        "hash",
        F.col("start").alias("found_at"),
        F.col("values").alias("found"),
    ).join(index, "hash")

    covered_tokens = F.count_distinct("token")
    min_covered = F.least(
        F.lit(config.enough_tokens), config.enough_share * F.col("item_tokens")
    )
    return (
        _filter_consistent_matches(matches, config.min_consistency)
        .withColumn(
            "token", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1))
        )
        .groupBy(*ROW_KEY, "item", "item_tokens")
        .agg(
            covered_tokens.alias("covered"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .filter(F.col("covered") >= min_covered)
        .withColumn("coverage", F.col("covered") / F.col("item_tokens"))
    )


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index item windows both with and without name placeholders, to match case-folded copies."""
    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"),
        "text",
        F.explode(F.lit([True, False])).alias("names"),
    )
    templates = (
        _with_template(items, names=F.col("names"))
        .withColumn("item_tokens", F.array_size("template"))
        .filter(F.col("item_tokens") >= config.min_tokens)
        .withColumn("width", F.least("item_tokens", F.lit(config.window)))
    )
    slots = F.transform(
        F.slice("template", F.col("start") + 1, F.col("width")), _is_placeholder
    )
    return (
        _explode_windows(templates, config.window)
        .select(
            "hash",
            "item",
            "item_tokens",
            "start",
            "width",
            "values",
            slots.alias("slots"),
        )
        .distinct()
    )


def _with_template(rows: DataFrame, names: Column) -> DataFrame:
    """Replace ``text`` with its lower-case ``tokens`` and their ``template``."""
    units = UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS]

    def mask_token(raw_token: Column, token: Column) -> Column:
        # Digits sort before ":" and letters after it.
        return (
            F.when((token < ":") | token.isin(NUMBER_WORDS), NUMBER)
            .when(token.isin(units), UNIT)
            .when(names & (raw_token != token) & raw_token.rlike(_CAPITALISED), NAME)
            .otherwise(token)
        )

    rows = with_column_evaluated_once(
        rows, "written", F.regexp_extract_all("text", F.lit(_TOKEN), 0)
    )
    rows = with_column_evaluated_once(
        rows.drop("text"), "tokens", F.transform("written", lambda w: F.lower(w))
    )
    rows = with_column_evaluated_once(
        rows, "template", F.zip_with("written", "tokens", mask_token)
    )
    return rows.drop("written")


def _is_placeholder(token: Column) -> Column:
    return token.startswith("#")


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Emit a row per ``width``-token window, with its 0-based ``start``, ``hash`` and ``values``."""
    start, width = F.col("start"), F.col("width")

    def get_window(column: str) -> list[Column]:
        # Per-element access stays in whole-stage codegen and avoids copies. Hashing skips nulls.
        return [F.when(width > i, F.get(column, start + i)) for i in range(max_width)]

    num_slots = sum(
        F.when(_is_placeholder(token), 1).otherwise(0)
        for token in get_window("template")
    )
    literal_hash = F.xxhash64(*get_window("tokens"))
    template_hash = F.xxhash64(*get_window("template"))
    return (
        templates.filter(F.array_size("template") >= width)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.array_size("template") - width))
        )
        .withColumn(
            "hash", F.when(2 * num_slots > width, literal_hash).otherwise(template_hash)
        )
        .withColumn("values", F.slice("tokens", start + 1, width))
    )


def _filter_consistent_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Keep literal matches, and matches with ``changed`` slots whose run is consistent.

    A run is one alignment of one item, so it never has more windows than the item has tokens.
    """
    slot_pairs = F.filter(
        F.arrays_zip("slots", "values", "found"), lambda token: token["slots"]
    )
    window = F.struct(
        "start", "width", (F.col("values") != F.col("found")).alias("changed")
    )
    alignment = (F.col("found_at") - F.col("start")).alias("alignment")
    runs = matches.groupBy(*ROW_KEY, "item", "item_tokens", alignment).agg(
        F.collect_set(window).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(slot_pairs))).alias("pairs"),
    )
    is_consistent = F.size(
        F.array_distinct("pairs.values")
    ) >= min_consistency * F.size("pairs")
    accepted_windows = F.filter(
        "windows", lambda match: F.col("consistent") | ~match["changed"]
    )
    return with_column_evaluated_once(runs, "consistent", is_consistent).select(
        *ROW_KEY, "item", "item_tokens", F.inline(accepted_windows)
    )
