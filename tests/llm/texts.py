"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string"

SYLLABLES = {
    "north": "sk ra vik holm dal ster bjo rn fe ld gu nn tor sva".split(),
    "south": "ma lo ti ca pe si zu ña bel ori ez ua ché di".split(),
    "east": "ко ва ри ну де ст ой ля ми жа пе ты".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    """size shard slot kept score words lines node count row key key_id key_hash
offset weight start place hash source_key block copy uses""".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words, language="north"):
    rng, syllables = Random(seed), SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words=60, language="north", line_words=12):
    words = generate_words(seed, num_words, language)
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def make_document(doc_id, text, lang="north", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_corpus_df(spark, texts):
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    return make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def collect_by_doc_id(df, column=None):
    return {row["doc_id"]: row[column] if column else row for row in collect_dicts(df)}


def edge_case_documents():
    """Return documents with unique IDs and edge-case values in the other columns."""
    return [
        make_document(-(2**63), generate_text(1)),
        make_document(0, None, None, None),
        make_document(1, ""),
        make_document(2, " \t\r\n\x0b\x0c\n "),
        make_document(3, "One"),
        make_document(4, " oNE\n", source=""),
        make_document(5, "12 345 -- ?!"),
        make_document(
            6, "a\u00a0b \x1c c\x85d \x00 😀 É é İ ß <|endoftext|> \u2028", source="😀"
        ),
        make_document(7, "x" * 50_000),
        make_document(8, generate_text(2, 40_000), source=None),
        make_document(9, generate_text(1), source="\uffff"),
        make_document(10, generate_text(1).upper().replace("\n", "\r\n")),
        make_document(11, "\n".join(["again and again and again"] * 50)),
        make_document(12, generate_text(3, language="south"), "south"),
        make_document(2**63 - 1, generate_text(4, language="east"), "east"),
    ]


def documents_with_invalid_ids():
    """Return the edge-case documents plus null IDs, duplicate rows and an ID with two texts."""
    return [
        *edge_case_documents(),
        make_document(None, generate_text(5)),
        make_document(None, generate_text(6)),
        *[make_document(None, None, None, None)] * 2,
        *[make_document(20, generate_text(7))] * 3,
        make_document(21, generate_text(8)),
        make_document(21, generate_text(9)),
    ]


def with_conflicting_columns(df):
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})
