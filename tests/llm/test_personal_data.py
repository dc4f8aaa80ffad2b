"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow as pa

from tests.llm.texts import (
    collect_by_doc_id,
    make_corpus_df,
    documents_with_invalid_ids,
)
from tests.support import collect_dicts
from tillstream.llm import personal_data
from tillstream.llm.deobfuscation import (
    build_homoglyph_map,
    normalise,
    source_span,
    standard_transducers,
)
from tillstream.llm.personal_data import PII_TYPES, detect_pii

OBFUSCATED_PII = {
    "jane.doe [at] mail [dot] example [dot] org": "email",
    "jane(AT)example(DOT)org": "email",
    "jane at example dot org": "email",
    "jane dot doe at mail.example dot org": "email",
    "jane_at_example.org": "email",
    "jane @ example . org": "email",
    "jane{@}example[.]org": "email",
    "jeanne arobase exemple point fr": "email",
    "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ": "email",
    "j\u0430n\u0435@\u0435xample.\u043erg": "email",
    "jane\u200b@\u200bexample.org": "email",
    "192[.]0[.]2[.]44": "ip",
    "one nine two dot zero dot two dot four four": "ip",
    "١٩٢.٠.٢.٤٤": "ip",
    "four one one one 1111 1111 one one one one": "card",
    "𝟒𝟏𝟏𝟏\u00a0①①①①\u20131111 1111": "card",
    "plus one five five five, five five five, zero one zero zero": "phone",
    "plus one triple five triple five oh one double oh": "phone",
    "+1 (555) 555-Ol0O": "phone",
    "+49 null drei null 555 eins zwei drei": "phone",
}


def is_luhn_valid(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def reference_spans(text):
    """Return the PII spans found by a naive regex implementation."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and is_luhn_valid(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind in PII_TYPES
        for match in re.finditer(patterns[kind], text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_implementation(spark):
    rng = Random(0)
    fragments = [
        *"a_@.. -+()09😀\n",
        "b.c",
        "255",
        "256.",
        "1.0.",
        "4111 1111",
        "11111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)] + [
        "a@b.c_d@e.f"
    ]
    spans_by_doc = collect_by_doc_id(detect_pii(make_corpus_df(spark, texts)), "spans")
    for doc_id, spans in spans_by_doc.items():
        plain_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if not s["disguised"]
        ]
        assert plain_spans == reference_spans(texts[doc_id])
    assert {span["kind"] for spans in spans_by_doc.values() for span in spans} == set(
        PII_TYPES
    )


def test_obfuscated_span_has_exact_source_offsets(spark):
    prefix = "😀 ﬁrst\u200b write:\n"
    suffix = "\nthen wait"
    texts = [prefix + obfuscated + suffix for obfuscated in OBFUSCATED_PII]
    rows_by_doc = collect_by_doc_id(
        detect_pii(make_corpus_df(spark, texts), redact=True)
    )
    for doc_id, (obfuscated, kind) in enumerate(OBFUSCATED_PII.items()):
        span = {
            "kind": kind,
            "start": len(prefix),
            "end": len(prefix + obfuscated),
            "disguised": True,
        }
        assert span in rows_by_doc[doc_id]["spans"], obfuscated
        assert rows_by_doc[doc_id]["text"] == f"{prefix}[{kind.upper()}]{suffix}"


def test_detects_obfuscated_pii_without_surrounding_context(spark):
    assert all(
        collect_by_doc_id(
            detect_pii(make_corpus_df(spark, OBFUSCATED_PII)), "spans"
        ).values()
    )


def test_no_false_positives_in_ordinary_prose(spark):
    texts = [
        "The report is available at example.org, and one or two copies are at home.",
        "We met at noon. Dot came at nine, plus two friends.",
        "Version 1.2.3 of 2024-01-15 costs 1 000 000, or 300.1.2.3 in code.",
        "He looked at the point of the needle, and arrived at a point in time.",
        "She stared at the dot on the wall.",
    ]
    assert not any(
        collect_by_doc_id(detect_pii(make_corpus_df(spark, texts)), "spans").values()
    )


def test_only_candidate_pii_lines_are_normalised(spark, monkeypatch):
    prose = "Un point de vue\u00a0– one or two at home in 2024, version 1.2.3"
    texts = [prose, f"{prose}\n\njane at example dot org\n{prose}"]
    normalise_calls = []

    def normalise_spy(text, transducers):
        normalise_calls.append(text)
        return normalise(text, transducers)

    monkeypatch.setattr(personal_data, "normalise", normalise_spy)
    monkeypatch.setattr(
        personal_data, "map_texts", lambda df, search, _: search(pa.array(texts))
    )
    assert list(map(len, detect_pii(make_corpus_df(spark, texts))["spans"])) == [0, 1]
    assert normalise_calls == ["jane at example dot org"]


def test_line_prefilter_gives_same_spans_as_full_text_scan(spark):
    rng = Random(0)
    transducers = standard_transducers(build_homoglyph_map())
    digit = [*"0125Ol９⑩", "one", "FÜNF", "sıx", "t\u200bwo", "\u043ene", "triple oh"]
    separator = ["", " ", " ", "-", ", ", ") ", "\u00a0"]
    dot = [".", "。", " dot ", " . ", "[.]", " ( DOT ) ", "_punkt_", " poınt "]
    at = ["@", "＠", " at ", " \u0430t ", "[at]", " { AT } ", "_arroba_"]
    boundary = ["\n", "\r\n", "\n\n", "😀\n", "\u200b\n\u200b", " "]
    templates = [
        [["jane", "é"], at, ["example", "one"], dot, ["org", "İNFO"]],
        [digit, dot] * 3 + [digit],
        [digit, separator, digit, dot] * 3 + [digit],
        *([["+", "plus "], *[digit, separator] * length] for length in (4, 10, 16)),
    ]
    texts = [
        "1\n" + "".join(map(rng.choice, [*rng.choice(templates), boundary] * 3))
        for _ in range(5000)
    ]
    spans_by_doc = collect_by_doc_id(detect_pii(make_corpus_df(spark, texts)), "spans")
    for doc_id, spans in spans_by_doc.items():
        expected = personal_data._find_pii_spans(texts[doc_id], transducers)
        assert [tuple(span.values()) for span in spans] == expected, texts[doc_id]
    assert {span["kind"] for spans in spans_by_doc.values() for span in spans} == set(
        PII_TYPES
    )


def test_offsets_reset_after_null_empty_and_duplicate_texts(spark):
    texts = [None, "", "\n\n", "é\n\na@b.c\n", "é\n\na@b.c\n", None, "a@b.c"]
    df = spark.createDataFrame(
        [(7, text) for text in texts], "doc_id bigint, text string"
    )
    rows = collect_dicts(detect_pii(df.coalesce(1)))
    starts = [[span["start"] for span in row["spans"]] for row in rows]
    assert starts == [[], [], [], [3], [3], [], [0]]


def test_unmodified_characters_map_back_to_source_offsets():
    rng = Random(0)
    transducers = standard_transducers(build_homoglyph_map())
    fragments = ["Q", " ", "one ", " dot ", "[at]", "\u200b", "ﬃ", "９", "😀", "plus "]
    for _ in range(500):
        text = "".join(rng.choices(fragments, k=30))
        rewrites = normalise(text, transducers)
        matches = re.finditer("Q", rewrites[-1].text)
        source_spans = [source_span(rewrites, *match.span()) for match in matches]
        assert source_spans == [match.span() for match in re.finditer("Q", text)]


def test_detects_pii_after_very_long_repeated_prefix(spark):
    fragments = ["a", "1", "1.", "1 ", "+1", "one ", "a at ", "é"]
    texts = [fragment * 200_000 + "\njane@example.org" for fragment in fragments]
    for doc_id, spans in collect_by_doc_id(
        detect_pii(make_corpus_df(spark, texts)), "spans"
    ).items():
        assert (spans[-1]["kind"], spans[-1]["end"]) == ("email", len(texts[doc_id]))


def test_edge_case_rows_pass_through_unredacted(unruly):
    rows = collect_dicts(detect_pii(unruly, redact=True))
    expected = Counter((row[0], row[1] or "") for row in documents_with_invalid_ids())
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected
    assert not any(row["spans"] for row in rows)
