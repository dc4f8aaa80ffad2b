"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detection runs twice: on the original text and on the deobfuscated text. Spans from the second pass
are mapped back, so all offsets are code point positions in the original text.

No identifier or obfuscation crosses a line feed, so lines are searched independently. An Arrow
regex prefilter selects the candidate lines, which is much faster than running the transducers.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.llm.corpus import map_texts, sanitized_text
from tillstream.llm.deobfuscation import (
    AT,
    CLOSING,
    DIGIT_NAME,
    DOT,
    OPENING,
    REPEAT_COUNTS,
    Transducer,
    build_homoglyph_map,
    normalise,
    source_span,
    standard_transducers,
)

PII_TYPES = ("email", "ip", "card", "phone")

# PII type, start offset, end offset and whether the match was obfuscated.
Span = tuple[str, int, int, bool]

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

# Lookbehinds and possessive quantifiers keep matching linear-time without changing the matches.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")

# After homoglyph replacement, any line with PII matches a prefilter pattern, obfuscated or not.
# False positives are allowed but false negatives are not, so each new obfuscation needs a pattern.
_SEPARATOR = rf"(?:[ ,._-]|{OPENING}|{CLOSING})"
_DIGIT = rf"(?:(?:[0-9]|{DIGIT_NAME})(?:{_SEPARATOR}|{DOT})*)"
_PREFILTER_PATTERNS = {
    "an at sign, plain or marked": rf"@|(?:{OPENING} ?|_){AT}(?: ?{CLOSING}|_)",
    "a bare at before a disguised dot": rf" {AT} .*(?:{OPENING}|[ _])(?:{DOT}|\.){_SEPARATOR}",
    "four numbers between dots": rf"(?:{_DIGIT}+(?:{DOT}|\.){_SEPARATOR}*){{3}}{_DIGIT}",
    "the ten digits that a phone or card has at least": rf"{_DIGIT}{{10}}",
    "a word for several digits": rf"(?:{'|'.join(REPEAT_COUNTS)})[ -]{DIGIT_NAME}",
    "a letter for a digit": "[0-9][oil]|[oil][0-9]",
}


def detect_pii(documents: DataFrame, redact: bool = False) -> DataFrame:
    """Return each document's PII ``spans``, sorted by start offset and then ``PII_TYPES`` order.

    End offsets are exclusive, and spans of different types may overlap. A span found only after
    deobfuscation is flagged ``disguised`` and never replaces a plain match. With ``redact``, the
    result also includes ``text`` with each span replaced by a placeholder such as ``[EMAIL]``.

    Null text is treated as empty and has no spans. Runtime is linear in text length. Rows are
    processed independently, regardless of their ids and other columns.
    """
    homoglyphs = build_homoglyph_map()
    transducers = standard_transducers(homoglyphs)
    # Every identifier contains a digit or "@", so skip texts with neither, plain or obfuscated.
    obfuscation_pattern = rf"\b{DIGIT_NAME}\b|{DOT}| \. |(?:{AT}|\.)(?: ?{CLOSING}|_)"
    candidate_pattern = f"[0-9@{''.join(homoglyphs)}]|(?i:{obfuscation_pattern})"
    # In case-insensitive matching, Python treats these two letters as "i" but Arrow does not.
    translation_table = str.maketrans(homoglyphs | dict.fromkeys("İı", "i"))

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, candidate_pattern), texts, ""
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, offset, line in _iter_candidate_lines(candidates, translation_table):
            for pii_type, start, end, is_obfuscated in _find_pii_spans(
                line, transducers
            ):
                spans[row].append(
                    (pii_type, offset + start, offset + end, is_obfuscated)
                )
        redacted = (
            {"text": list(map(_redact_spans, texts.to_pylist(), spans))}
            if redact
            else {}
        )
        return {"spans": spans} | redacted

    schema = f"{_SPANS_SCHEMA}, text string" if redact else _SPANS_SCHEMA
    return map_texts(documents.select("doc_id", sanitized_text()), scan_batch, schema)


def _iter_candidate_lines(
    texts: pa.Array, translation_table: dict[int, str]
) -> Iterator[tuple[int, int, str]]:
    """Yield (row index, offset within the text, line) for each line that passes the prefilter."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    candidate_indices = pc.indices_nonzero(
        _matches_prefilter(lines, translation_table)
    ).to_numpy()
    row_indices = pc.list_parent_indices(lines_by_text).to_numpy()[candidate_indices]
    lengths = pc.utf8_length(lines).to_numpy() + 1
    starts = np.cumsum(lengths) - lengths
    offsets = (
        starts[candidate_indices]
        - starts[lines_by_text.offsets.to_numpy()[row_indices]]
    )
    return zip(
        row_indices.tolist(),
        offsets.tolist(),
        lines.take(candidate_indices).to_pylist(),
    )


def _matches_prefilter(lines: pa.Array, translation_table: dict[int, str]) -> pa.Array:
    has_homoglyph = pc.match_substring_regex(
        lines, f"[{''.join(map(chr, translation_table))}]"
    )
    translated = [
        line.translate(translation_table)
        for line in lines.filter(has_homoglyph).to_pylist()
    ]
    normalised = pc.replace_with_mask(
        lines, has_homoglyph, pa.array(translated, lines.type)
    )
    return pc.match_substring_regex(
        normalised, "|".join(_PREFILTER_PATTERNS.values()), ignore_case=True
    )


def _find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    plain_spans = set(_match_identifiers(text))
    deobfuscated_spans = set()
    if rewrites := normalise(text, transducers):
        for pii_type, start, end in _match_identifiers(rewrites[-1].text):
            deobfuscated_spans.add((pii_type, *source_span(rewrites, start, end)))
    spans = [
        (*span, span not in plain_spans) for span in plain_spans | deobfuscated_spans
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))


def _match_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        position = 0
        while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(
            text, position
        ):
            yield "email", *match.span()
            position = match.end()
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first span's type."""
    parts, position = [], 0
    for pii_type, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{pii_type.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
