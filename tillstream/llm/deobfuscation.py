"""Transducers that deobfuscate text and track character offsets back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
LOOKALIKES = {
    **dict(zip("авеікмнорстухѕјԁ", "abeikmhopctyxsjd")),
    **dict(zip("АВЕІКМНОРСТУХЅЈ", "ABEIKMHOPCTYXSJ")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
}

# Soft hyphen; zero-width space, non-joiner and joiner; word joiner; byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# The digits 0 to 9 in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
DIGITS["oh"] = "0"
REPEAT_COUNTS = {"double": 2, "triple": 3}

# Spelled-out forms of "@" and "." in the same languages.
AT = "(?:at|arobase|arroba)"
DOT = "(?:dot|point|punkt|punto)"

# Common top-level domains, excluding those that are also common English words.
TOP_LEVEL_DOMAIN = "(?:com|org|net|edu|gov|mil|int|info|biz|io|ai|co|uk|de|fr|es|eu|ca|au|ch|nl|ru|cn|jp)"

DIGIT_NAME = f"(?:{'|'.join(DIGITS)})"
OPENING, CLOSING = r"[\[({<]", r"[\])}>]"

_SPOKEN_DIGITS = rf"(?:({'|'.join(REPEAT_COUNTS)})[ -])?({DIGIT_NAME})\b"

# Matches numbers with lookalike letters substituted for digits.
_LETTERED_NUMBER = re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b")
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")


@dataclass(frozen=True)
class RewrittenText:
    """Rewritten text and its ordered edits, each ``(start, end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the rewritten text to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        source_position = source_end + position - end
        return source_position, source_position + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged.

    Same-length replacements map to the source character by character, so no edit is recorded.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, source: str) -> RewrittenText:
        edits: list[tuple[int, int, int, int]] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return RewrittenText(self.pattern.sub(replace_and_record, source), edits)


def build_homoglyph_map() -> dict[str, str]:
    """Map Unicode digits, compatibility forms and lookalikes to ASCII, and invisible chars to ""."""
    mapping = {}
    for char in map(chr, range(0x80, 0x1FC00)):
        if char.isdecimal():
            mapping[char] = str(unicodedata.decimal(char))
        elif (normalised := unicodedata.normalize("NFKC", char)).isascii():
            mapping[char] = normalised
    return mapping | LOOKALIKES | dict.fromkeys(INVISIBLE_CHARS, "")


def standard_transducers(homoglyphs: dict[str, str]) -> list[Transducer]:
    """Build the default chain: homoglyphs, spelled-out digits and signs, obfuscated "@" and "."."""

    def compile_rule(pattern: str, output: Callable[[re.Match], str]) -> Transducer:
        return Transducer(re.compile(pattern, re.IGNORECASE), output)

    def delimited_pattern(word: str, symbol: str) -> str:
        return rf" ?{OPENING} ?(?:{word}|{symbol}) ?{CLOSING} ?|_{word}_"

    single_char_map = {
        ord(char): value for char, value in homoglyphs.items() if len(value) == 1
    }
    length_changing_chars = "".join(
        char for char, value in homoglyphs.items() if len(value) != 1
    )
    dot = delimited_pattern(DOT, r"\.") + rf"|(?<=\w) (?:{DOT}|\.) (?=\w)"
    label = "[a-z0-9-]{1,63}"
    spoken_domain = (
        rf"(?:{label}(?:\.|{dot})){{0,8}}{label}(?:{dot}){TOP_LEVEL_DOMAIN}\b"
    )
    spoken_at = rf"(?<=\w) (?:{AT}(?= {spoken_domain})|@) "
    return [
        Transducer(
            re.compile(r"[^\x00-\x7f].*"),
            lambda match: match[0].translate(single_char_map),
        ),
        Transducer(
            re.compile(rf"[^\x00-\x7f](?<=[{length_changing_chars}])"),
            lambda match: homoglyphs[match[0]],
        ),
        compile_rule(
            rf"\b{_SPOKEN_DIGITS}(?:,?[ -](?={_SPOKEN_DIGITS}))?",
            _replace_spoken_digits,
        ),
        Transducer(
            _LETTERED_NUMBER, lambda match: match[0].translate(_LETTERS_AS_DIGITS)
        ),
        compile_rule(r"\bplus ?(?=[0-9])", lambda _: "+"),
        # A bare "at" is ordinary prose unless it is followed by an obfuscated domain.
        compile_rule(f"{delimited_pattern(AT, '@')}|{spoken_at}", lambda _: "@"),
        compile_rule(dot, lambda _: "."),
    ]


def _replace_spoken_digits(match: re.Match) -> str:
    repeat, name = (word.lower() for word in match.groups("")[:2])
    return DIGITS[name] * REPEAT_COUNTS.get(repeat, 1) if name in DIGITS else match[0]


def normalise(text: str, transducers: Sequence[Transducer]) -> list[RewrittenText]:
    """Return the rewrites that changed the text, in order. The last holds the normalised text."""
    rewrites = []
    for transducer in transducers:
        rewrite = transducer(text)
        if rewrite.text != text:
            rewrites.append(rewrite)
            text = rewrite.text
    return rewrites


def source_span(
    rewrites: Sequence[RewrittenText], start: int, end: int
) -> tuple[int, int]:
    """Map a span of the normalised text back through all rewrites."""
    for rewrite in reversed(rewrites):
        start, end = rewrite.source_span(start, end)
    return start, end
