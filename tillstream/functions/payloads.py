"""JSON payload parsing and serialization. Malformed input yields null instead of raising."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.money import is_finite
from tillstream.schema import EVENT_FIELDS, Field

# Lenient JSON is standard JSON plus unquoted NaN and Infinity, which Python producers write.
_LENIENT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the text in
# an array, followed by a sentinel that no producer can predict, and check that the sentinel is the
# second element.
_SENTINEL = secrets.randbits(62)

# The field that Spark populates when a payload is malformed or has a field of the wrong type.
_CORRUPT_RECORD_COLUMN = "_unparsed_text"

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Resumes at the end of the previous match. Group 1 captures strings and other non-numeric tokens;
# group 2 captures the next number.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-I)*+)({JSON_NUMBER})'

_SPARK_TYPES = {"string": "string", "integer": "int", "number": "double"}

# Maps the type names that Spark reports for a parsed variant to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row.

    During predicate pushdown, Catalyst inlines an ordinary projection into every filter, which
    would parse a payload once per condition. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expression))


def decode_payload(value: Column) -> Column:
    """Decode a message value to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_fields(text: Column, fields: Sequence[Field] = EVENT_FIELDS) -> Column:
    """Parse lenient JSON into a struct of ``fields`` for ``extract_field`` and ``is_well_formed``."""
    schema = ", ".join(
        f"`{field.name}` {_SPARK_TYPES[field.json_type]}" for field in fields
    )
    options = _LENIENT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options)


def is_well_formed(text: Column, parsed: Column) -> Column:
    """Return false for malformed JSON, even if Spark recovered partial results from it."""
    return parsed[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text)


def extract_field(text: Column, parsed: Column, field: Field) -> Column:
    """Extract one typed field.

    On a type mismatch, a numeric field is null and a string field holds the value's JSON text.
    """
    value = parsed[field.name]
    if field.pattern:
        # Spark reformats numbers, so reparse the rare ids that start like one to get the raw text.
        raw_value = F.when(
            value.between("-", ":"), extract_raw_scalars(text, field.name)[field.name]
        )
        return F.coalesce(raw_value, value)
    if field.json_type != "number":
        return value
    # Spark also reads the strings "NaN" and "Infinity" as doubles, so reparse only the rare
    # non-finite values to check whether they were quoted.
    variant_value = F.from_json(text, f"`{field.name}` variant", _LENIENT_JSON_OPTIONS)[
        field.name
    ]
    is_quoted = (
        value.isNotNull()
        & ~is_finite(value)
        & (F.schema_of_variant(variant_value) == "STRING")
    )
    return F.when(is_quoted, None).otherwise(value)


def extract_raw_scalars(text: Column, *field_names: str) -> Column:
    """Extract top-level fields as a struct of strings, preserving numbers exactly as written."""
    quoted_json = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    return F.from_json(
        quoted_json,
        ", ".join(f"`{name}` string" for name in field_names),
        _LENIENT_JSON_OPTIONS,
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is a lenient JSON object."""
    return F.from_json(text, "map<string,string>", _LENIENT_JSON_OPTIONS).isNotNull()


def is_json_value(text: Column) -> Column:
    """Check whether the text is a single lenient JSON value of any type, with no trailing content."""
    return F.get(
        F.from_json(_wrap_with_sentinel(text), "array<string>", _LENIENT_JSON_OPTIONS),
        1,
    ).eqNullSafe(str(_SENTINEL))


def unquote_json_string(text: Column) -> Column:
    """Return the unquoted content if the text is a single JSON string, otherwise null."""
    return json_string(F.try_variant_get(_parse_with_sentinel(text), "$[0]", "variant"))


def json_members(text: Column) -> Column:
    """Parse a standard JSON object into ``map<string,variant>``, or return null for other input.

    Unlike parsing with a schema, this includes undeclared keys, preserves each value's JSON type
    and distinguishes a null value from a missing key.
    """
    return F.try_variant_get(_parse_with_sentinel(text), "$[0]", "map<string,variant>")


def json_member(text: Column, name: str) -> Column:
    """Extract one member as a variant, without the cost of unpacking all ``json_members``."""
    return F.try_variant_get(_parse_with_sentinel(text), f'$[0]["{name}"]', "variant")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{_SENTINEL}]"))


def _parse_with_sentinel(text: Column) -> Column:
    parsed = F.try_parse_json(_wrap_with_sentinel(text))
    validated = F.filter(
        F.array(parsed),
        lambda pair: F.try_variant_get(pair, "$[1]", "long") == _SENTINEL,
    )
    return F.get(validated, 0)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return F.try_element_at(type_map, spark_type)


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def encode_json(fields: Sequence[Field] = EVENT_FIELDS) -> Column:
    """Serialize the columns named in ``fields`` as one JSON object."""
    return F.to_json(F.struct(*(field.name for field in fields)))
