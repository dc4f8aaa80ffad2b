"""Strict schema validation that producers apply before publishing.

Each violation has a code: ``not_object``, ``extra_field``, or one of ``required``, ``type``,
``pattern``, ``enum``, ``minimum`` and ``format`` followed by a colon and the field name. The
same rules can be applied to JSON text or, more cheaply, to typed columns before serialization.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import is_finite
from tillstream.functions.payloads import (
    evaluate_once,
    json_member,
    json_members,
    json_number,
    json_string,
)
from tillstream.functions.times import parse_rfc3339
from tillstream.operators.cleaning import NOT_OBJECT
from tillstream.schema import EVENT_FIELDS, Field

# Regular expressions for the simplest representation of each JSON type.
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "integer": r"(?:0|[1-9][0-9]{0,17})",
    "number": r"(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,20})?",
}
_ANY_TEXT = '[^"]*+'
_NEVER_MATCH = "(?!)"


def validate_payloads(
    rows: DataFrame,
    text: Column,
    *,
    fields: Sequence[Field] = EVENT_FIELDS,
    check_formats: bool = False,
) -> DataFrame:
    """Validate JSON payloads, adding ``is_valid`` and ``violations`` (sorted violation codes).

    Date-time formats are only enforced when ``check_formats`` is set. Most payloads are valid and
    use the standard layout, so a single-regex fast path accepts those and only the rest are parsed.
    """
    members = F.col("_members")
    value_cols, conditions = {}, {}
    for field in fields:
        member = members[field.name]
        col_name = f"_{field.name}"
        value_cols[col_name] = (
            json_string(member) if field.json_type == "string" else json_number(member)
        )
        conditions |= _rule_violations(
            field, member.isNotNull(), F.col(col_name), check_formats
        )
    known_field_count = sum(
        members[field.name].isNotNull().cast("int") for field in fields
    )
    conditions["extra_field"] = F.size(members) > known_field_count

    matches_fast_path = (
        F.lit(False)
        if check_formats
        else text.rlike(_fast_path_payload_pattern(fields)).eqNullSafe(True)
    )
    violations = (
        F.when(F.col("_cleared"), F.array())
        .when(members.isNull(), F.array(F.lit(NOT_OBJECT)))
        .otherwise(_violation_codes(conditions))
    )
    parsed_df = (
        rows.withColumn("_cleared", matches_fast_path)
        .withColumn(
            "_members", evaluate_once(F.when(~F.col("_cleared"), json_members(text)))
        )
        .withColumns(value_cols)
    )
    return _with_validation_result(parsed_df, violations).select(
        *rows.columns, "is_valid", "violations"
    )


def validate_records(
    records: DataFrame,
    *,
    fields: Sequence[Field] = EVENT_FIELDS,
    check_formats: bool = False,
) -> DataFrame:
    """Validate typed columns as ``validate_payloads`` would validate their JSON encoding.

    The encoding omits nulls, and JSON numbers cannot represent NaN or infinity.
    """
    conditions = {}
    for field in fields:
        column = F.col(field.name)
        number = column.cast("double")
        value = (
            column if field.json_type == "string" else F.when(is_finite(number), number)
        )
        conditions |= _rule_violations(field, column.isNotNull(), value, check_formats)
    return _with_validation_result(records, _violation_codes(conditions)).select(
        *records.columns, "is_valid", "violations"
    )


def require_valid(value: Column) -> Column:
    """Return ``value`` for rows that passed validation, and fail the job on any other row.

    Guarding the value rather than the row keeps the optimiser from pushing the check below a
    join or a filter that was meant to remove the invalid rows.
    """
    message = F.concat(F.lit("invalid event: "), F.array_join("violations", ", "))
    return F.when(F.col("is_valid"), value).otherwise(F.raise_error(message))


def check_datetimes(
    rows: DataFrame, text: Column, field: str = "timestamp"
) -> DataFrame:
    """Filter to JSON objects whose ``field`` is a string and validate it as an RFC 3339 date-time.

    Adds ``time_text``, ``is_datetime`` and ``instant``.
    """
    return (
        rows.withColumn("_member", evaluate_once(json_member(text, field)))
        .withColumn("time_text", json_string(F.col("_member")))
        .filter(F.col("time_text").isNotNull())
        .withColumn("instant", parse_rfc3339(F.col("time_text")))
        .select(
            *rows.columns,
            "time_text",
            F.isnotnull("instant").alias("is_datetime"),
            "instant",
        )
    )


def _rule_violations(
    field: Field, is_present: Column, value: Column, check_formats: bool
) -> dict[str, Column]:
    """Map a field's violation codes to conditions. ``value`` is null unless its type matches."""
    has_wrong_type = value.isNull()
    if field.json_type == "integer":
        has_wrong_type |= value % 1 != 0
    conditions = {"required": ~is_present, "type": is_present & has_wrong_type}
    if field.pattern is not None:
        conditions["pattern"] = ~value.rlike(rf"^(?:{field.pattern})\n?\z")
    if field.allowed is not None:
        conditions["enum"] = is_present & (value.isNull() | ~value.isin(*field.allowed))
    if field.minimum is not None:
        conditions["minimum"] = value < field.minimum
    if field.is_datetime and check_formats:
        conditions["format"] = value.isNotNull() & parse_rfc3339(value).isNull()
    return {f"{rule}:{field.name}": condition for rule, condition in conditions.items()}


def _fast_path_payload_pattern(fields: Sequence[Field]) -> str:
    """Build a regex matching only valid payloads in schema order, without escapes or exponents."""

    def build_object_pattern(patterns: Iterable[str]) -> str:
        members = (
            f'"{re.escape(field.name)}": ?{pattern}'
            for field, pattern in zip(fields, patterns)
        )
        return r"\{" + ", ?".join(members) + r"\}\z"

    # The layout lookahead fixes every quote's position, so no field pattern can overrun its string.
    layout_pattern = build_object_pattern(
        _FAST_PATH_VALUE_PATTERNS[field.json_type] for field in fields
    )
    return f"^(?={layout_pattern}){build_object_pattern(map(_fast_path_field_pattern, fields))}"


def _fast_path_field_pattern(field: Field) -> str:
    if field.json_type == "string":
        choices = "|".join(map(re.escape, field.allowed or ()))
        enum_lookahead = "" if field.allowed is None else f'(?=(?:{choices})")'
        return f'"{enum_lookahead}(?:{field.pattern or _ANY_TEXT})"'
    if field.minimum is None or field.minimum <= 0:
        return "[0-9.]++"
    return "[1-9][0-9.]*+" if field.minimum <= 1 else _NEVER_MATCH


def _violation_codes(conditions: Mapping[str, Column]) -> Column:
    # Concatenating and splitting strings supports codegen, whereas filtering an array does not.
    joined_codes = F.concat_ws(
        "\n", *(F.when(conditions[code], code) for code in sorted(conditions))
    )
    return F.regexp_extract_all(joined_codes, F.lit(".+"), 0)


def _with_validation_result(rows: DataFrame, violations: Column) -> DataFrame:
    validated_df = rows.withColumn("violations", evaluate_once(violations))
    return validated_df.withColumn("is_valid", F.size("violations") == 0)
