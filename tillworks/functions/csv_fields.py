"""Strict parsing and validation of RFC 4180 records.

Spark's built-in CSV parser repairs stray quotes, accepts numbers such as ``1e3`` and does not report
which field is invalid. These checks let a load reject malformed files and report the reason.
"""

import re
from collections.abc import Mapping, Sequence

from tillworks.functions.expressions import case_when, literal, record
from tillworks.sources.schemas import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# The only timestamp and number formats that a load accepts.
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?\d++(?:\.\d++)?\z"

# Values guaranteed to cast: dates valid in every year, and numbers too short to overflow.
_FAST_PATH_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_FAST_PATH_PATTERNS = {
    "timestamp_ntz": rf"[12]\d\d\d-(?:{_FAST_PATH_MONTH_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,18}+",
}


def has_valid_quoting(line: str) -> str:
    """Check that every quote in a record opens a field, closes one or is escaped by doubling."""
    return f"{line} RLIKE {literal(_RECORD)}"


def split_record(line: str) -> str:
    """Split a record into an array of fields, keeping quotes; null if the quoting is invalid."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {has_valid_quoting(line)}
            THEN regexp_extract_all(',' || {line}, {literal(f",({_FIELD})")}, 1)
    END"""


def unquote(token: str) -> str:
    """Strip the enclosing quotes from a ``split_record`` field and unescape doubled quotes."""
    unescaped = f"""replace(substr({token}, 2, length({token}) - 2), '""', '"')"""
    return f"""if(startswith({token}, '"'), {unescaped}, {token})"""


def parse_field(text: str, sql_type: str) -> str:
    """Cast a validated field to ``sql_type``. Blank fields become null; strings are not trimmed."""
    if sql_type == "string":
        return f"if({_is_blank(text)}, NULL, {text})"
    return f"try_cast({text} AS {sql_type})"


def record_rejection_reason(
    line: str, feed: str, schemas: Mapping[str, Sequence[Field]]
) -> str:
    """Validate a record against its feed's schema; return the rejection reason, or null if valid.

    One fast-path regex per feed accepts clearly valid records. Only the remaining records are
    split and validated field by field, which is ten times as expensive.
    """
    matches_fast_path = case_when(
        feed,
        {
            name: f"{line} RLIKE {literal(_fast_path_record_pattern(f))}"
            for name, f in schemas.items()
        },
    )
    column_specs = case_when(
        feed, {name: _column_specs_array(fields) for name, fields in schemas.items()}
    )
    sql_types = sorted(
        {field.sql_type for fields in schemas.values() for field in fields}
    )
    field_error = case_when(
        "c.sql_type", {t: _field_rejection_reason("f", t, "c.width") for t in sql_types}
    )
    field_errors = f"""zip_with(
        transform(r.tokens, t -> {unquote("t")}), r.columns,
        (f, c) -> if({_is_blank("f")}, NULL, {field_error})
    )"""
    rejection_reason = f"""CASE
        WHEN r.columns IS NULL THEN 'unknown_feed'
        WHEN NOT array_size(r.tokens) <=> array_size(r.columns) THEN 'bad_fields'
        ELSE get(array_compact({field_errors}), 0)
    END"""
    # Bind the split record via a one-element array so it is evaluated once, and only if needed.
    tokenized = record({"tokens": split_record(line), "columns": column_specs})
    return f"if({matches_fast_path}, NULL, transform(array({tokenized}), r -> {rejection_reason})[0])"


def _is_blank(text: str) -> str:
    return f"btrim({text}, ' \\t') = ''"


def _field_rejection_reason(text: str, sql_type: str, max_length: str) -> str:
    if sql_type == "string":
        return f"if(length({text}) > {max_length}, 'too_long', NULL)"
    if sql_type == "timestamp_ntz":
        pattern, reason = _TIMESTAMP, "bad_timestamp"
    else:
        pattern = _DECIMAL if sql_type.startswith("decimal") else _INTEGER
        reason = "bad_number"
    is_castable = f"try_cast({text} AS {sql_type}) IS NOT NULL"
    return f"if({text} RLIKE {literal(pattern)} AND {is_castable}, NULL, '{reason}')"


def _column_specs_array(fields: Sequence[Field]) -> str:
    column_specs = (
        record(
            {
                "sql_type": literal(field.sql_type),
                "width": f"int({literal(field.width)})",
            }
        )
        for field in fields
    )
    return f"array({', '.join(column_specs)})"


def _fast_path_record_pattern(fields: Sequence[Field]) -> str:
    patterns = (f"(?:{_fast_path_value_pattern(field)})?+" for field in fields)
    return (
        r"\A" + ",".join(f'(?:"{pattern}"|{pattern})' for pattern in patterns) + r"\z"
    )


def _fast_path_value_pattern(field: Field) -> str:
    if field.sql_type == "string":
        return f'[^",]{{0,{field.width or ""}}}+'
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", field.sql_type):
        integer_digits = int(decimal_match[1]) - int(decimal_match[2])
        return rf"-?\d{{1,{integer_digits - 1}}}+(?:\.\d++)?+"
    return _FAST_PATH_PATTERNS[field.sql_type]
