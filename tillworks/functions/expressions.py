"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | Decimal | date | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape braces because Spark substitutes ${...} variables even inside string literals.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int | float | Decimal):
        return str(value)
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def identifier(name: str) -> str:
    """Quote a column name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    """Check whether ``value`` is in ``allowed``; null if ``value`` is null."""
    return f"({value} IN ({', '.join(map(literal, allowed))}))"


def in_range(value: str, low: Scalar, high: Scalar) -> str:
    """Check whether ``value`` is in an inclusive range; ``None`` leaves that side unbounded."""
    bounds = {">=": low, "<=": high}
    predicates = [
        f"{value} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return f"({' AND '.join(predicates) or 'true'})"


def translate(
    value: str, mapping: Mapping[str, Scalar], otherwise: str = "NULL"
) -> str:
    """Look up ``value`` in ``mapping``, falling back to the expression ``otherwise``."""
    return case_when(
        value, {key: literal(result) for key, result in mapping.items()}, otherwise
    )


def case_when(value: str, branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that selects the branch matching ``value``, or ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {when_clauses} ELSE {otherwise} END"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per entry of ``records``."""
    return f"inline(array({', '.join(map(record, records))}))"


def first_row_by(*sort_keys: str) -> str:
    """Build an aggregate returning a struct of ``sort_keys`` from a group's first row, nulls last.

    Each key is a column name; a leading minus sorts a numeric column descending. Unlike a ranking
    window, this is partially aggregated before the shuffle, so skewed groups add no extra cost.
    """
    fields = {}
    for key in sort_keys:
        fields[f"{key} missing"] = f"{key} IS NULL"
        fields[key] = key
    return f"min({record(fields)})"


def key_hash(*keys: str) -> str:
    """Compute a 64-bit hash of the keys as strings, so equal numbers of different types match."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]
