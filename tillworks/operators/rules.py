"""Declarative data quality rules, evaluated together as Spark aggregates.

Bounds are inclusive. Only ``expect_not_null`` fails on nulls; the other rules ignore them, and pass
when there are no values to check. The exception is the mean rule: an undefined mean fails.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.functions.expressions import (
    Scalar,
    explode_records,
    identifier,
    is_in,
    literal,
    aliased_columns,
    in_range,
)
from tillworks.functions.numbers import percent, safe_divide
from tillworks.operators.frames import Save, union_all, unsaved
from tillworks.operators.joins import lookup_join
from tillworks.operators.weights import (
    WEIGHT_COLUMN,
    count_rows,
    sum_rows,
    with_row_weight,
)

TRAFFIC_LIGHT_EXPR = (
    "CASE WHEN NOT passed THEN 'red' WHEN unexpected > 0 THEN 'yellow' ELSE 'green' END"
)

_SUMMARY_AGGREGATES = {
    "rules_passed": "int(count_if(passed))",
    "rules_failed": "int(count_if(NOT passed))",
    "rules_total": "int(count(*))",
    "suite_passed": "count_if(NOT passed) = 0",
    "quality_score": "int(100 * count_if(passed) DIV greatest(count(*), 1))",
}


class QualityGateError(RuntimeError):
    """Raised when data fails at least one rule of a quality gate."""


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column. Build rules with the ``expect_`` functions.

    ``observed``, ``unexpected`` and ``passed`` are aggregate expressions over the table.
    ``offends`` is the predicate that matches violating rows, set only for row-level rules.
    """

    kind: str
    column: str
    observed: str
    unexpected: str
    passed: str
    offends: str | None = None
    mostly: float = 1.0

    @property
    def name(self) -> str:
        return (
            f"{self.kind}_between"
            if self.column == "*"
            else f"{self.column}_{self.kind}"
        )

    @property
    def rejects_rows(self) -> bool:
        """Whether the rule identifies individual invalid rows and allows no violations."""
        return self.kind == "unique" or (self.offends is not None and self.mostly == 1)


def expect_not_null(column: str) -> Rule:
    """Expect the column to contain no nulls."""
    return _build_row_rule(
        "not_null", column, "true", f"{identifier(column)} IS NULL", 1.0
    )


def expect_in_set(column: str, values: Iterable[Scalar], mostly: float = 1.0) -> Rule:
    """Expect at least the fraction ``mostly`` of non-null values to be in ``values``."""
    column_expr = identifier(column)
    not_in_set = f"NOT {is_in(column_expr, values)}"
    return _build_row_rule(
        "in_set", column, f"{column_expr} IS NOT NULL", not_in_set, mostly
    )


def expect_between(column: str, low: Scalar, high: Scalar, mostly: float = 1.0) -> Rule:
    """Expect at least the fraction ``mostly`` of non-null values to be within the range."""
    column_expr = identifier(column)
    out_of_range = f"NOT {in_range(column_expr, low, high)}"
    return _build_row_rule(
        "between", column, f"{column_expr} IS NOT NULL", out_of_range, mostly
    )


def expect_unique(column: str) -> Rule:
    """Expect no duplicates. Every row with a duplicated value is unexpected, including the first."""
    duplicate_count = count_rows(f"{WEIGHT_COLUMN} > 1")
    return Rule(
        "unique", column, count_rows(), duplicate_count, passed=f"{duplicate_count} = 0"
    )


def expect_mean_between(column: str, low: Scalar, high: Scalar) -> Rule:
    """Expect the column mean to be within the range."""
    column_expr = identifier(column)
    mean = safe_divide(sum_rows(column_expr), count_rows(f"{column_expr} IS NOT NULL"))
    return Rule(
        "mean", column, mean, unexpected="NULL", passed=in_range(mean, low, high)
    )


def expect_row_count(low: int | None, high: int | None) -> Rule:
    """Expect the row count to be within the range."""
    row_count = count_rows()
    return Rule(
        "row_count",
        "*",
        row_count,
        unexpected="NULL",
        passed=in_range(row_count, low, high),
    )


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: ``rule_name, rule_kind, column_name, observed, unexpected, passed``.

    A failed rule never stops the others. All rules share one scan, except uniqueness rules, which
    each need a separate count by value. The input rows may be weighted.
    """
    if not rules:
        raise ValueError("there are no rules to validate")
    single_pass_rules = [rule for rule in rules if rule.kind != "unique"]
    results = (
        [_evaluate_rules(with_row_weight(df), single_pass_rules)]
        if single_pass_rules
        else []
    )
    results += [
        _evaluate_rules(_count_by_value(df, r.column), [r])
        for r in rules
        if r.kind == "unique"
    ]
    return union_all(results)


def summarise_quality(results: DataFrame) -> DataFrame:
    """Return one row with pass and fail counts, the overall result and a score out of 100."""
    return results.agg(*aliased_columns(**_SUMMARY_AGGREGATES))


def with_summary(results: DataFrame) -> DataFrame:
    """Add the ``summarise_quality`` columns to every rule result."""
    summary = results.agg(
        *aliased_columns(verdicts="collect_list(struct(*))", **_SUMMARY_AGGREGATES)
    )
    return summary.selectExpr("inline(verdicts)", *_SUMMARY_AGGREGATES)


def enforce_quality_gate(results: DataFrame) -> int:
    """Return the number of rules if all passed; otherwise raise ``QualityGateError``."""
    rows = results.select("rule_name", "passed").collect()
    failed = sorted(row.rule_name for row in rows if not row.passed)
    if failed:
        raise QualityGateError(
            f"{len(failed)} of {len(rows)} rules failed: {', '.join(failed)}"
        )
    return len(rows)


def grade_results(results: DataFrame) -> DataFrame:
    """Grade each rule red if it failed, yellow if it passed with violations, otherwise green."""
    return with_summary(results).selectExpr(
        "rule_kind",
        "column_name",
        "unexpected",
        f"{percent('unexpected', 'try_cast(observed AS BIGINT)', 2)} AS unexpected_pct",
        f"{TRAFFIC_LIGHT_EXPR} AS light",
        "quality_score",
    )


def flag_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], save: Save = unsaved
) -> DataFrame:
    """Add ``broken_columns``, listing the columns in which a row violates a zero-tolerance rule.

    Names are comma-separated in schema order; valid rows get an empty string. If ``save``
    materialises the duplicate values, they are computed once, and the input needs no shuffle when
    Spark finds them small enough to broadcast.
    """
    flagged_df = df
    violations_by_column: dict[str, list[str]] = {column: [] for column in df.columns}
    for index, rule in enumerate(rule for rule in rules if rule.rejects_rows):
        violation_expr = rule.offends or f"_repeated_{index}"
        if rule.kind == "unique":
            duplicates = _count_by_value(df, rule.column).filter(f"{WEIGHT_COLUMN} > 1")
            duplicate_flags = duplicates.selectExpr(
                identifier(rule.column), f"true AS {violation_expr}"
            )
            flagged_df = lookup_join(flagged_df, save(duplicate_flags), rule.column)
        violations_by_column[rule.column].append(violation_expr)
    name_exprs = [
        f"if({' OR '.join(conditions)}, {literal(column)}, NULL)"
        for column, conditions in violations_by_column.items()
        if conditions
    ]
    return flagged_df.selectExpr(
        *map(identifier, df.columns),
        f"concat_ws({', '.join([literal(','), *name_exprs])}) AS broken_columns",
    )


def split_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], save: Save = unsaved
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with their ``broken_columns``."""
    flagged_df = flag_invalid_rows(df, rules, save)
    valid_df = flagged_df.filter("broken_columns = ''").drop("broken_columns")
    return valid_df, flagged_df.filter("broken_columns <> ''")


def _build_row_rule(
    kind: str, column: str, row_filter: str, violation_expr: str, mostly: float
) -> Rule:
    if not 0 <= mostly <= 1:
        raise ValueError(f"mostly must lie between 0 and 1, not {mostly}")
    observed = count_rows(row_filter)
    unexpected = count_rows(violation_expr)
    # The threshold is a decimal literal, so exactly 95 of 100 meets 0.95.
    passed = f"{observed} - {unexpected} >= {literal(mostly)} * {observed}"
    return Rule(kind, column, observed, unexpected, passed, violation_expr, mostly)


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    column_expr = identifier(column)
    non_null_df = with_row_weight(df).filter(f"{column_expr} IS NOT NULL")
    return non_null_df.groupBy(column_expr).agg(
        *aliased_columns(**{WEIGHT_COLUMN: count_rows()})
    )


def _evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    results_expr = explode_records(
        {
            "rule_name": literal(rule.name),
            "rule_kind": literal(rule.kind),
            "column_name": literal(rule.column),
            "observed": f"double({rule.observed})",
            "unexpected": f"bigint({rule.unexpected})",
            "passed": f"({rule.passed}) IS TRUE",
        }
        for rule in rules
    )
    return df.selectExpr(results_expr)
