from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillworks.functions import dates, numbers, text
from tillworks.functions.expressions import first_row_by, identifier, literal
from tillworks.operators.frames import create_literal_df, combine_summaries


def evaluate_expression(spark, expression):
    return spark.range(1).selectExpr(expression).first()[0]


@pytest.mark.parametrize(
    "value",
    [
        "kids' toys",
        "back\\slash\\",
        "${env:HOME}",
        "two\nlines 🙂",
        None,
        True,
        -7,
        Decimal("1.50"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 5),
    ],
)
def test_literal_round_trips_value(spark, value):
    assert evaluate_expression(spark, literal(value)) == value


def test_identifier_escapes_special_characters(spark):
    assert spark.range(1).toDF("a`b c").selectExpr(identifier("a`b c")).first()[0] == 0


DIVISION_OPERANDS = st.tuples(
    st.integers(-(10**14), 10**14), st.integers(-(10**9), 10**9)
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(DIVISION_OPERANDS, min_size=30))
@example(
    [(49_999, 100_000), (1, 2), (-1, 2), (201, 2), (5, 0), (10**19 - 1, 2 * 10**12)]
)
def test_ratio_rounds_exact_quotient_half_away_from_zero(spark, cases):
    rows = [
        {"amount": Decimal(cents) / 100, "divisor": divisor} for cents, divisor in cases
    ]
    df = create_literal_df(spark, rows, "amount decimal(28,2), divisor bigint")
    results = df.selectExpr(numbers.rounded_ratio("amount", "divisor", 2)).collect()
    for (cents, divisor), (result,) in zip(cases, results, strict=True):
        if divisor == 0:
            assert result is None
        else:
            exact = Fraction(cents, divisor)
            assert result == int(exact + Fraction(1 if exact > 0 else -1, 2)) / 100


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 8, 13), (-1, 8, -12), (29, 200, 14), (1, 0, None)],
)
def test_bar_percent_divides_first_and_rounds_half_up(spark, part, whole, expected):
    assert (
        evaluate_expression(spark, numbers.bar_percent(str(part), str(whole)))
        == expected
    )


@pytest.mark.parametrize(
    ("category", "label"),
    [
        ("home_textiles", "Home Textiles"),
        ("kids' toys-and_TV's", "Kids' Toys-And TV'S"),
        ("3d_água", "3d áGua"),
        ("a_very_long_name_of_a_category", "A Very Long Name Of "),
        ("", "Unknown"),
        (None, "Unknown"),
    ],
)
def test_category_label(spark, category, label):
    assert (
        evaluate_expression(spark, text.category_label(f"string({literal(category)})"))
        == label
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_ts = literal(datetime(2024, 3, 10, 2, 30, 59, 900_000))
    later_ts = literal(datetime(2024, 3, 10, 4, 31))
    assert evaluate_expression(spark, dates.minute_label(gap_ts)) == "2024-03-10 02:30"
    assert evaluate_expression(spark, dates.hour_start(gap_ts)) == datetime(
        2024, 3, 10, 2
    )
    assert evaluate_expression(spark, dates.seconds_between(gap_ts, later_ts)) == 7200
    assert evaluate_expression(spark, dates.seconds_between(later_ts, gap_ts)) == -7201


def test_first_row_by_sorts_nulls_last_in_both_directions(spark):
    df = spark.sql(
        "VALUES (NULL, 'a'), (1, 'b'), (2, NULL), (2, 'd'), (2, 'c') t(n, s)"
    )
    assert df.selectExpr(
        f"{first_row_by('-n', 's')}.s", f"{first_row_by('n', 's')}.s"
    ).first() == (
        "c",
        "b",
    )


def test_combine_summaries_preserves_nulls(spark):
    combined = combine_summaries(
        spark.sql("SELECT 1 a, int(NULL) b"), spark.sql("SELECT 'x' c")
    )
    assert combined.collect() == [(1, None, "x")]
