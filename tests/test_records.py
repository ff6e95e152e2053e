"""Tests for CSV record validation and type casting. All malformed records are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import make_arrow_table, collect_as_map, make_landing_lines
from tillworks.operators import records
from tillworks.sources.schemas import RAW_TABLES, Field

ITEMS = "raw_market_order_items"


def make_lines_df(spark, feed, *lines):
    arrow_table = make_arrow_table(
        "landing_lines", make_landing_lines(feed, "f.csv", *lines)
    )
    return spark.createDataFrame(arrow_table)


def get_rejection_reasons(spark, feed, *lines):
    reasons = collect_as_map(
        records.validate_lines(make_lines_df(spark, feed, *lines)), "line_no", "reason"
    )
    assert reasons.pop(1) is None
    return [reasons[line_no] for line_no in sorted(reasons)]


def test_invalid_records_get_expected_rejection_reason(spark):
    expected = {
        "o,1,p,s,2025-01-02 23:04:05,1.5,0": None,
        '"o","1","p,""q""","s","2024-02-29 00:00:00","+1","-0.004"': None,
        ', ,\t," ","",,': None,
        "🙂" * 50 + ",,,,,,": None,
        ",2147483647,,,,99999999.994,": None,
        "": "bad_fields",
        ",,,,,": "bad_fields",
        ",,,,,,,": "bad_fields",
        'a"b,,,,,,': "bad_fields",
        '"a"b,,,,,,': "bad_fields",
        ' "a",,,,,,': "bad_fields",
        ',,,,,,"1': "bad_fields",
        "x" * 51 + ",two,,,,,": "too_long",
        ",two," + "x" * 51 + ",,,,": "bad_number",
        ",2147483648,,,,,": "bad_number",
        ",1.0,,,,,": "bad_number",
        ", 1,,,,,": "bad_number",
        ",١,,,,,": "bad_number",
        ",,,,,99999999.995,": "bad_number",
        ",,,,,1e3,": "bad_number",
        ",,,,,.5,": "bad_number",
        ",,,,,5.,": "bad_number",
        ",,,,,,1\n": "bad_number",
        ",,,,2025-02-29 00:00:00,,": "bad_timestamp",
        ",,,,2025-04-31 00:00:00,,": "bad_timestamp",
        ",,,,2025-01-01 24:00:00,,": "bad_timestamp",
        ",,,,2025-01-01T00:00:00,,": "bad_timestamp",
        ",,,,2025-1-1 00:00:00,,": "bad_timestamp",
        ",,,,2025-01-01,,": "bad_timestamp",
    }
    assert (
        dict(zip(expected, get_rejection_reasons(spark, ITEMS, *expected))) == expected
    )
    assert get_rejection_reasons(spark, "raw_returns", "1,2") == ["unknown_feed"]


def test_large_quoted_field_is_not_truncated(spark):
    name = 'a""b,' * 200_000
    lines_df = make_lines_df(spark, "raw_customers", f'c,"{name}",,,')
    assert records.get_rejected_lines(lines_df).isEmpty()
    assert records.parse_raw_rows(
        lines_df, "raw_customers"
    ).first().first_name == name.replace('""', '"')


def test_parsing_preserves_strings_and_rounds_amounts_half_away_from_zero(spark):
    lines_df = make_lines_df(
        spark, ITEMS, '007, \t," p,""q"" ",\t,2024-03-10 02:30:00,1.005,"-1.005"'
    )
    (row,) = records.parse_raw_rows(lines_df, ITEMS).collect()
    assert row[:4] == ("007", None, ' p,"q" ', None)
    assert row[4:] == (datetime(2024, 3, 10, 2, 30), Decimal("1.01"), Decimal("-1.01"))


def test_merges_multiline_records_across_chunk_boundaries(spark):
    lines = [
        "plain",
        'a,"one',
        "",
        'two ""2""',
        'three","x',
        'y"',
        '"whole"',
        '"b',
        'c"',
    ]
    unmerged_lines = ['5" nail', "m", "n", "o", "p", "q"]
    lines_df = make_lines_df(spark, ITEMS, *lines, *unmerged_lines)
    merged_df = records.merge_multiline_records(lines_df, stretch=4)
    assert collect_as_map(merged_df, "line_no", "line_text") == {
        1: "header",
        2: "plain",
        3: 'a,"one\n\ntwo ""2""\nthree","x\ny"',
        8: '"whole"',
        9: '"b\nc"',
        **dict(enumerate(unmerged_lines, start=11)),
    }


@pytest.mark.parametrize(
    "texts",
    [['a,"open', 'b,"c",d', 'e"'], ['a,"more breaks than fit', *[""] * 150, '"']],
)
def test_invalid_multiline_span_is_not_merged(spark, texts):
    merged_df = records.merge_multiline_records(make_lines_df(spark, ITEMS, *texts))
    assert collect_as_map(merged_df, "line_no", "line_text") == dict(
        enumerate(["header", *texts], start=1)
    )


def reference_split_record(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (state == "quoted")
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def problem_by_hand(text: str, field: Field) -> str | None:
    if not text.strip(" \t"):
        return None
    if field.sql_type == "string":
        return "too_long" if len(text) > field.width else None
    if field.sql_type == "timestamp_ntz":
        try:
            is_valid_timestamp = (
                len(text) == 19 and str(datetime.fromisoformat(text)) == text
            )
        except ValueError:
            is_valid_timestamp = False
        return None if is_valid_timestamp else "bad_timestamp"
    if field.sql_type == "int":
        is_valid_number = (
            re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        )
    else:
        is_valid_number = re.fullmatch("[+-]?[0-9]+([.][0-9]+)?", text) and (
            abs(Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)) < 10**8
        )
    return None if is_valid_number else "bad_number"


def reference_rejection_reason(line: str) -> str | None:
    values = reference_split_record(line)
    fields = RAW_TABLES[ITEMS].fields
    if values is None or len(values) != len(fields):
        return "bad_fields"
    return next(filter(None, map(problem_by_hand, values, fields)), None)


def csv_field_strategy(values):
    quoted = values.map(lambda value: '"' + value.replace('"', '""') + '"')
    return st.one_of(values, quoted, st.just(""))


TEXTS = csv_field_strategy(
    st.text('ab,"\t é', max_size=2) | st.text("x ", min_size=50, max_size=51)
)
INTEGERS = csv_field_strategy(st.integers(-(2**31) - 1, 2**31).map(str))
AMOUNTS = csv_field_strategy(
    st.from_regex(r"[+-]?[09]{1,9}(\.9{0,2}[45])?", fullmatch=True)
)
TIMESTAMPS = csv_field_strategy(
    st.from_regex(
        r"(1900|2024)-(0[0-9]|1[0-3])-[0-3][019] [0-2][34]:[056]0:[05]9", fullmatch=True
    )
)
LINES = st.tuples(TEXTS, INTEGERS, TEXTS, TEXTS, TIMESTAMPS, AMOUNTS, AMOUNTS).map(
    ",".join
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(LINES, min_size=40, max_size=60))
def test_validation_matches_reference_parser(spark, lines):
    assert get_rejection_reasons(spark, ITEMS, *lines) == [
        reference_rejection_reason(line) for line in lines
    ]


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    lines = [
        f",,,,{year}-{month:02}-{day:02} 00:00:00,,"
        for year in (1900, 2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    assert get_rejection_reasons(spark, ITEMS, *lines) == [
        reference_rejection_reason(line) for line in lines
    ]
