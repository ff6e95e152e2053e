"""Parse and validate raw CSV lines into typed rows.

The input always has the columns ``feed, file_name, line_no, line_text``. Line 1 of each file is
treated as the header and always skipped; fields are mapped to the feed's columns by position.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillworks.functions.csv_fields import (
    parse_field,
    has_valid_quoting,
    record_rejection_reason,
    split_record,
    unquote,
)
from tillworks.functions.expressions import literal, aliased_columns, translate
from tillworks.operators.joins import lookup_join
from tillworks.sources.schemas import RAW_TABLES, TableSchema

FILE_KEY = ("feed", "file_name")
_IS_RECORD = "line_no <> 1"
_QUOTE_COUNT = """(octet_length(line_text) - octet_length(replace(line_text, '"')))"""
_QUOTE_PARITY = f"if({_IS_RECORD}, {_QUOTE_COUNT} % 2, 0)"


def find_files_with_open_quotes(lines: DataFrame) -> DataFrame:
    """Return files with a line that ends inside quotes; all others have one record per line."""
    return lines.filter(f"{_QUOTE_PARITY} = 1").select(*FILE_KEY).distinct()


def merge_multiline_records(
    lines: DataFrame,
    tables: Mapping[str, TableSchema] = RAW_TABLES,
    stretch: int = 500_000,
) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first line number.

    Within a file, lines with an odd number of quotes alternately open and close a multiline record.
    They are counted in chunks of ``stretch`` lines, so no task has to process a whole file. A span
    is merged only after aggregates confirm that it is closed, has valid quoting, and has no more
    line breaks than the table's string columns can hold. Otherwise its lines stay separate and the
    file fails validation, so an unmatched quote never collects the rest of a file into one row.
    """
    chunked = lines.selectExpr(
        "*", f"line_no DIV {stretch} AS stretch", f"{_QUOTE_PARITY} AS odd"
    )
    prior_chunks_sum = (
        "sum(odd) OVER (PARTITION BY feed, file_name ORDER BY stretch) - odd"
    )
    prior_lines_sum = (
        "sum(odd) OVER (PARTITION BY feed, file_name, stretch ORDER BY line_no) - odd"
    )
    chunk_offsets = (
        chunked.groupBy(*FILE_KEY, "stretch")
        .agg(*aliased_columns(odd="sum(odd)"))
        .selectExpr(*FILE_KEY, "stretch", f"{prior_chunks_sum} AS carried")
    )
    lines_with_span = (
        lookup_join(chunked, chunk_offsets, [*FILE_KEY, "stretch"])
        .selectExpr("*", f"carried + {prior_lines_sum} AS odd_before")
        .selectExpr(
            "*", "if(odd = 1 OR odd_before % 2 = 1, odd_before DIV 2, NULL) AS span"
        )
    )
    span_key = [*FILE_KEY, "span"]
    # Add the missing opening and closing quotes so that each line can be validated on its own.
    balanced_line = """repeat('"', odd_before % 2) || line_text || repeat('"', (odd_before + odd) % 2)"""
    max_length = translate(
        "feed",
        {feed: _get_max_text_length(table) for feed, table in tables.items()},
        "0",
    )
    valid_spans = (
        lines_with_span.filter("span IS NOT NULL")
        .groupBy(*span_key)
        .agg(
            *aliased_columns(
                closes="sum(odd) = 2",
                well_quoted=f"bool_and({has_valid_quoting(f'({balanced_line})')})",
                breaks="count(*) - 1",
            )
        )
        .filter(f"closes AND well_quoted AND breaks <= coalesce({max_length}, breaks)")
    )
    merged_text = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n')"
    merged = (
        lookup_join(lines_with_span, valid_spans, span_key, "semi")
        .groupBy(*span_key)
        .agg(*aliased_columns(line_no="min(line_no)", line_text=merged_text))
    )
    unmerged = lookup_join(lines_with_span, valid_spans, span_key, "anti")
    return unmerged.select(*lines.columns).union(merged.select(*lines.columns))


def validate_lines(
    lines: DataFrame, tables: Mapping[str, TableSchema] = RAW_TABLES
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid records and headers.

    The reasons are ``unknown_feed``, ``bad_fields`` (malformed quoting or a wrong field count) and,
    for the leftmost invalid field, ``too_long``, ``bad_timestamp`` or ``bad_number``. All feeds are
    validated in a single pass, because each line's schema is selected by its feed.
    """
    fields_by_feed = {feed: table.fields for feed, table in tables.items()}
    reason_expr = record_rejection_reason("line_text", "feed", fields_by_feed)
    return lines.selectExpr("*", f"if({_IS_RECORD}, {reason_expr}, NULL) AS reason")


def get_rejected_lines(
    lines: DataFrame, tables: Mapping[str, TableSchema] = RAW_TABLES
) -> DataFrame:
    """Return the records that fail validation, each with its ``reason``."""
    return validate_lines(lines, tables).filter("reason IS NOT NULL")


def audit_files(
    lines: DataFrame, tables: Mapping[str, TableSchema] = RAW_TABLES
) -> DataFrame:
    """Return one audit row per file: ``failed`` if any record is invalid, otherwise ``loaded``."""
    file_stats = (
        validate_lines(lines, tables)
        .groupBy(*FILE_KEY)
        .agg(
            *aliased_columns(
                records=f"count_if({_IS_RECORD})",
                bad_records="count(reason)",
                first_bad_line="min(if(reason IS NULL, NULL, line_no))",
            )
        )
    )
    return file_stats.selectExpr(
        "*",
        "if(bad_records = 0, 'loaded', 'failed') AS status",
        "if(bad_records = 0, records, 0) AS rows_loaded",
    )


def parse_records(
    lines: DataFrame, feed: str, tables: Mapping[str, TableSchema] = RAW_TABLES
) -> DataFrame:
    """Parse one feed's records into typed columns, preceded by ``file_name`` and ``line_no``.

    Pass only validated lines; an invalid field would silently become null here.
    """
    fields = tables[feed].fields
    text_exprs = (
        f"{unquote(f'get(tokens, {i})')} AS {field.name}"
        for i, field in enumerate(fields)
    )
    typed_exprs = (
        f"{parse_field(field.name, field.sql_type)} AS {field.name}" for field in fields
    )
    return (
        lines.filter(f"feed = {literal(feed)} AND {_IS_RECORD}")
        .selectExpr("file_name", "line_no", f"{split_record('line_text')} AS tokens")
        .selectExpr("file_name", "line_no", *text_exprs)
        .selectExpr("file_name", "line_no", *typed_exprs)
    )


def parse_raw_rows(
    lines: DataFrame, feed: str, tables: Mapping[str, TableSchema] = RAW_TABLES
) -> DataFrame:
    """Parse one feed's records into the exact schema of its raw table."""
    return parse_records(lines, feed, tables).drop("file_name", "line_no")


def _get_max_text_length(table: TableSchema) -> int | None:
    """Return the combined width of all string columns, or ``None`` if any is unbounded."""
    widths = [field.width for field in table.fields if field.sql_type == "string"]
    return None if None in widths else sum(widths)
