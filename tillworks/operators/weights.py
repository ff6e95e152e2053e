"""Weighted aggregates for tables in which one row may represent many.

The ``_copies`` column holds each row's weight. This allows aggregating over a many-to-many join
without materialising every pair. In a table without the column, every row has a weight of 1.
"""

from pyspark.sql import DataFrame

WEIGHT_COLUMN = "_copies"


def with_row_weight(df: DataFrame) -> DataFrame:
    """Add ``WEIGHT_COLUMN`` with a weight of 1 if the column is missing."""
    return (
        df
        if WEIGHT_COLUMN in df.columns
        else df.selectExpr("*", f"1 AS {WEIGHT_COLUMN}")
    )


def count_rows(condition: str = "true") -> str:
    """Return an aggregate expression for the weighted count of rows matching ``condition``."""
    return f"coalesce(sum(if({condition}, {WEIGHT_COLUMN}, 0)), 0)"


def sum_rows(value: str) -> str:
    """Return an aggregate expression for the weighted sum of ``value``."""
    return f"sum(({value}) * {WEIGHT_COLUMN})"
