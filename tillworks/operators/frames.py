"""General-purpose DataFrame utilities shared by the operators."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.expressions import (
    Scalar,
    first_row_by,
    identifier,
    literal,
    aliased_columns,
)

# Writes a DataFrame and reads it back to avoid recomputation and truncate its lineage.
Save = Callable[[DataFrame], DataFrame]


def unsaved(rows: DataFrame) -> DataFrame:
    """Return the input unchanged; a no-op ``Save`` for plans that must stay lazy."""
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Scalar]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as settings or a log entry; omitted columns are null.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows it is small.
    """
    rows_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{ddl}>>", {"mode": "FAILFAST"}))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    combined = union_all(summaries)
    return combined.agg(
        *aliased_columns(
            **{c: f"any_value({identifier(c)}, true)" for c in combined.columns}
        )
    )


def deduplicate_by_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` of the first row per key, ordered by ``columns``, nulls last."""
    deduplicated = rows.groupBy(key).agg(*aliased_columns(kept=first_row_by(*columns)))
    return deduplicated.selectExpr(
        key, *(f"kept.{column} AS {column}" for column in columns)
    )


def rank_top_n(rows: DataFrame, limit: int, *order: Column) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked from 1 in a leading ``place`` column.

    Each task keeps only its local top rows, so the global window ranks at most ``limit`` rows.
    """
    rank_column = F.row_number().over(Window.orderBy(*order)).alias("place")
    return rows.orderBy(*order).limit(limit).select(rank_column, "*")


def with_running_total(
    rows: DataFrame,
    value_column: str,
    order: str,
    bucket_expr: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running sum (``before``) and the group ``total`` of ``value_column``.

    Rows are sorted by ``order``, which must be unique in each ``within`` group. ``bucket_expr``
    must yield an integer that is non-decreasing in ``order``. Buckets are summed separately, so
    no single task has to process a whole group.
    """
    bucket_keys = [*within, "_stretch"]
    rows = rows.selectExpr("*", f"{bucket_expr} AS _stretch")
    group_window = Window.partitionBy(*within)
    bucket_totals = (
        rows.groupBy(*bucket_keys)
        .agg(F.sum(value_column).alias("_sum"))
        .withColumn(
            "_carried",
            F.sum("_sum").over(group_window.orderBy("_stretch")) - F.col("_sum"),
        )
        .withColumn("total", F.sum("_sum").over(group_window))
    )
    running_sum = F.sum(value_column).over(
        Window.partitionBy(*bucket_keys).orderBy(order)
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*bucket_keys).alias("_key")
    return (
        rows.select("*", join_key, running_sum.alias("_so_far"))
        .join(bucket_totals.select(join_key, "_carried", "total"), "_key")
        .withColumn(
            "before", F.col("_carried") + F.col("_so_far") - F.col(value_column)
        )
        .drop("_key", "_stretch", "_so_far", "_carried")
    )


def aggregate_grouping_sets(
    rows: DataFrame,
    dimensions: Mapping[str, Sequence[str]],
    measures: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by several dimensions in one scan and one shuffle.

    ``dimensions`` maps each breakdown name to its grouping columns; an empty list gives the grand
    total. The result has the name in ``breakdown``, every grouping column (null outside its own
    breakdown) and the ``measures``. The ``within`` columns are added to every grouping set.
    """
    columns = list(
        dict.fromkeys(column for keys in dimensions.values() for column in keys)
    )
    # A grouping id has one bit per column, set if the row is not grouped by that column.
    grouping_ids = {
        name: int("".join("0" if column in keys else "1" for column in columns), 2)
        for name, keys in dimensions.items()
    }
    name_map = f"map({', '.join(f'{grouping_id}L, {literal(name)}' for name, grouping_id in grouping_ids.items())})"
    grouping_sets = [[*within, *keys] for keys in dimensions.values()]
    return rows.groupingSets(grouping_sets, *within, *columns).agg(
        *aliased_columns(breakdown=f"{name_map}[grouping_id()]", **measures)
    )
