"""Run ad hoc SQL queries against the warehouse."""

import re
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.expressions import Scalar
from tillworks.operators.frames import create_literal_df
from tillworks.plans.catalog import MODELS, Catalog
from tillworks.sources.schemas import ACTIVITY_LOG, RAW_TABLES, RUN_LOG, TABLES
from tillworks.sources.warehouse import MissingTableError

CATALOG_TABLE = "warehouse_catalog"


def run_sql(
    spark: SparkSession,
    source: str,
    sql: str,
    parameters: Mapping[str, Scalar] | None = None,
    warehouse: str | None = None,
    first_row: bool = False,
) -> DataFrame:
    """Run a Spark SQL query that can reference any raw table, log, model or stored result.

    ``:name`` markers are bound from ``parameters``, never interpolated into the query text.
    With ``first_row``, only the first row is returned, if there is one. The ``warehouse_catalog``
    table lists the available columns.
    """
    result = query(Catalog(spark, source, warehouse), sql, parameters)
    return result.limit(1) if first_row else result


def warehouse_catalog(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List each column of the queryable raw tables, logs and models, with its ordinal and type."""
    return _list_columns(Catalog(spark, source, warehouse))


def get_schemas(catalog: Catalog) -> dict[str, dict[str, str]]:
    """Return the column names and types of each available raw table, log and model."""
    schemas = {}
    for name in (*RAW_TABLES, RUN_LOG, ACTIVITY_LOG, *MODELS):
        with suppress(MissingTableError):
            schemas[name] = dict(catalog[name].dtypes)
    return schemas


def query(
    catalog: Catalog,
    sql: str,
    parameters: Mapping[str, Scalar] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a query against the catalog's tables and ``views``; views take precedence.

    Referenced tables are supplied as common table expressions (CTEs), so no temporary views remain
    in the session, and statements that would modify a table fail to parse.
    """
    known_tables = {*TABLES, *MODELS, *catalog.store.table_names()}
    tokens = set(re.findall(r"\w+", sql.lower()))
    tables = {name: df for name, df in (views or {}).items() if name in tokens}
    if CATALOG_TABLE in tokens:
        tables[CATALOG_TABLE] = _list_columns(catalog)
    for name in sorted((known_tables & tokens) - tables.keys()):
        with suppress(MissingTableError):
            tables[name] = catalog[name]
    statement = f"(\n{sql.strip().removesuffix(';')}\n)"
    if tables:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        statement = f"WITH {ctes} {statement.replace('{', '{{').replace('}', '}}')}"
    return catalog.spark.sql(statement, dict(parameters or {}), **tables)


def _list_columns(catalog: Catalog) -> DataFrame:
    rows = (
        {
            "table_name": table,
            "column_name": column,
            "ordinal": ordinal,
            "data_type": data_type,
        }
        for table, columns in get_schemas(catalog).items()
        for ordinal, (column, data_type) in enumerate(columns.items(), start=1)
    )
    ddl = "table_name string, column_name string, ordinal int, data_type string"
    return create_literal_df(catalog.spark, rows, ddl)
