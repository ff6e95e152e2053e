"""Helpers for building small test tables and comparing results against reference SQL."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.schemas import TABLES, THRESHOLDS

SOURCE_TABLES = [name for name in TABLES if name != THRESHOLDS]

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def get_data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, casting values to its schema and padding short rows with nulls."""
    rows = list(rows)
    columns = {}
    for position, field in enumerate(TABLES[table_name].fields):
        values = [row[position] if position < len(row) else None for row in rows]
        string_array = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        columns[field.name] = string_array.cast(_ARROW_TYPES[field.sql_type])
    return pa.table(columns)


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables as Parquet and return the directory. Omitted source tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in {*SOURCE_TABLES, *tables}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_landing_lines(feed: str, file_name: str, *records: str) -> list[tuple]:
    """Build the ``landing_lines`` rows for a file with a header and the given records."""
    return [
        (feed, file_name, line_no, text)
        for line_no, text in enumerate(["header", *records], start=1)
    ]


def write_landing_file(
    landing_dir: Path, feed: str, file_name: str, *records: str
) -> str:
    """Write a CSV file with a header and the given records, and return the landing directory."""
    path = landing_dir / feed / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(["header", *records]) + "\n", encoding="utf-8")
    return str(landing_dir)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source``."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(parquet_glob)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> Mapping:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run on ``source``."""
    with connect_duckdb(source) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(sql_type).lower() for sql_type in result.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(t, t))
            for name, t in zip(result.columns, duckdb_types)
        ]
        expected = Counter(result.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    actual = collect_rows(df)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
