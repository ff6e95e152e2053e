"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

_SYLLABLES = (
    "an",
    "be",
    "cor",
    "du",
    "el",
    "fa",
    "gin",
    "hö",
    "is",
    "ju",
    "ka",
    "lé",
    "mon",
    "or",
)
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = [1 / rank for rank in range(3, len(WORDS) + 3)]

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket bytes digest document hash hits id ids key label length matches offset own range"
    " row score sequence_id shard shard_id slot start target text_hash tokens words"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(WORDS, _WEIGHTS, k=num_words)
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Twice TWICE twice  Ünïcode É́ ΟΔΟΣ. \U0001f600 a b ́c \x00 it's 1,000",
    "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y",
    "z" * 30_000,
    generate_prose(99, 40_000),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def with_doc_ids(texts: Iterable[str | None], first: int = 0) -> list[tuple]:
    return list(enumerate(texts, first))


def with_null_and_duplicate_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Return the rows plus a row with a null ID and a duplicate of the last input row."""
    return [*rows, (None, "a row without an id"), rows[-1]]


def make_labels_df(
    spark: SparkSession, column: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id long, {column} int")


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def link_summary(ids: Sequence[int], adjacency_matrix) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest ID in its connected component."""
    neighbours = {
        node_id: [
            other_id
            for other_id, has_edge in zip(ids, row)
            if has_edge and other_id != node_id
        ]
        for node_id, row in zip(ids, adjacency_matrix)
    }
    roots: dict[int, int] = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node_id: (len(neighbours[node_id]), roots[node_id]) for node_id in ids}
