"""Spark helpers for corpus operators: shipping code to executors, partitioning and batching."""

import math
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import run_starts
from tillworks.session import set_defaults
from tillworks.sources.storage import new_checkpoint_path

# Arrays built from this much text fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead, so that empty texts still count towards size estimates.
ROW_BYTES = 64
MAX_BROADCAST_BYTES = 32 << 20
# Size of one id in a broadcast hash table.
ID_BYTES = 48
# Several copies of a batch are held in memory during transfer to Python, all of them off-heap.
WORKER_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was submitted as an archive.

    Unset ``WORKER_CONF`` options are set for the rest of the session, because evaluation is lazy.
    """
    set_defaults(spark, WORKER_CONF)
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    path = new_checkpoint_path(spark, "code") / f"{package_dir.name}-code.zip"
    path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(path.uri())
    _prepared_contexts.add(spark.sparkContext)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text_expr = "make_valid_utf8(coalesce(text, ''))"
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{text_expr} AS text")


def estimate_partition_count(docs: DataFrame, max_bytes: int) -> int:
    """Estimate how many equal partitions keep each within ``max_bytes`` and all cores busy."""
    total_bytes = (
        docs.selectExpr(f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)").first()[
            0
        ]
        or 0
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        1, math.ceil(total_bytes / max_bytes), min(cores, total_bytes // SLICE_BYTES)
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its measured size allows; otherwise a join shuffles."""
    return F.broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return evenly sized slices of whole texts, each at most ``max_bytes`` plus its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    total = max(1, sizes.sum())
    starts = run_starts(
        (np.cumsum(sizes) - sizes) * math.ceil(total / max_bytes) // total
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the amount of ``text`` in each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows without a shuffle, in batches limited by ``text`` size."""
    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(
        lambda batches: map(func, split_batches(batches, max_bytes)), schema
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], kind: str, text: Column
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF with return type ``kind``."""
    prepare_workers(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_to_slices, kind)(text)
