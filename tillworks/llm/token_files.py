"""Read and write a corpus as binary token id files in patched frame-of-reference (PFOR) blocks.

A file stores the token ids of consecutive documents as one stream. All numbers are little-endian:

    "TWPFOR01" | document count (8 bytes) | block count (8)
    per document: doc_id (8) | has_id flag (1) | token count (8)
    per block, plus a final end marker: offset within the block data (8)
    the block data, in the format described in ``pfor``

The output directory holds these files under ``tokens`` and a Parquet ``manifest`` that lists them.
Unlisted files are ignored. Each task attempt writes to unique file names and Spark commits the
manifest, so executor loss and speculative execution never expose partial or duplicate files.
"""

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm import pfor
from tillworks.llm.arrays import lengths_to_offsets, run_starts, to_binary_array
from tillworks.llm.runtime import select_id_and_text, prepare_workers, split_batches
from tillworks.llm.tokens import TOKEN_ID_DTYPE, TOKEN_SLICE_BYTES, Vocabulary
from tillworks.sources.storage import ScratchSpace, StoragePath

MAGIC = b"TWPFOR01"
_IDS_PER_READ = 1 << 19

_HEADER_DTYPE = np.dtype([("magic", "S8"), ("documents", "<i8"), ("blocks", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FILE_STATS_SCHEMA = "range int, range_start long, file string, n_documents long, n_tokens long, n_bytes long"


def serialize_token_file(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, percentile: float
) -> bytes:
    """Serialize documents to the token file format. ``offsets`` delimits each document's ids."""
    blocks, block_offsets = pfor.encode(ids, percentile)
    header = np.array((MAGIC, len(doc_ids), len(block_offsets) - 1), _HEADER_DTYPE)
    fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
    documents = np.rec.fromarrays(
        [np.asarray(field) for field in fields], dtype=_DOCUMENT_DTYPE
    )
    parts = (header, documents, block_offsets.astype("<i8"), blocks)
    return b"".join(part.tobytes() for part in parts)


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the requested blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        header = self._next(_HEADER_DTYPE, 1)[0]
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        self.documents = self._next(_DOCUMENT_DTYPE, header["documents"])
        self.bounds = lengths_to_offsets(self.documents["n_tokens"])
        self._block_starts = (
            self._next(np.dtype("<i8"), header["blocks"] + 1) + source.tell()
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` of the file's stream."""
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        starts = self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        self._source.seek(starts[0])
        data = self._next(np.dtype("u1"), starts[-1] - starts[0])
        return pfor.decode(data, starts[:-1] - starts[0])[
            offset : offset + stop - start
        ]

    def _next(self, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read(count * dtype.itemsize), dtype, count)


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    percentile: float = pfor.PERCENTILE,
    file_text_bytes: int = TOKEN_SLICE_BYTES,
) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order, and return the manifest.

    The manifest lists each ``file`` with its ``start`` offset in the corpus token stream. Null or
    empty text is encoded as just the EOS token. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text. Documents are never split across files. An empty table
    produces an empty manifest. ``output_dir`` must be on a file system accessible to both Spark
    and Arrow, and must not already contain a manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokens_uri = (StoragePath(spark, output_dir) / "tokens").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(tokens_uri)
        fs.create_dir(path)
        tokens_written = 0
        for batch in split_batches(batches, file_text_bytes):
            ids, offsets = vocabulary.encode(batch["text"])
            content = serialize_token_file(batch["doc_id"], ids, offsets, percentile)
            name = f"{batch['range'][0].as_py():08d}-{tokens_written:012d}-{uuid4().hex}.pfor"
            with fs.open_output_stream(f"{path}/{name}") as file:
                file.write(content)
            yield pa.record_batch(
                {
                    "range": batch["range"][:1],
                    "range_start": [tokens_written],
                    "file": [name],
                    "n_documents": [len(batch)],
                    "n_tokens": [len(ids)],
                    "n_bytes": [len(content)],
                }
            )
            tokens_written += len(ids)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("range", F.spark_partition_id())
    )
    with ScratchSpace(spark) as scratch:
        file_stats = scratch.save(
            sorted_docs.mapInArrow(write_partition, _FILE_STATS_SCHEMA)
        )
        _with_start_offsets(file_stats).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (as bytes)."""
    prepare_workers(spark)
    tokens_uri = (StoragePath(spark, input_dir) / "tokens").uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(tokens_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_document_batches(
                    TokenFileReader(source), entry["start"]
                )

    manifest = spark.read.parquet(f"{input_dir}/manifest")
    # Manifest rows are tiny compared to their files, so partitions must not be coalesced by size.
    n_partitions = min(
        manifest.count() or 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        manifest.select("file", "start")
        .repartition(n_partitions)
        .mapInArrow(read_files, "doc_id long, start long, n_tokens long, ids binary")
    )


def _with_start_offsets(file_stats: DataFrame) -> DataFrame:
    """Add each file's global start offset. The running sum processes only one row per task."""
    window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = file_stats.groupBy("range").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "range", F.zeroifnull(F.sum("total").over(window)).alias("before")
    )
    return file_stats.join(offsets, "range").selectExpr(
        "file", "before + range_start AS start", "n_documents", "n_tokens", "n_bytes"
    )


def _read_document_batches(
    reader: TokenFileReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    batch_offsets = [
        *run_starts(reader.bounds[:-1] // _IDS_PER_READ),
        len(reader.documents),
    ]
    for start, stop in pairwise(batch_offsets):
        documents = reader.documents[start:stop]
        offsets = reader.bounds[start : stop + 1]
        ids = reader.ids(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE, copy=False)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets - offsets[0]),
            }
        )
