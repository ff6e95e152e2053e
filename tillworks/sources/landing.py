"""Read and write a landing folder of CSV files as a table of numbered lines.

The folder has one subfolder per feed, named after its target raw table. Each file is either a
regular file or a set of chunks, which allows multiple tasks to write it in parallel::

    <landing>/<feed>/<file name>
    <landing>/feed=<feed>/file_name=<file name>/first_line=<number>/part-*

A chunk holds consecutive lines as plain CSV text. Lines that plain text cannot represent, because
their numbers have gaps or they contain a line break, go to ``first_line=inline`` chunks, where each
is a JSON object that includes its line number.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.expressions import literal, aliased_columns
from tillworks.operators.frames import create_literal_df
from tillworks.sources.schemas import LANDING_LINES, TABLES
from tillworks.sources.storage import (
    COMPRESSION_CODEC,
    FileInfo,
    ScratchSpace,
    StoragePath,
    is_hidden,
)

LINES_PER_CHUNK = 500_000
# Process files in batches so that file lists stay bounded regardless of folder size.
FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 1 << 40

_CHUNK_PATH_PATTERN = re.compile(r"file_name=([^/]+)/first_line=([^/]+)/[^/]+")
_NEWLINE_OR_BOM_PATTERN = literal(r"[\r\n]|^\x{FEFF}")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEXT_COLUMNS = (
    "_metadata.file_block_start AS block_start",
    "monotonically_increasing_id() AS row_id",
    "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS value",
)


class LandedFile(NamedTuple):
    """A landing file. The first five fields are its key, so a redelivered file counts as new.

    ``pieces`` maps each chunk's URI to its first line number, or ``None`` for an inline chunk.
    """

    folder: str
    feed: str
    file_name: str
    size: int
    modified: int
    pieces: dict[str, int | None]


FILE_KEY_FIELDS = LandedFile._fields[:5]


def write_landing_folder(
    lines: DataFrame, landing: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write numbered lines as CSV files in a new landing folder.

    Use this to replay archived or repaired files. No task handles more than ``lines_per_piece``
    lines of a file at a time, regardless of file size.
    """
    window = "OVER (PARTITION BY feed, file_name, piece)"
    is_contiguous = (
        f"max(line_no) {window} - min(line_no) {window} + 1 = count(*) {window}"
    )
    # Even small files are slow to create, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.selectExpr("*", f"line_no DIV {literal(lines_per_piece)} AS piece")
        .repartition(num_partitions, "feed", "file_name", "piece")
        .selectExpr(
            "*",
            f"min(line_no) {window} AS first_no",
            f"{is_contiguous} AND NOT max(line_text RLIKE {_NEWLINE_OR_BOM_PATTERN}) {window} AS plain",
        )
        .selectExpr(
            "feed",
            "file_name",
            "if(plain, string(first_no), 'inline') AS first_line",
            "line_no",
            "if(plain, line_text, to_json(struct(line_no, line_text))) AS value",
        )
        .sortWithinPartitions("feed", "file_name", "first_line", "line_no")
        .drop("line_no")
        .write.partitionBy("feed", "file_name", "first_line")
        .text(landing)
    )


def list_landing_folder(
    spark: SparkSession, landing: str, feeds: Collection[str] | None = None
) -> Iterator[LandedFile]:
    """Lazily list the files in a landing folder, including empty files."""
    root = StoragePath(spark, landing)
    if not root.exists():
        raise FileNotFoundError(f"landing folder {landing} does not exist")
    folder = unquote(root.uri())
    for name in sorted(root.names()):
        feed = _decode_partition_value(name.removeprefix("feed="))
        if (
            is_hidden(name)
            or (feeds is not None and feed not in feeds)
            or (root / name).is_file()
        ):
            continue
        for file_name, group in groupby(
            (root / name).files(), lambda info: _parse_chunk_path(info)[0]
        ):
            parts = list(group)
            size = sum(part.size for part in parts)
            modified = max(part.modified for part in parts)
            chunks = {part.address: _parse_chunk_path(part)[1] for part in parts}
            yield LandedFile(folder, feed, file_name, size, modified, chunks)


def batch_files(files: Iterable[LandedFile]) -> Iterator[list[LandedFile]]:
    """Group files, in order, into single-folder batches limited by file count and total bytes."""
    batch, batch_bytes = [], 0
    for file in files:
        is_full = (
            len(batch) == FILES_PER_BATCH or batch_bytes + file.size > BYTES_PER_BATCH
        )
        if batch and (is_full or file.folder != batch[0].folder):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(file)
        batch_bytes += file.size
    if batch:
        yield batch


def files_to_dataframe(spark: SparkSession, batch: Sequence[LandedFile]) -> DataFrame:
    """Return the metadata for a batch of files as a DataFrame."""
    key_ddl = (
        "folder string, feed string, file_name string, size bigint, modified bigint"
    )
    rows = (file._asdict() for file in batch)
    return create_literal_df(spark, rows, f"{key_ddl}, pieces map<string, bigint>")


def read_files(batch: Sequence[LandedFile], scratch: ScratchSpace) -> DataFrame:
    """Read every line in a batch of files as ``feed, file_name, line_no, line_text``.

    The files are read once and staged in ``scratch``, so validation and loading see the same data.
    Large files are read in blocks. A line's number is its position in its block plus the line count
    of the preceding blocks, which avoids sorting or shuffling lines, or forcing a whole file
    through a single task.
    """
    spark = scratch.spark
    uris = [uri for file in batch if file.size for uri in file.pieces]
    if not uris:
        return create_literal_df(spark, [], TABLES[LANDING_LINES].ddl)
    chunks_df = F.broadcast(
        files_to_dataframe(spark, batch).selectExpr(
            "feed", "file_name", "explode(pieces) AS (path, first_line)"
        )
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    raw_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    text_df = scratch.save(
        raw_df.selectExpr("_metadata.file_path AS path", *_TEXT_COLUMNS)
        .join(chunks_df, "path", "left")
        .withColumn(
            "feed", F.expr("coalesce(feed, raise_error('unlisted file ' || path))")
        ),
        partition_by=["feed"],
        compression=COMPRESSION_CODEC,
    )
    offsets_df = scratch.save(_compute_block_offsets(text_df))
    # A batch within the size limit has few blocks, so broadcast their offsets. Only a single
    # oversized file can exceed the limit, in which case Spark chooses the join strategy.
    if sum(file.size for file in batch) <= BYTES_PER_BATCH:
        offsets_df = F.broadcast(offsets_df)
    inline_expr = "from_json(value, 'line_no BIGINT, line_text STRING')"
    return text_df.join(offsets_df, ["path", "block_start"]).selectExpr(
        "coalesce(feed, '') AS feed",
        "file_name",
        f"coalesce(row_id + line_shift, {inline_expr}.line_no) AS line_no",
        f"if(line_shift IS NULL, {inline_expr}.line_text, value) AS line_text",
    )


def _compute_block_offsets(text: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts a row ID to a line number."""
    blocks_df = text.groupBy("path", "block_start", "first_line").agg(
        *aliased_columns(lines="count(*)", first_row_id="min(row_id)")
    )
    preceding_lines = "sum(lines) OVER (PARTITION BY path ORDER BY block_start) - lines"
    offset_expr = f"first_line + {preceding_lines} - first_row_id AS line_shift"
    return blocks_df.selectExpr("path", "block_start", offset_expr)


def _parse_chunk_path(part: FileInfo) -> tuple[str, int | None]:
    """Return the logical file name and first line number (``None`` for an inline chunk)."""
    if match := _CHUNK_PATH_PATTERN.fullmatch(part.name):
        return _decode_partition_value(match[1]), (
            None if match[2] == "inline" else int(match[2])
        )
    return part.name, 1


def _decode_partition_value(escaped: str) -> str:
    return unquote(escaped).replace(_HIVE_DEFAULT_PARTITION, "")
