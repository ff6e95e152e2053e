"""Paths on the cluster's shared file system, and scratch space under ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for large tables of IDs and timestamps, which compress poorly with Spark's default.
COMPRESSION_CODEC = "zstd"
# A bucket is skewed if it exceeds both this size and twice the average bucket size.
CROWDED_BUCKET_BYTES = 32 << 20

_BUCKET_ID_PATTERN = re.compile(r"_(\d+)\.")


class FileInfo(NamedTuple):
    """File metadata: relative path, URI as Spark reports it, byte size and modification time."""

    name: str
    address: str
    size: int
    modified: int


def is_hidden(name: str) -> bool:
    """Return whether a name denotes a marker file or an incomplete upload."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class StoragePath:
    """A file or folder on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """List names matching a glob in descending order; empty if this folder does not exist.

        Names are fetched lazily because each one requires a call into the JVM.
        """
        entries = self._fs.globStatus((self / pattern)._path) or ()
        return (entries[i].getPath().getName() for i in reversed(range(len(entries))))

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def files(self) -> Iterator[FileInfo]:
        """Lazily list the files under this folder recursively, skipping hidden entries."""

        def walk(folder: object, prefix: str) -> Iterator[FileInfo]:
            entries = self._fs.listStatusIterator(folder)
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                uri = path.toUri().toString().replace(":///", ":/", 1)
                name = unquote(uri.rpartition("/")[2])
                if is_hidden(name):
                    continue
                if entry.isDirectory():
                    yield from walk(path, f"{prefix}{name}/")
                else:
                    size = entry.getLen()
                    modified = entry.getModificationTime()
                    yield FileInfo(prefix + name, uri, size, modified)

        return walk(self._path, "")

    def create(self, content: str | bytes = "") -> None:
        """Create a small file, raising an error if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a unique path under the shared checkpoint directory.

    The directory must be configured on a cluster; only local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, f"{checkpoint_dir}/{purpose}-{uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``rows`` to a new folder, for results that must outlive a job's scratch space."""
    path = str(new_checkpoint_path(rows.sparkSession, purpose))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_buckets(
    rows: DataFrame, folder: str, key: str, **options: str
) -> DataFrame | None:
    """Write rows that were just shuffled by ``key`` as a bucketed table, one bucket per partition.

    The result can be joined and grouped by the key without another shuffle. Each bucket is read by
    a single task, so this returns ``None`` if a hot key skews one. In that case, read the files as
    plain Parquet instead.
    """
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = StoragePath(spark, folder)
    # A relative table path would resolve against Spark's own warehouse directory.
    location = unquote(path.uri())
    # Spark only supports bucketing for catalog tables. This one is external, so DROP keeps its files.
    table_name = f"tillworks_{uuid4().hex}"
    try:
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=location, **options
        )
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    bucket_sizes = Counter()
    for file in path.files():
        bucket_sizes[_BUCKET_ID_PATTERN.search(file.name)[1]] += file.size
    skew_threshold = max(CROWDED_BUCKET_BYTES, 2 * bucket_sizes.total() / num_buckets)
    return (
        None
        if any(size > skew_threshold for size in bucket_sizes.values())
        else bucketed_df
    )


class ScratchSpace:
    """A job's intermediate tables, kept on shared storage so they survive executor loss.

    Use it as a context manager. On exit it deletes only the folder it created.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder: StoragePath | None = None
        self._lock = Lock()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        if self._folder is not None:
            self._folder._fs.delete(self._folder._path, True)

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch folder."""
        with self._lock:
            self._folder = self._folder or new_checkpoint_path(self.spark, "scratch")
        return f"{self._folder}/{uuid4().hex}"

    def save(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write ``rows`` and read them back to truncate lineage and give Spark size statistics."""
        path = self.new_path()
        rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)
