"""Directory-based tables with atomic writes.

Every write goes to a new folder and becomes visible when an empty commit marker is created::

    <root>/<table>/<write id>/part-*.parquet
    <root>/<table>/_published/<number>.<mode>.<tag>.<write id>

A table consists of its latest overwrite plus subsequent appends and upserts. Upserts use the
table's first column as the key. Nothing is renamed or deleted, so commits are as safe on an object
store as on HDFS, and a running query keeps reading the snapshot it started with.

Tables stay cheap to open even after years of appends: consecutive appends are compacted into one
folder, and markers roll over to a new page (``_pages/<n>``) every ``MARKERS_PER_PAGE`` commits.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import Any, Literal, NamedTuple, get_args
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup_join
from tillworks.session import map_concurrently
from tillworks.sources.schemas import TABLES
from tillworks.sources.storage import StoragePath, new_checkpoint_path, write_buckets

WriteMode = Literal["append", "overwrite", "upsert"]
FileFormat = Literal["parquet", "json"]

MARKERS_PER_PAGE = 64
COMPACT_AFTER_APPENDS = 32
# The latest commits are never compacted, since a concurrent append may still reuse their number.
_UNCOMPACTED_APPENDS = 4

_LAYOUT_FILE = "_layout.json"
_METADATA_FILE = "_notes.json"
_WITHHELD = "_withheld"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class MissingTableError(LookupError):
    """A table exists neither in the warehouse nor in its source folder."""


class _CommitMarker(NamedTuple):
    number: str
    mode: str
    tag: str
    write_id: str


@dataclass(frozen=True)
class StagedWrite:
    """A write that is invisible to readers until published; ``notes`` is its commit metadata."""

    table: str
    write_id: str
    folder: str
    rows: DataFrame
    notes: Mapping[str, Any] = field(default_factory=dict)
    in_buckets: bool = False


class Warehouse:
    """Tables stored under ``root``, layered over a read-only ``source`` folder.

    Until a table is overwritten, ``<source>/<table>.parquet`` serves as its base data, making it
    a zero-copy clone of the source. If ``root`` is omitted, the first write allocates a new
    folder in the shared checkpoint location.

    Concurrent appends to a table are safe; a job that overwrites or upserts must be the table's
    only writer.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.source = source
        self._root = root

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = str(new_checkpoint_path(self.spark, "warehouse"))
        return self._root

    def rooted(self) -> Warehouse:
        """Return a copy with the root resolved, so that multiple threads can write to it."""
        return Warehouse(self.spark, self.root, self.source)

    def exists(self, table: str) -> bool:
        return any(self._markers(table)) or bool(self._source_paths(table))

    def table_names(self) -> list[str]:
        """List all tables that have been written under the root."""
        return (
            []
            if self._root is None
            else sorted(StoragePath(self.spark, self._root).names())
        )

    def latest_folder(self, table: str) -> str:
        """Return the folder of the table's latest commit."""
        latest = next(self._markers(table), None)
        if latest is None:
            raise MissingTableError(f"table {table} was never written")
        return self._folder(table, latest.write_id)

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot; later writes do not change the result."""
        live_markers = self._live_markers(table)
        base_markers = list(
            takewhile(lambda marker: marker.mode != "upsert", live_markers)
        )
        write_paths = [self._folder(table, marker.write_id) for marker in base_markers]
        source_paths = (
            []
            if live_markers and live_markers[0].mode == "overwrite"
            else self._source_paths(table)
        )
        if not source_paths and not write_paths:
            raise MissingTableError(f"table {table} does not exist")
        # Scan separately, because the source table may have its own partition layout.
        df = union_all(
            self._load(table, paths) for paths in (source_paths, write_paths) if paths
        )
        return (
            df
            if base_markers == live_markers
            else self._with_upserts(table, df, live_markers[len(base_markers) :])
        )

    def read_tagged(self, table: str, tag: str) -> DataFrame:
        """Read only the rows published under ``tag``."""
        return self._load_writes(table, self._tagged(table, tag))

    def version(self, table: str) -> str:
        """Return the table's current version ID, or an empty string if it has no commits."""
        return next((marker.write_id for marker in self._changes(table)), "")

    def read_since(self, table: str, version: str) -> DataFrame | None:
        """Read rows appended or upserted after ``version``; ``None`` if the table was rewritten."""
        new_markers = []
        for marker in takewhile(
            lambda marker: marker.write_id != version, self._markers(table)
        ):
            if marker.mode in ("overwrite", "merge"):
                return None
            new_markers.append(marker)
        return (
            self._load_writes(table, new_markers)
            if new_markers
            else self.read(table).limit(0)
        )

    def notes(self, table: str) -> dict[str, Any]:
        """Return the commit metadata of the table's current version."""
        version = self.version(table)
        return self._notes(table, version) if version else {}

    def has_tag(self, table: str, tag: str) -> bool:
        return bool(self._tagged(table, tag))

    def latest_tag(self, table: str) -> str | None:
        """Return the tag of the latest tagged commit, if any."""
        return next((marker.tag for marker in self._markers(table) if marker.tag), None)

    def writes_since_overwrite(self, table: str) -> int:
        markers = self._live_markers(table)
        overwrite_number = (
            int(markers[0].number) if markers and markers[0].mode == "overwrite" else 0
        )
        return int(markers[-1].number) - overwrite_number if markers else 0

    def unused_folders(self, table: str) -> list[str]:
        """List overwritten, compacted and unpublished folders, which can expire once not in use."""
        live_write_ids = {marker.write_id for marker in self._live_markers(table)}
        names = StoragePath(self.spark, f"{self.root}/{table}").names("[0-9a-f]*")
        return [
            self._folder(table, name) for name in names if name not in live_write_ids
        ]

    def withhold(self, table: str) -> None:
        """Flag a model so that readers must use its published version and never recompute it."""
        if not self.is_withheld(table):
            self._path(table, _WITHHELD).create()

    def is_withheld(self, table: str) -> bool:
        return self._root is not None and self._path(table, _WITHHELD).exists()

    def create(self, table: str) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if not self.exists(table):
            write_id = uuid4().hex
            self._describe(
                table, write_id, StructType.fromDDL(TABLES[table].ddl), "parquet"
            )
            self._mark(table, write_id, "append")

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = "parquet",
        **options: str,
    ) -> StagedWrite:
        """Stage a write without publishing it, so that it can be validated first."""
        write_id = uuid4().hex
        folder = self._folder(table, write_id)
        options = _FORMAT_OPTIONS[file_format] | options
        df.write.partitionBy(*partition_by).save(folder, file_format, **options)
        self._describe(table, write_id, df.schema, file_format)
        return StagedWrite(
            table, write_id, folder, self._scan([folder], df.schema, file_format)
        )

    def draft_buckets(
        self, table: str, df: DataFrame, key: str, **options: str
    ) -> StagedWrite:
        """Stage a DataFrame just shuffled by ``key``; ``in_buckets`` is set unless it is skewed."""
        write_id = uuid4().hex
        folder = self._folder(table, write_id)
        bucketed_df = write_buckets(df, folder, key, **options)
        self._describe(table, write_id, df.schema, "parquet")
        if bucketed_df is None:
            # A hot key spans few files, and Spark can only split a skewed join by map task.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            repartitioned_df = self._scan([folder], df.schema, "parquet").repartition(
                num_partitions
            )
            return StagedWrite(table, write_id, folder, repartitioned_df)
        return StagedWrite(table, write_id, folder, bucketed_df, in_buckets=True)

    def draft_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        """Stage writes to multiple tables concurrently."""
        store = self.rooted()
        return map_concurrently(
            self.spark, lambda name: store.draft(name, tables[name]), tables
        )

    def publish(
        self, staged: StagedWrite, mode: WriteMode = "overwrite", tag: str = ""
    ) -> None:
        """Commit a staged write. Each ``tag`` commits once per table, making retries idempotent."""
        if mode not in get_args(WriteMode):
            raise ValueError(f"mode must be append, overwrite or upsert, not {mode!r}")
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, _ and -, unlike {tag!r}"
            )
        if mode == "upsert" and not self.exists(staged.table):
            mode = "append"
        if not tag or not self.has_tag(staged.table, tag):
            self._mark(staged.table, staged.write_id, mode, tag, staged.notes)

    def reopen(self, table: str, write_id: str) -> StagedWrite:
        """Load a write staged by an earlier process."""
        folder = self._folder(table, write_id)
        return StagedWrite(table, write_id, folder, self._load(table, [folder]))

    def merge_appends(self, table: str) -> None:
        """Compact a long run of appends into one folder without changing the table's contents.

        Compaction is size-tiered: an earlier compacted folder is included only if it holds no more
        appends than those collected so far. After n appends, a table has about log2(n) compacted
        folders, and each row has been rewritten at most that many times.
        """
        live_markers = self._live_markers(table)
        retained = [
            m
            for m in live_markers
            if int(m.number) <= int(live_markers[-1].number) - _UNCOMPACTED_APPENDS
        ]
        to_compact = list(
            takewhile(lambda marker: marker.mode == "append", reversed(retained))
        )
        append_count = len(to_compact)
        if append_count < COMPACT_AFTER_APPENDS:
            return
        del retained[-append_count:]
        while retained and retained[-1].mode == "merge":
            previous_count = self._notes(table, retained[-1].write_id)["appends"]
            if previous_count > append_count:
                break
            append_count += previous_count
            to_compact.append(retained.pop())
        file_format = self._layout(self._folder(table, to_compact[0].write_id))[
            "format"
        ]
        staged = self.draft(
            table, self._load_writes(table, to_compact[::-1]), file_format=file_format
        )
        metadata = {"appends": append_count, "kept": retained}
        self._mark(
            table,
            staged.write_id,
            "merge",
            notes=metadata,
            number=int(to_compact[0].number),
        )

    def publish_all(
        self,
        staged_writes: Iterable[StagedWrite],
        mode: WriteMode = "overwrite",
        tag: str = "",
    ) -> None:
        for staged in staged_writes:
            self.publish(staged, mode, tag)

    def append(
        self,
        table: str,
        df: DataFrame,
        tag: str = "",
        file_format: FileFormat = "parquet",
    ) -> DataFrame:
        """Append rows to a table and return a DataFrame backed by the written files."""
        staged = self.draft(table, df, file_format=file_format)
        self.publish(staged, "append", tag)
        self.merge_appends(table)
        return staged.rows

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        tag: str = "",
        file_format: FileFormat = "parquet",
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        staged = self.draft(table, df, file_format=file_format)
        self.publish(staged, "overwrite", tag)
        return staged.rows

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables, publishing only after all of them have been staged."""
        staged_writes = self.draft_all(tables)
        self.publish_all(staged_writes.values())
        return {name: staged.rows for name, staged in staged_writes.items()}

    def _folder(self, table: str, name: str) -> str:
        return f"{self.root}/{table}/{name}"

    def _source_paths(self, table: str) -> list[str]:
        if self.source is None or table not in TABLES:
            return []
        path = f"{self.source}/{table}.parquet"
        return [path] if StoragePath(self.spark, path).exists() else []

    def _path(self, table: str, name: str) -> StoragePath:
        return StoragePath(self.spark, self._folder(table, name))

    def _page(self, table: str, page: int) -> StoragePath:
        return self._path(table, f"_pages/{page}" if page else "_published")

    def _markers(self, table: str) -> Iterator[_CommitMarker]:
        """Yield commit markers, newest first. Older pages are listed lazily."""
        if self._root is None:
            return
        upper_bound = 1
        while self._page(table, upper_bound).exists():
            upper_bound *= 2
        page_count = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._page(table, n).exists(),
        )
        for page in reversed(range(page_count)):
            yield from self._markers_on(table, page)

    def _markers_on(
        self, table: str, page: int, tag: str = "*"
    ) -> Iterator[_CommitMarker]:
        names = self._page(table, page).names(
            ".".join(_CommitMarker("[0-9]*", "*", tag, "*"))
        )
        return (_CommitMarker(*name.split(".")) for name in names)

    def _changes(self, table: str) -> Iterator[_CommitMarker]:
        return (marker for marker in self._markers(table) if marker.mode != "merge")

    def _tagged(self, table: str, tag: str) -> list[_CommitMarker]:
        """Find markers with ``tag`` on the first page and on any page indexed in ``_tags``."""
        if self._root is None:
            return []
        pages = [0, *map(int, self._path(table, f"_tags/{tag}").names("[0-9]*"))]
        return [
            marker for page in pages for marker in self._markers_on(table, page, tag)
        ]

    def _live_markers(self, table: str) -> list[_CommitMarker]:
        """Return the commit markers that make up the current snapshot, oldest first."""
        markers = []
        for marker in self._markers(table):
            markers.insert(0, marker)
            if marker.mode == "overwrite":
                break
            if marker.mode == "merge":
                return [
                    *map(
                        _CommitMarker._make, self._notes(table, marker.write_id)["kept"]
                    ),
                    *markers,
                ]
        return markers

    def _mark(
        self,
        table: str,
        write_id: str,
        mode: str,
        tag: str = "",
        notes: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> None:
        if notes:
            self._path(table, f"{write_id}/{_METADATA_FILE}").create(json.dumps(notes))
        number = (
            number
            or next((int(marker.number) for marker in self._markers(table)), 0) + 1
        )
        page = number // MARKERS_PER_PAGE
        if (
            tag
            and page
            and not (pointer := self._path(table, f"_tags/{tag}/{page}")).exists()
        ):
            pointer.create()
        name = ".".join(_CommitMarker(f"{number:010d}", mode, tag, write_id))
        (self._page(table, page) / name).create()

    def _notes(self, table: str, write_id: str) -> dict[str, Any]:
        path = self._path(table, f"{write_id}/{_METADATA_FILE}")
        return json.loads(path.read_text()) if path.exists() else {}

    def _with_upserts(
        self, table: str, base_df: DataFrame, markers: Sequence[_CommitMarker]
    ) -> DataFrame:
        """Apply the given commits to ``base_df``, dropping rows superseded by a later upsert."""
        key = base_df.columns[0]
        writes = {
            marker: self._load_writes(table, [marker]).withColumn(
                "_write", F.lit(index)
            )
            for index, marker in enumerate(markers)
        }
        upserts_df = union_all(
            df for marker, df in writes.items() if marker.mode == "upsert"
        )
        changes_df = union_all(writes.values())
        if len(markers) > 1:
            latest_df = upserts_df.groupBy(key).agg(F.max("_write").alias("_newest"))
            changes_df = lookup_join(changes_df, latest_df, key).filter(
                "_write >= coalesce(_newest, 0)"
            )
        return lookup_join(base_df, upserts_df.select(key), key, "anti").union(
            changes_df.select(*base_df.columns)
        )

    def _load_writes(self, table: str, markers: Sequence[_CommitMarker]) -> DataFrame:
        return self._load(
            table, [self._folder(table, marker.write_id) for marker in markers]
        )

    def _layout(self, folder: str) -> dict[str, Any]:
        return json.loads(
            StoragePath(self.spark, f"{folder}/{_LAYOUT_FILE}").read_text()
        )

    def _describe(
        self, table: str, write_id: str, schema: StructType, file_format: str
    ) -> None:
        layout = json.dumps({"format": file_format, "schema": schema.jsonValue()})
        StoragePath(
            self.spark, f"{self._folder(table, write_id)}/{_LAYOUT_FILE}"
        ).create(layout)

    def _load(self, table: str, paths: list[str]) -> DataFrame:
        if table in TABLES:
            df = self.spark.read.schema(TABLES[table].ddl).parquet(*paths)
            return _select_columns(df, TABLES[table].columns)
        layout = self._layout(paths[-1])
        return self._scan(
            paths, StructType.fromJson(layout["schema"]), layout["format"]
        )

    def _scan(
        self, paths: list[str], schema: StructType, file_format: str
    ) -> DataFrame:
        df = self.spark.read.load(
            paths, file_format, schema, **_FORMAT_OPTIONS[file_format]
        )
        return _select_columns(df, schema.names)


def _select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select exactly ``columns``, in order, since Spark always appends partition columns."""
    return df if df.columns == columns else df.select(*columns)
