"""Ingest CSV files from the landing zone into the raw tables.

Each file loads atomically: one invalid record quarantines the whole file without affecting other
files. The audit table records the outcome of every file.

All writes for a batch are staged before any is published. The audit is published first, with
metadata listing the other writes. A load that fails before that point has no visible effect; one
that fails after it is recovered by the next load, without rereading the files. Concurrent loads
into the same warehouse are not supported.
"""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import chain, islice
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.expressions import literal
from tillworks.operators import merges, records
from tillworks.operators.frames import Save, union_all
from tillworks.sources.landing import (
    FILE_KEY_FIELDS,
    LandedFile,
    files_to_dataframe,
    batch_files,
    list_landing_folder,
    read_files,
)
from tillworks.sources.schemas import RAW_TABLES
from tillworks.sources.storage import ScratchSpace
from tillworks.sources.warehouse import WriteMode, Warehouse

AUDIT = "ingestion_audit"
QUARANTINED_FILES = "quarantined_files"

_FILE_KEY = list(records.FILE_KEY)
_MAX_LOGGED_PROBLEMS = 20
_log = logging.getLogger(__name__)

# Maps each feed to load to the write mode for its table.
Modes = Mapping[str, WriteMode]


def create_raw_tables(
    spark: SparkSession, warehouse: str, source: str | None = None
) -> DataFrame:
    """Create the nine typed raw tables if they do not exist, and return their row counts."""
    store = Warehouse(spark, warehouse, source)
    for table in RAW_TABLES:
        store.create(table)
    return count_table_rows(store, RAW_TABLES)


def ingest(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    source: str | None = None,
    mode: Literal["append", "overwrite"] = "append",
    feeds: Collection[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load every file in a landing folder and return one audit row per file.

    Append mode neither truncates nor deduplicates, so loading a folder twice duplicates its rows.
    Overwrite mode replaces each table in ``feeds`` (default: all nine) with the landed rows.
    ``multiline`` allows line breaks inside quoted fields, at the cost of sorting those files.
    """
    if unknown_feeds := set(feeds or ()) - set(RAW_TABLES):
        raise ValueError(f"no raw table is called {', '.join(sorted(unknown_feeds))}")
    files = list_landing_folder(spark, landing, feeds)
    modes = dict.fromkeys(feeds or RAW_TABLES, mode)
    audit_df = load_files(Warehouse(spark, warehouse, source), files, modes, multiline)
    return audit_df.drop("folder", "size", "modified")


def ingest_new_files(
    spark: SparkSession,
    landing: Collection[str] | str,
    warehouse: str,
    source: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load unprocessed files exactly once and return the full audit table.

    ``landing`` is one or more folders. A file is identified by its folder, feed, name, size and
    modification time. A redelivered file is therefore loaded again, even under the same name, and
    the previously loaded rows are kept. Failed and empty files are logged and audited.
    """
    store = Warehouse(spark, warehouse, source)
    folders = [landing] if isinstance(landing, str) else set(landing)
    files = (file for folder in folders for file in list_landing_folder(spark, folder))
    load_new_files(store, files, dict.fromkeys(RAW_TABLES, "append"), multiline)
    return store.read(AUDIT)


def load_new_files(
    store: Warehouse, files: Iterable[LandedFile], modes: Modes, multiline: bool = False
) -> DataFrame:
    """Load the files not yet in the audit table and return this run's audit rows."""
    recovered_audits = _recover_interrupted_load(store)
    processed_df = store.read(AUDIT) if store.exists(AUDIT) else None
    return union_all(
        [*recovered_audits, load_files(store, files, modes, multiline, processed_df)]
    )


def load_files(
    store: Warehouse,
    files: Iterable[LandedFile],
    modes: Modes,
    multiline: bool = False,
    processed_df: DataFrame | None = None,
) -> DataFrame:
    """Load files in batches, skipping those in ``processed_df``, and return their audit rows."""
    store = store.rooted()
    _recover_interrupted_load(store)
    audits = []
    with ScratchSpace(store.spark) as scratch:
        for batch in batch_files(_iter_new_files_sorted(files, processed_df, scratch)):
            audits.append(_load_batch(store, batch, modes, multiline))
            modes = {
                feed: mode.replace("overwrite", "append")
                for feed, mode in modes.items()
            }
    if not audits and ("overwrite" in modes.values() or not store.exists(AUDIT)):
        audits.append(_load_batch(store, [], modes, multiline))
    for feed in modes:
        store.create(feed)
    return union_all(audits) if audits else store.read(AUDIT).limit(0)


def split_by_outcome(
    lines: DataFrame, audit_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a batch's lines into those from valid files and failed files, without a shuffle."""
    # Safe to broadcast: the number of files per batch is bounded.
    failed_df = F.broadcast(audit_df.filter("status = 'failed'").select(_FILE_KEY))
    return lines.join(failed_df, _FILE_KEY, "anti"), lines.join(
        failed_df, _FILE_KEY, "semi"
    )


def count_table_rows(
    store: Warehouse, tables: Collection[str], column: str = "row_count"
) -> DataFrame:
    """Return ``table_name`` and the current row count for each table."""
    return union_all(
        store.read(name).selectExpr(
            f"{literal(name)} AS table_name", f"count(*) AS {column}"
        )
        for name in tables
    )


def _iter_new_files_sorted(
    files: Iterable[LandedFile], processed_df: DataFrame | None, scratch: ScratchSpace
) -> Iterator[LandedFile]:
    """Yield unprocessed files in name order, spilling large listings to scratch to bound memory."""
    batches = batch_files(files)
    first_batches = list(islice(batches, 2))
    if not first_batches or (len(first_batches) == 1 and processed_df is None):
        yield from sorted(chain(*first_batches))
        return
    listing_path = scratch.new_path()
    key_cols = list(FILE_KEY_FIELDS)
    for n_batches, batch in enumerate(chain(first_batches, batches), start=1):
        files_to_dataframe(scratch.spark, batch).write.parquet(
            listing_path, mode="append"
        )
    files_df = scratch.spark.read.parquet(listing_path)
    new_df = (
        files_df
        if processed_df is None
        else files_df.join(processed_df, key_cols, "anti")
    )
    sorted_df = new_df.repartitionByRange(n_batches, *key_cols).sortWithinPartitions(
        key_cols
    )
    for row in sorted_df.toLocalIterator():
        yield LandedFile(**row.asDict())


def _load_batch(
    store: Warehouse, batch: Sequence[LandedFile], modes: Modes, multiline: bool
) -> DataFrame:
    feeds = {file.feed for file in batch}
    modes = {
        feed: mode
        for feed, mode in modes.items()
        if feed in feeds or mode == "overwrite"
    }
    with ScratchSpace(store.spark) as scratch:
        lines = read_files(batch, scratch)
        if multiline:
            lines = _merge_multiline_records(lines, scratch.save)
        audit = store.draft(AUDIT, _audit_batch(batch, lines))
        valid_df, failed_df = split_by_outcome(lines, audit.rows)
        tables = {
            feed: _parse_feed_rows(valid_df, feed, mode) for feed, mode in modes.items()
        }
        staged = store.draft_all(
            {QUARANTINED_FILES: _build_quarantine_rows(failed_df, audit.rows), **tables}
        )
    _log_load_problems(audit.rows)

    tag = f"load-{audit.write_id}"
    writes = [
        (name, write.write_id, modes.get(name, "append"))
        for name, write in staged.items()
    ]
    store.publish(replace(audit, notes={"writes": writes}), "append", tag)
    for name, _, mode in writes:
        store.publish(staged[name], mode, tag)
    for log_table in (AUDIT, QUARANTINED_FILES):
        store.merge_appends(log_table)
    return audit.rows


def _recover_interrupted_load(store: Warehouse) -> list[DataFrame]:
    """Publish the latest batch's pending writes and, if there were any, return its audit rows."""
    tag = store.latest_tag(AUDIT)
    writes = store.notes(AUDIT).get("writes", ())
    unpublished = [write for write in writes if not store.has_tag(write[0], tag)]
    for table, write_id, mode in unpublished:
        store.publish(store.reopen(table, write_id), mode, tag)
    return [store.read_tagged(AUDIT, tag)] if unpublished else []


def _merge_multiline_records(lines: DataFrame, save: Save) -> DataFrame:
    """Merge continuation lines into records, sorting only the files that contain them."""
    multiline_files = F.broadcast(save(records.find_files_with_open_quotes(lines)))
    if multiline_files.isEmpty():
        return lines
    merged_df = save(
        records.merge_multiline_records(lines.join(multiline_files, _FILE_KEY, "semi"))
    )
    return lines.join(multiline_files, _FILE_KEY, "anti").unionByName(merged_df)


def _audit_batch(batch: Sequence[LandedFile], lines: DataFrame) -> DataFrame:
    """Build one audit row per file in the batch. Files with no lines get status ``empty``."""
    files_df = files_to_dataframe(lines.sparkSession, batch).select(*FILE_KEY_FIELDS)
    empty_defaults = {
        "records": 0,
        "bad_records": 0,
        "status": "empty",
        "rows_loaded": 0,
    }
    return files_df.join(records.audit_files(lines), _FILE_KEY, "left").fillna(
        empty_defaults
    )


def _parse_feed_rows(lines: DataFrame, feed: str, mode: WriteMode) -> DataFrame:
    if mode == "upsert":
        return merges.get_latest_records(
            records.parse_records(lines, feed), *RAW_TABLES[feed].key
        )
    return records.parse_raw_rows(lines, feed)


def _build_quarantine_rows(lines: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Add rejection reasons and the full file key, which distinguishes files with the same name."""
    return records.validate_lines(lines).join(
        F.broadcast(audit_df.select(*FILE_KEY_FIELDS)), _FILE_KEY
    )


def _log_load_problems(audit_df: DataFrame) -> None:
    files = audit_df.filter("status <> 'loaded'").take(_MAX_LOGGED_PROBLEMS + 1)
    for file in files[:_MAX_LOGGED_PROBLEMS]:
        name = f"{file.feed}/{file.file_name}"
        if file.status == "empty":
            _log.warning("%s is empty; its upload may have failed", name)
        else:
            _log.warning(
                "Quarantining %s: line %d cannot load", name, file.first_bad_line
            )
    if len(files) > _MAX_LOGGED_PROBLEMS:
        _log.warning("More files did not load; %s lists them all", AUDIT)
