"""Helpers to read a source table as a stream and write its micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import set_defaults
from tillworks.sources.schemas import TABLES
from tillworks.sources.storage import StoragePath
from tillworks.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

# Use RocksDB to keep state that never expires on executor disks instead of the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream, using its declared schema."""
    path = f"{source}/{table}.parquet"
    if StoragePath(spark, path).is_file():
        # File streams require a directory or a glob, so match a single file with a glob.
        path = f"{source}/{{{table}.parquet}}"
    reader = spark.readStream.schema(TABLES[table].ddl)
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return stream_df.select(*TABLES[table].columns)


def run_stream(
    stream_df: DataFrame,
    store: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Run the stream, calling ``write_batch`` with each micro-batch and a tag to publish it under.

    After a failure, Spark replays the last batch with the same tag, which the warehouse commits
    only once. If the stream had no input, one empty batch is written so that ``table`` exists.
    ``defaults`` are Spark settings for this query only; existing session settings take precedence.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_progress/{table}")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .trigger(**trigger)
    )
    with _temporary_defaults(stream_df.sparkSession, defaults or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.exists(table):
        write_batch(store.spark.createDataFrame([], stream_df.schema), "empty")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    added_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
