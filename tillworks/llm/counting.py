"""Score documents against a count table that is too large to broadcast.

Each text is a sequence of keys, such as words or byte n-grams. Documents are hash-partitioned into
blocks, and each block requests each of its distinct keys once. Requests are cogrouped with the
counts by shard, and the responses are routed back to the block. A hot key thus costs one lookup per
block regardless of its frequency, and the text is shuffled only once.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import lengths_to_offsets, run_starts, to_list_array
from tillworks.llm.runtime import (
    select_id_and_text,
    prepare_workers,
    estimate_partition_count,
    split_batches,
)
from tillworks.sources.storage import materialize

BLOCK_BYTES = 16 << 20
KEYS_PER_SHARD = 500_000
# Number of blocks that share one replica of the counts, which bounds the requests per task.
BLOCKS_PER_COPY = 1024
_SLICE_BYTES = 2 << 20

# Maps (shard keys, their counts, requested keys) to one value per requested key.
LookupFn = Callable[[pa.Array, np.ndarray, pa.Array], np.ndarray]
# Maps (lookup values for all keys in a batch, document offsets) to per-document columns.
AggregateFn = Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]]


@dataclass(frozen=True)
class KeySpec:
    """Defines how to extract keys and document offsets from texts, and hash keys for sharding."""

    sql_type: str
    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    route: Callable[[pa.Array], np.ndarray]


def count_keys(docs: DataFrame, key_spec: KeySpec) -> DataFrame:
    """Return a materialized table of each ``key`` and its occurrence count ``n`` across all texts."""
    prepare_workers(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _partial_counts(batches, key_spec):
            yield from counts.to_batches(max_chunksize=1 << 16)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, f"key {key_spec.sql_type}, n long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "counts"
    )


def score_by_counts(
    docs: DataFrame,
    counts: DataFrame,
    key_spec: KeySpec,
    lookup_fn: LookupFn,
    totals: AggregateFn,
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the ``columns`` computed by ``totals`` for each row of ``docs``."""
    prepare_workers(docs.sparkSession)
    n_blocks = estimate_partition_count(docs, block_bytes)
    n_replicas = math.ceil(n_blocks / BLOCKS_PER_COPY)
    n_shards = max(n_blocks // n_replicas, math.ceil(counts.count() / KEYS_PER_SHARD))
    key_field = f"key array<{key_spec.sql_type}>"

    def build_requests(block: pa.Table) -> pa.Table:
        distinct_keys = _merge_counts(
            list(_partial_counts(block.to_batches(), key_spec))
        ).select(["key"])
        requests = _group_by_shard(distinct_keys, key_spec, n_shards)
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _group_by_shard(pa.table(batch), key_spec, n_shards).to_batches()

    def lookup_keys(requests: pa.Table, shard: pa.Table) -> pa.Table:
        values = lookup_fn(
            _flatten(shard["key"]),
            _flatten(shard["n"]).to_numpy(),
            _flatten(requests["key"]),
        )
        offsets = lengths_to_offsets(pc.list_value_length(requests["key"]).to_numpy())
        value_lists = to_list_array(values.astype(np.float64), offsets)
        return requests.select(["block", "key"]).append_column("value", value_lists)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        requested_keys = _flatten(responses["key"])
        values = _flatten(responses["value"]).to_numpy()
        scored = []
        for batch in split_batches(block.to_batches(), _SLICE_BYTES):
            keys, offsets = key_spec.of(batch["text"])
            key_values = values[pc.index_in(keys, requested_keys).to_numpy()]
            scored.append(
                pa.table({"doc_id": batch["doc_id"], **totals(key_values, offsets)})
            )
        return pa.concat_tables(scored)

    blocks = (
        select_id_and_text(docs)
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))
        .repartition("block")
        .groupBy("block")
    )
    requests = (
        blocks.applyInArrow(build_requests, f"shard long, {key_field}, block long")
        .withColumn("copy", F.col("block") % n_replicas)
        .groupBy("shard", "copy")
    )
    shards = (
        counts.mapInArrow(shard_counts, f"shard long, {key_field}, n array<long>")
        .withColumn("copy", F.expr(f"explode(sequence(0L, {n_replicas - 1}L))"))
        .groupBy("shard", "copy")
    )
    responses = requests.cogroup(shards).applyInArrow(
        lookup_keys, f"block long, {key_field}, value array<double>"
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, f"doc_id long, {columns}"
    )


def _partial_counts(
    batches: Iterable[pa.RecordBatch], key_spec: KeySpec
) -> Iterator[pa.Table]:
    """Yield partially aggregated tables of ``key`` and count ``n``, using bounded memory."""
    buffer: list[pa.Table] = []
    for batch in split_batches(batches, _SLICE_BYTES):
        counts = pc.value_counts(key_spec.of(batch["text"])[0])
        buffer.append(pa.table(counts.flatten(), names=["key", "n"]))
        if sum(map(len, buffer)) > 1.5 * KEYS_PER_SHARD:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > KEYS_PER_SHARD:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def _group_by_shard(rows: pa.Table, key_spec: KeySpec, n_shards: int) -> pa.Table:
    """Collect each column into one list per shard; lists shuffle much faster than single rows."""
    shard_ids = (key_spec.route(rows["key"].combine_chunks()) % n_shards).astype(
        np.int64
    )
    order = np.argsort(shard_ids)
    starts = run_starts(shard_ids[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        c: to_list_array(rows[c].take(order).combine_chunks(), offsets)
        for c in rows.column_names
    }
    return pa.table({"shard": shard_ids[order[starts]], **list_columns})


def _flatten(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()
