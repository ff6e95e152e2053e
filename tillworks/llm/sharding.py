"""Partition documents into size-limited shards using extendible hashing.

As in Fagin et al., "Extendible Hashing" (1979), a shard holds all documents that share a hash
prefix, and only a shard that is too large is split on the next bit. A document's shard is thus
derived from its id, and when the corpus grows, only documents in overflowing shards move.
Implemented entirely with the DataFrame API.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import identifier, aliased_columns
from tillworks.llm.runtime import broadcast_if_small
from tillworks.operators.joins import lookup_join
from tillworks.sources.storage import ScratchSpace, materialize

SHARD_BYTES = 32 << 20
HASH_BITS = 63
# Extra hash bits resolved per pass over the documents, beyond those a uniform split would need.
SPARE_BITS = 3

_HASH_EXPR = "shiftrightunsigned(xxhash64(coalesce(bigint(doc_id), xxhash64(text))), 1)"
_TEXT_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0))"
_SLOT_BYTES = 128


@dataclass(frozen=True)
class DirectoryLevel:
    """A directory level that maps each ``slot`` (a ``depth``-bit hash prefix) to its ``bucket``.

    A slot that is still too large at this depth has no entry and is resolved by the next level, so
    two large documents with a long common prefix add a few rows instead of doubling the directory.
    """

    depth: int
    slots: DataFrame


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> list[DirectoryLevel]:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text, or only one hash."""
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    levels: list[DirectoryLevel] = []
    with ScratchSpace(docs.sparkSession) as scratch:
        pending = scratch.save(
            docs.selectExpr(f"{_HASH_EXPR} AS hash", f"{_TEXT_BYTES_EXPR} AS bytes")
        )
        depth, largest_bytes = 0, pending.agg(F.sum("bytes")).first()[0] or 0
        while largest_bytes is not None:
            split_bits = math.ceil(math.log2(max(1, largest_bytes / max_bytes)))
            next_depth = min(HASH_BITS, depth + split_bits + SPARE_BITS)
            pending = pending.withColumn(
                "slot", F.expr(_hash_prefix("hash", next_depth))
            )
            slot_stats = scratch.save(
                pending.groupBy("slot").agg(
                    *aliased_columns(
                        bytes="sum(bytes)", low="min(hash)", high="max(hash)"
                    )
                )
            )
            slots = materialize(
                _resolve_leaf_buckets(slot_stats, depth, next_depth, max_bytes),
                "directory",
            )
            slots = broadcast_if_small(slots, slots.count() * _SLOT_BYTES)
            levels.append(DirectoryLevel(next_depth, slots))
            pending, depth = pending.join(slots, "slot", "anti"), next_depth
            largest_bytes = (
                slot_stats.filter(f"NOT {_is_leaf_bucket(max_bytes)}")
                .agg(F.max("bytes"))
                .first()[0]
            )
    return levels


def assign_shards(docs: DataFrame, directory: Sequence[DirectoryLevel]) -> DataFrame:
    """Add ``shard_id``, ``shard_depth``, ``shard_bytes`` and ``oversized`` columns to ``docs``.

    Existing columns with these names are replaced. A shard id is a 1 bit followed by the hash
    prefix. Null text counts as empty, and rows with a null id are hashed by text. Rows with the
    same id stay together, so a shard is ``oversized`` only if a single id exceeds the limit.
    """
    shard_cols = ("shard_id", "shard_depth", "shard_bytes", "oversized")
    input_cols = ", ".join(map(identifier, docs.drop(*shard_cols).columns))
    sharded = docs.selectExpr(
        f"struct({input_cols}) AS own", f"{_HASH_EXPR} AS hash", "NULL AS shard"
    )
    for level in directory:
        sharded = (
            sharded.withColumn("slot", F.expr(_hash_prefix("hash", level.depth)))
            .join(level.slots, "slot", "left")
            .selectExpr("own", "hash", "coalesce(shard, bucket) AS shard")
        )
    return sharded.select("own.*", "shard.*")


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new directory and read them all back.

    Files are partitioned as ``shard_id=N`` and sorted by ``doc_id``. An empty table has no shards.
    """
    sharded = assign_shards(docs, build_directory(docs, max_bytes))
    sorted_docs = sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", "doc_id"
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard_id", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _hash_prefix(hash_expr: str, depth: int) -> str:
    return f"shiftright({hash_expr}, {HASH_BITS - depth})"


def _is_leaf_bucket(max_bytes: int) -> str:
    """Return a SQL predicate for buckets that fit in ``max_bytes`` or cannot be split further."""
    return f"(bytes <= {max_bytes} OR low = high)"


def _resolve_leaf_buckets(
    slot_stats: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the leaf bucket with the shortest matching prefix, if there is one."""
    prefixes = slot_stats.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    prefixes = prefixes.withColumn(
        "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)")
    )
    buckets = (
        prefixes.groupBy("depth", "prefix")
        .agg(*aliased_columns(bytes="sum(bytes)", low="min(low)", high="max(high)"))
        .filter(_is_leaf_bucket(max_bytes))
    )
    bucket_expr = (
        "struct(shiftleft(1L, depth) | prefix AS shard_id, depth AS shard_depth,"
        f" bytes AS shard_bytes, bytes > {max_bytes} AS oversized)"
    )
    return (
        lookup_join(
            prefixes.select("slot", "depth", "prefix"),
            buckets,
            ["depth", "prefix"],
            "inner",
        )
        .groupBy("slot")
        .agg(*aliased_columns(bucket=f"min_by({bucket_expr}, depth)"))
    )
