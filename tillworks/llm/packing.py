"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the sequence length, and each piece goes to the bin (sequence) it fits most tightly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    to_binary_array,
)
from tillworks.llm.runtime import (
    select_id_and_text,
    map_slices,
    prepare_workers,
    estimate_partition_count,
)
from tillworks.llm.tokens import TOKEN_ID_DTYPE, TOKEN_SLICE_BYTES, Vocabulary

SEQUENCE_TOKENS = 2048
# Bytes of input text per packing pool. Thousands of pieces are enough to fill nearly every gap.
POOL_BYTES = 16 << 20

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class FreeSpaceTree:
    """Segment tree of open bins, indexed by free space.

    Leaf ``r`` represents the bins with exactly ``r`` free slots, and each node stores the maximum
    free space in its subtree, so finding the best fit takes a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._by_room[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as ``(bin_id, free_space)``, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._by_room[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._by_room[free_space] else 0
        while node and self._greatest[node] != max_free:
            self._greatest[node] = max_free
            max_free = max(max_free, self._greatest[node ^ 1])
            node //= 2


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack ``lengths`` by best fit in the given order, returning their bin ids and offsets."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    open_bins, num_bins = FreeSpaceTree(capacity), 0
    bin_ids, offsets = [], []
    for length in lengths:
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into full-length pieces and at most one remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and each piece's token ``ids`` as
    bytes. A null or empty text yields one piece containing only the end token. Each row is treated
    as a separate document, even if its ``doc_id`` is null or duplicated.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = vocabulary.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = row_indices(lengths_to_offsets(piece_counts))
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )

    return map_slices(
        select_id_and_text(docs), split_batch, _PIECES_SCHEMA, TOKEN_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame, num_pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into ``num_pools`` independently packed pools, so each pool reflects
    the corpus's length distribution and even a single huge document is spread across pools. Length
    ties are broken by ``doc_id`` and ``start``. Sequence ids are unique and deterministic, but not
    consecutive.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    base_id = F.shiftleft(
        F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(num_pools)), 32
    )
    pools = pieces.withColumn("sequence_id", base_id).groupBy("sequence_id")
    return pools.applyInArrow(lambda pool: _pack_pool(pool, capacity), schema)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Split and pack documents, returning one row per piece. Empty input yields no rows."""
    pieces = tokenize_and_split(docs, vocabulary, capacity)
    return pack_pieces(pieces, estimate_partition_count(docs, pool_bytes), capacity)


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        )
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool, numbering its sequences from the base ``sequence_id`` its pieces share."""
    pool = pool.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    bin_ids, offsets = pack_best_fit(pool["length"].to_pylist(), capacity)
    return (
        pool.drop_columns("sequence_id")
        .append_column(
            "sequence_id", pa.array(pool["sequence_id"].to_numpy() + bin_ids)
        )
        .append_column("offset", pa.array(offsets, pa.int64()))
    )
