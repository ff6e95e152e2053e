"""Near-duplicate detection for embeddings using spherical-cap filters.

This follows Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching"
(2016). A filter is a direction, and a unit vector passes it if their inner product reaches the cap
threshold. Filters far outnumber vectors, so they are never enumerated. Each filter concatenates
one random codeword per block of coordinates, and a vector is decoded block by block to find all
filters that it passes. Vectors that share a filter are then compared exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.arrays import from_list_array, mix64, concat_ranges, row_indices
from tillworks.llm.linking import (
    CHUNK_ROWS,
    CORE_MARGIN,
    group_exact_duplicates,
    link_buckets,
)
from tillworks.llm.runtime import prepare_workers
from tillworks.sources.storage import ScratchSpace, materialize

THRESHOLD = 0.95
RECALL = 0.999
# Filters per vector in one code. Keeps the collision rate of unrelated vectors stable at any scale.
FILTERS_PER_VECTOR = 1024
MAX_CODEWORDS = 1024
# Fraction of random vectors that pass at least one filter of a code. Determines the cap.
PASS_RATE = 0.4

_MIN_COORDINATES = 64
_TRIAL_PAIRS = 4000
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class ProductCode:
    """A random ``rotation`` and the ``codewords`` for each block of rotated coordinates."""

    rotation: np.ndarray
    codewords: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, filters: int, rng: np.random.Generator
    ) -> "ProductCode":
        """Generate a random code with at least ``filters`` filters, each a unit vector."""
        n_blocks = max(2, math.ceil(math.log(filters, MAX_CODEWORDS)))
        width = math.ceil(max(dimensions, _MIN_COORDINATES) / n_blocks)
        rotation = np.linalg.qr(rng.standard_normal((n_blocks * width, dimensions)))[
            0
        ].T
        codewords = _l2_normalize(
            rng.standard_normal((n_blocks, math.ceil(filters ** (1 / n_blocks)), width))
        )
        return cls(
            rotation.astype(np.float32),
            (codewords / math.sqrt(n_blocks)).astype(np.float32),
        )

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products by (block, vector, codeword). Filter scores sum over blocks."""
        blocks = vectors.astype(np.float32) @ self.rotation
        blocks = blocks.reshape(len(vectors), len(self.codewords), -1).swapaxes(0, 1)
        return blocks @ self.codewords.swapaxes(1, 2)

    def decode(self, vectors: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of each pair whose inner product is at least ``cap``.

        A codeword prefix is pruned once the best remaining codewords cannot reach the cap, so
        every surviving prefix produces a result.
        """
        scores = self.block_scores(vectors)
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= cap)
        sums = np.zeros(len(rows), np.float32)
        filter_ids = np.zeros(len(rows), np.int64)
        for block, codeword_scores in enumerate(scores):
            required_scores = cap - sums - max_scores[block + 1 :].sum(axis=0)[rows]
            matches = np.flatnonzero(codeword_scores[rows] >= required_scores[:, None])
            prefix, codeword = np.divmod(matches, codeword_scores.shape[1])
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * codeword_scores.shape[1] + codeword
            sums = sums[prefix] + codeword_scores[rows, codeword]
        return rows, filter_ids


@lru_cache(maxsize=4)
def plan_filters(
    dimensions: int, filters: int, threshold: float, recall: float
) -> tuple[list[ProductCode], float]:
    """Return enough independent codes to reach ``recall`` at the threshold, and their shared cap.

    Rotations are random, so a pair's collision probability depends only on its angle. It is
    estimated on synthetic pairs, with a margin of three standard errors, and needs no input data.
    """
    rng = np.random.default_rng([dimensions, filters])
    padded_dims = max(dimensions, _MIN_COORDINATES)
    left, orthogonal = _l2_normalize(
        rng.standard_normal((2, _TRIAL_PAIRS, padded_dims))
    )
    orthogonal = _l2_normalize(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal

    trial_code = ProductCode.random(padded_dims, filters, rng)
    max_scores = trial_code.block_scores(left).max(axis=2).sum(axis=0)
    cap = round(float(np.quantile(max_scores, 1 - PASS_RATE)), 4)
    left_hits, right_hits = (
        set(zip(*trial_code.decode(side, cap))) for side in (left, right)
    )
    collision_rate = len({row for row, _ in left_hits & right_hits}) / _TRIAL_PAIRS
    collision_rate -= 3 * math.sqrt(
        collision_rate * (1 - collision_rate) / _TRIAL_PAIRS
    )
    if collision_rate <= 0:
        raise ValueError(f"a cosine of {threshold} is too low to search with filters")
    n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_rate))
    return [ProductCode.random(dimensions, filters, rng) for _ in range(n_codes)], cap


def cosine_groups(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns each ``vec_id`` with ``n_links`` (number of direct neighbours), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether it is that id). Similarities are
    exact in double precision. A pair at the threshold is found with probability at least
    ``recall``, closer pairs with higher probability, and exact duplicates always.

    Vectors that are null, empty or zero, or have a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and rows
    with the same id are deduplicated deterministically.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    prepare_workers(embeddings.sparkSession)
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id",
        f"if({is_valid}, sha2(string(embedding), 224), NULL) AS digest",
        "8L * size(embedding) AS bytes",
        "embedding AS payload",
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        vectors = scratch.save(vectors)
        nodes = scratch.save(group_exact_duplicates(vectors))
        representatives = nodes.filter("id = representative")
        filters = FILTERS_PER_VECTOR * max(1, representatives.count())
        decode = partial(
            _assign_filter_buckets, filters=filters, threshold=threshold, recall=recall
        )
        distinct = vectors.join(representatives, ["id", "digest"], "semi").select(
            "id", "payload"
        )
        members = scratch.save(distinct.mapInArrow(decode, "id long, bucket long"))
        verify = partial(_close, threshold=threshold)
        is_central = partial(_central, threshold=threshold)
        groups = link_buckets(
            nodes, members, vectors, verify, is_central, scratch.save, chunk_rows
        )
        components = groups.selectExpr(
            "id AS vec_id",
            "n_links",
            "group_id AS component_id",
            "id = group_id AS kept",
        )
        return materialize(components, "cosine-groups")


def _assign_filter_buckets(
    batches: Iterator[pa.RecordBatch], filters: int, threshold: float, recall: float
) -> Iterator[pa.RecordBatch]:
    """Emit an (``id``, ``bucket``) row for every filter that a vector passes."""
    for batch in _group_by_dimension(batches):
        vectors = _l2_normalize(_to_scaled_matrix(batch["payload"]))
        codes, cap = plan_filters(vectors.shape[1], filters, threshold, recall)
        for code_index, code in enumerate(codes):
            rows, filter_ids = code.decode(vectors, cap)
            buckets = mix64(filter_ids.view(np.uint64)) + (
                vectors.shape[1] << 32 | code_index
            )
            yield pa.record_batch(
                {"id": batch["id"].take(rows), "bucket": buckets.view(np.int64)}
            )


def _group_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["payload"])
        for length in pc.unique(lengths):
            group = batch.filter(pc.equal(lengths, length))
            yield from pa.table(group).to_batches(max_chunksize=_VECTOR_BATCH_SIZE)


def _close(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    lengths = pc.list_value_length(vectors).to_numpy()
    sq_norms = (matrix * matrix).sum(axis=1)
    cosines = (
        matrix[left] @ matrix[right].T / np.sqrt(sq_norms[left, None] * sq_norms[right])
    )
    return (cosines >= threshold) & (lengths[left, None] == lengths[right])


def _central(vectors: pa.Array, anchors: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of vectors within half the threshold angle of the anchors' mean direction."""
    directions = _l2_normalize(_to_scaled_matrix(vectors))
    lengths = pc.list_value_length(vectors).to_numpy()
    centre = directions[anchors].sum(axis=0)
    min_dot_product = (math.sqrt((1 + threshold) / 2) + CORE_MARGIN) * np.linalg.norm(
        centre
    )
    return (directions @ centre > min_dot_product) & (lengths == lengths[anchors[0]])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    matrix[row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
