"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
set is embedded as a fixed-length signature of MinHash tokens. A bucket samples about
``1 / threshold`` signature positions and splits into one child per token at those positions, so a
similar pair shares at least one child on average while dissimilar pairs quickly separate. Buckets
that are small, or too uniform for a split to help, are compared pairwise on exact shingle sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    find,
    matrix_to_list_array,
    mix64,
    hash_multipliers,
    reduce_rows,
    unique_counts,
)
from tillworks.llm.linking import (
    CHUNK_ROWS,
    CORE_MARGIN,
    group_exact_duplicates,
    intersection_sizes,
    link_buckets,
)
from tillworks.llm.runtime import ID_BYTES, broadcast_if_small, map_slices
from tillworks.llm.words import WHITESPACE_TABLE, Words
from tillworks.operators.frames import Save, union_all
from tillworks.operators.joins import lookup_join
from tillworks.sources.storage import ScratchSpace, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
SMALL_BUCKET_SIZE = 256
SIGNATURE_SIZE = 128
# The root bucket and its children are known to be large, so they are split without being counted.
_INITIAL_DEPTH = 2
# Tree depth assumed when planning the initial runs. More runs are added if it is exceeded.
_EXPECTED_DEPTH = 6
# Stop splitting a bucket whose size is at least this factor * threshold * its parent's size.
_UNIFORMITY_THRESHOLD = 0.9

_DIGEST_EXPR = "base64(unhex(sha2(text, 224)))"
_SIGNATURE_SCHEMA = "id long, digest string, bytes long, tokens array<int>"


def jaccard_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    small_bucket: int = SMALL_BUCKET_SIZE,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each ``doc_id`` with its text ``digest``, ``n_links`` (the number of directly linked
    documents), ``class_id`` (the smallest id in its connected component) and ``kept`` (whether it
    has that id). Pairs below the threshold are never linked. A pair exactly at the threshold is
    found with probability at least ``recall``, more similar pairs with higher probability, and
    exact duplicates always.

    Text is split on whitespace with A to Z lowercased, and a text shorter than a shingle forms one
    shingle. Null or blank texts are never linked. Rows with a null id are excluded, and rows that
    share an id count as one document, using the text with the smallest digest.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    texts = docs.selectExpr("bigint(doc_id) AS id", f"{_DIGEST_EXPR} AS digest", "text")
    signature_fn = partial(_compute_signatures, shingle_words=shingle_words)
    verify_fn = partial(_similar, threshold=threshold, shingle_words=shingle_words)
    core_mask_fn = partial(_core_mask, threshold=threshold, shingle_words=shingle_words)
    with ScratchSpace(docs.sparkSession) as scratch:
        save = scratch.save
        signatures = save(map_slices(texts, signature_fn, _SIGNATURE_SCHEMA))
        nodes = save(group_exact_duplicates(signatures))
        representatives = signatures.join(
            nodes.filter("id = representative"), ["id", "digest"], "semi"
        )

        leaves, n_runs, depth = [], 0, _EXPECTED_DEPTH
        while n_runs < (required_runs := runs_for(recall, threshold, depth)):
            new_runs = range(n_runs, required_runs)
            new_leaves, new_depth = _assign_buckets(
                representatives, new_runs, threshold, small_bucket, save
            )
            leaves, n_runs, depth = (
                [*leaves, new_leaves],
                required_runs,
                max(depth, new_depth),
            )

        payloads = texts.withColumnRenamed("text", "payload")
        groups = link_buckets(
            nodes,
            union_all(leaves),
            payloads,
            verify_fn,
            core_mask_fn,
            save,
            chunk_rows,
        )
        doc_groups = groups.selectExpr(
            "id AS doc_id",
            "group_id AS class_id",
            "n_links",
            "id = group_id AS kept",
            "digest",
        )
        return materialize(doc_groups, "jaccard-groups")


def remove_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per ``jaccard_groups`` group.

    Rows with a null id belong to no group and are retained. Only dropped or duplicated ids are
    joined, so the other rows are not shuffled as long as those ids can be broadcast.
    """
    groups = jaccard_groups(docs, **options)
    rows = docs.selectExpr(
        "struct(*) AS row", "bigint(doc_id) AS doc_id", f"{_DIGEST_EXPR} AS own"
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1")
    affected = materialize(
        groups.join(duplicate_ids, "doc_id", "left").filter("NOT kept OR count > 1"),
        "ids",
    )
    n_affected, n_kept_duplicates = affected.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()
    affected_ids = broadcast_if_small(affected.select("doc_id"), n_affected * ID_BYTES)
    unaffected_rows = lookup_join(rows, affected_ids, "doc_id", "anti").select("row.*")
    if not n_kept_duplicates:
        return unaffected_rows
    canonical_rows = rows.join(affected.filter("kept"), "doc_id").filter(
        "digest IS NULL OR digest = own"
    )
    return unaffected_rows.union(
        canonical_rows.dropDuplicates(["doc_id"]).select("row.*")
    )


def runs_for(recall: float, threshold: float, depth: int) -> int:
    """Return how many runs of this ``depth`` achieve ``recall`` for a pair at the threshold.

    The paths that a pair shares form a branching process. Its survival probability is computed for
    each possible number of matching tokens, since all runs sample from the same signature.
    """
    n_shared = np.arange(SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_SIZE, k)) for k in range(SIGNATURE_SIZE + 1)]
    )
    pmf = (
        binomial_coeffs
        * threshold**n_shared
        * (1 - threshold) ** (SIGNATURE_SIZE - n_shared)
    )
    min_branches, p_extra_branch = divmod(1 / threshold, 1)
    p_survival = np.ones(SIGNATURE_SIZE + 1)
    for _ in range(depth):
        p_extinction = 1 - p_survival * n_shared / SIGNATURE_SIZE
        p_survival = 1 - p_extinction**min_branches * (
            1 - p_extra_branch + p_extra_branch * p_extinction
        )
    for n_runs in range(1, 1000):
        if pmf @ (1 - p_survival) ** n_runs <= 1 - recall:
            return n_runs
    raise ValueError(
        f"{SIGNATURE_SIZE} tokens cannot give a recall of {recall} at {threshold}"
    )


def _compute_signatures(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    words = Words.of(batch["text"], WHITESPACE_TABLE)
    shingles, offsets = words.shingles(shingle_words)
    minhashes = [
        reduce_rows(np.minimum, shingles * multiplier, offsets)
        for multiplier in hash_multipliers(SIGNATURE_SIZE, seed=1)
    ]
    nonblank_indices = pa.array(np.arange(len(batch)), mask=words.counts == 0)
    return pa.record_batch(
        {
            "id": batch["id"],
            "digest": batch["digest"].take(nonblank_indices),
            "bytes": np.diff(words.text_bounds),
            "tokens": matrix_to_list_array(
                mix64(np.column_stack(minhashes)).astype(np.int32)
            ),
        }
    )


def _assign_buckets(
    signatures: DataFrame, runs: range, threshold: float, small_bucket: int, save: Save
) -> tuple[DataFrame, int]:
    """Return the ``id`` and leaf ``bucket`` assignments for these runs, and the maximum depth."""
    paths = signatures.selectExpr(
        "id", "tokens", f"explode(sequence({runs[0]}L, {runs[-1]}L)) AS bucket"
    )
    for _ in range(_INITIAL_DEPTH):
        paths = _split_buckets(paths, threshold)
    # Nearly all these buckets are singletons, so join the tokens back only for the large ones.
    level = save(
        _with_bucket_sizes(
            paths.drop("tokens").withColumn("parent_size", F.lit(math.inf))
        )
    )
    should_split = f"size > {small_bucket} AND size < {_UNIFORMITY_THRESHOLD * threshold} * parent_size"
    large_buckets = level.filter(should_split).join(
        signatures.select("id", "tokens"), "id"
    )
    levels = [level]
    while not level.filter(should_split).isEmpty():
        parents = large_buckets.selectExpr(
            "id", "tokens", "bucket", "size AS parent_size"
        )
        level = save(_with_bucket_sizes(_split_buckets(parents, threshold)))
        large_buckets = level.filter(should_split)
        levels.append(level)
    leaves = union_all(
        df.filter(f"NOT ({should_split})").select("id", "bucket") for df in levels
    )
    return leaves, _INITIAL_DEPTH + len(levels) - 1


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Assign each row to child buckets; the sampled positions depend only on the parent bucket."""
    n_branches = f"int({1 / threshold}D + pmod(xxhash64(bucket), 1024) / 1024)"
    token = f"tokens[int(pmod(xxhash64(bucket, branch), {SIGNATURE_SIZE}))]"
    return (
        paths.selectExpr("*", f"explode(sequence(1, {n_branches})) AS branch")
        .withColumn("bucket", F.expr(f"xxhash64(bucket, branch, {token})"))
        .drop("branch")
    )


def _with_bucket_sizes(paths: DataFrame) -> DataFrame:
    """Add the bucket ``size`` to each row and drop singleton buckets."""
    sizes = paths.groupBy("bucket").agg(F.count("id").alias("size")).filter("size > 1")
    return lookup_join(paths, sizes, "bucket", "inner")


def _similar(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    shingle_words: int,
) -> np.ndarray:
    shingle_sets = _shingle_sets(texts, shingle_words)
    sizes = np.array([len(s) for s in shingle_sets])
    n_shared = intersection_sizes(
        np.concatenate(shingle_sets), lengths_to_offsets(sizes), left, right
    )
    return n_shared / (sizes[left, None] + sizes[right] - n_shared) >= threshold


def _core_mask(
    texts: pa.Array, anchors: np.ndarray, threshold: float, shingle_words: int
) -> np.ndarray:
    """Flag texts within half the Jaccard distance threshold of the anchors' majority shingle set."""
    shingle_sets = _shingle_sets(texts, shingle_words)
    shingles, anchor_counts = unique_counts(
        np.concatenate([shingle_sets[i] for i in anchors])
    )
    centroid = shingles[2 * anchor_counts > len(anchors)]
    sizes, n_shared = np.array(
        [(len(s), (find(centroid, s) >= 0).sum()) for s in shingle_sets]
    ).T
    return (
        n_shared / (sizes + len(centroid) - n_shared)
        > (1 + threshold) / 2 + CORE_MARGIN
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    shingles, offsets = Words.of(texts, WHITESPACE_TABLE).shingles(shingle_words)
    return [
        unique_counts(doc_shingles)[0]
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
