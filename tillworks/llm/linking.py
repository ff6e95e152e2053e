"""Verify bucketed candidate pairs, count their links and find connected components.

This stage is shared by the similarity joins. Pairs are never materialized as rows: each task
compares the members of one tile as a matrix and emits each member's link count and the smallest
id it is connected to in that tile. Exact duplicates are represented by their smallest id.

Large clusters of near duplicates skip pairwise comparison. Members within half the distance
threshold of a common center form the cluster's core. By the triangle inequality they are all
linked to each other, so their link counts can be computed with a sum.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import aliased_columns
from tillworks.llm.arrays import from_list_array, row_indices, run_starts
from tillworks.llm.runtime import ID_BYTES, broadcast_if_small, prepare_workers
from tillworks.operators.frames import Save
from tillworks.operators.identity import find_connected_components
from tillworks.operators.joins import lookup_join

# Larger cells are split into chunks of this size. Each pair of chunks forms one tile.
CHUNK_ROWS = 256
CHUNK_BYTES = 4 << 20
# Number of members sampled from an oversized cell to determine its center.
NUM_ANCHORS = 9
# Similarity margin that shrinks a core so rounding errors cannot admit an unlinked pair.
CORE_MARGIN = 1e-9
_MATRIX_CELLS = 1 << 22
_LINKS_SCHEMA = "id long, root long, links long"

# (tile payloads, left indices, right indices) -> boolean matrix of linked pairs.
VerifyFn = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
# (payloads, anchor indices) -> boolean mask of the payloads in the anchors' core.
CoreMaskFn = Callable[[pa.Array, np.ndarray], np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``digest``, ``bytes``, ``representative`` and ``copies`` count.

    Items with equal digests are duplicates; a null digest matches nothing. Null ids are dropped,
    and an id that appears more than once uses its minimum digest.
    """
    nodes = (
        items.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*aliased_columns(digest="min(digest)", bytes="max(bytes)"))
    )
    digest_groups = nodes.groupBy("digest").agg(
        *aliased_columns(representative="min(id)", copies="count(*)")
    )
    return lookup_join(nodes, digest_groups, "digest")


def link_buckets(
    nodes: DataFrame,
    members: DataFrame,
    payloads: DataFrame,
    verify_fn: VerifyFn,
    core_mask_fn: CoreMaskFn,
    save: Save,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each node's ``id``, ``digest``, ``n_links`` and connected component (``group_id``).

    ``nodes`` is the output of ``group_exact_duplicates``. ``members`` maps each representative
    ``id`` to its ``bucket`` values, and ``payloads`` holds the ``payload`` passed to ``verify_fn``,
    keyed by ``id`` and ``digest``. Every pair sharing a bucket is considered exactly once,
    regardless of bucket size: either ``core_mask_fn`` puts both in one core, or it is verified.
    """
    prepare_workers(nodes.sparkSession)
    cells = save(_assign_cells(members, save).join(nodes, "id"))
    candidates = broadcast_if_small(cells.select("id"), cells.count() * ID_BYTES)
    payloads = save(
        payloads.select("id", "digest", "payload").join(candidates, "id", "semi")
    )
    cores = save(_find_cores(cells, payloads, core_mask_fn, save, chunk_rows))
    tiles = _build_tiles(cells, cores, payloads, chunk_rows).groupBy(
        "cell", "first", "second"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _link_tile(tile, verify_fn), _LINKS_SCHEMA
    )
    all_links = save(tile_links.unionByName(cores.drop("core")))
    roots = find_connected_components(
        all_links.select("id", "root"), save
    ).withColumnRenamed("node", "id")
    link_counts = (
        all_links.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "id", "left")
    )
    return lookup_join(
        nodes, link_counts.withColumnRenamed("id", "representative"), "representative"
    ).selectExpr(
        "id",
        "digest",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, representative, id) AS group_id",
    )


def intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the ``left`` by ``right`` matrix of set intersection sizes (invalid for self-pairs)."""
    order = np.argsort(values)
    value_counts = np.diff(run_starts(values[order]), append=len(values))
    rows = row_indices(offsets)[order[np.repeat(value_counts > 1, value_counts)]]
    value_counts = value_counts[value_counts > 1]
    columns = np.repeat(np.arange(len(value_counts)), value_counts)

    sizes = np.zeros((len(left), len(right)))
    width = max(1, _MATRIX_CELLS // len(offsets))
    for start in range(0, len(value_counts), width):
        batch = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros(
            (len(offsets) - 1, min(width, len(value_counts) - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes


def _assign_cells(members: DataFrame, save: Save) -> DataFrame:
    """Map each ``id`` that shares a bucket to every ``cell`` it must be compared in.

    Similar items collide in many buckets, so buckets with the same minimum id are merged into one
    cell. A payload is then shuffled once for all of those buckets.
    """
    buckets = members.groupBy("bucket").agg(
        *aliased_columns(cell="min(id)", last="max(id)")
    )
    cells = lookup_join(members, buckets.filter("cell < last"), "bucket", "inner")
    return _merge_overlapping_cells(save(cells.select("id", "cell").distinct()))


def _find_cores(
    cells: DataFrame,
    payloads: DataFrame,
    core_mask_fn: CoreMaskFn,
    save: Save,
    chunk_rows: int,
) -> DataFrame:
    """Return each core member's ``id``, ``core``, ``root`` and ``links`` count within the core.

    An oversized cell is read once, in chunks. Its anchors are replicated to every chunk so that
    all chunks use the same center. A member of several cores is assigned to the lowest core id.
    """
    anchor_exprs = (
        f"min(if(pmod(xxhash64(id), {NUM_ANCHORS}) = {n}, id, NULL))"
        for n in range(NUM_ANCHORS)
    )
    anchors = f"array_compact(array({', '.join(anchor_exprs)}))"
    cell_stats = cells.groupBy("cell").agg(
        *aliased_columns(
            members="count(*)", chunks=_chunk_count_expr(chunk_rows), anchors=anchors
        )
    )
    oversized_cells = lookup_join(
        cells, cell_stats.filter(f"members > {chunk_rows}"), "cell", "inner"
    ).selectExpr(
        "id",
        "digest",
        "copies",
        "cell",
        "chunks",
        "array_contains(anchors, id) AS anchor",
    )
    chunk_ids_expr = (
        "if(anchor, sequence(0, chunks - 1), array(pmod(xxhash64(id), chunks)))"
    )
    core_members = save(
        payloads.join(save(oversized_cells), ["id", "digest"])
        .selectExpr("*", f"explode({chunk_ids_expr}) AS chunk")
        .groupBy("cell", "chunk")
        .applyInArrow(
            lambda chunk: _filter_core_members(chunk, core_mask_fn),
            "id long, copies long, cell long",
        )
        .groupBy("id", "copies")
        .agg(*aliased_columns(core="min(cell)"))
    )
    core_totals = core_members.groupBy("core").agg(
        *aliased_columns(root="min(id)", total="sum(copies)")
    )
    return lookup_join(core_members, core_totals, "core", "inner").selectExpr(
        "id", "core", "root", "total - copies AS links"
    )


def _build_tiles(
    cells: DataFrame, cores: DataFrame, payloads: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return one row per member and tile, with its payload, current ``root`` and all its ``cells``.

    Members outside a cell's core (the fringe) are assigned to the first chunks. Each fringe chunk
    is paired with every chunk; core chunks are never paired with each other.
    """
    in_core = "(core <=> cell)"
    cells = cells.join(cores, "id", "left").withColumn("root", F.coalesce("root", "id"))
    chunk_counts = cells.groupBy("cell").agg(
        *aliased_columns(
            n_fringe=_chunk_count_expr(chunk_rows, f"NOT {in_core}"),
            n_core=_chunk_count_expr(chunk_rows, in_core),
        )
    )
    chunk_expr = f"if({in_core}, n_fringe + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_fringe))"
    assignment_expr = f"struct(cell, {chunk_expr} AS chunk, n_fringe + if({in_core}, 0, n_core) AS partners)"
    return (
        lookup_join(cells, chunk_counts.filter("n_fringe > 0"), "cell", "inner")
        .groupBy("id", "digest", "copies", "root")
        .agg(*aliased_columns(places=f"collect_list({assignment_expr})"))
        .join(payloads, ["id", "digest"])
        .selectExpr(
            "id", "copies", "root", "payload", "places.cell AS cells", "inline(places)"
        )
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
        .selectExpr(
            "*", "least(chunk, other) AS first", "greatest(chunk, other) AS second"
        )
        .drop("partners", "other")
    )


def _chunk_count_expr(chunk_rows: int, condition: str = "true") -> str:
    """Build a SQL aggregate for the number of chunks needed by rows matching ``condition``."""
    row_count = f"count_if({condition})"
    total_bytes = f"sum(if({condition}, bytes, 0))"
    return f"least(ceil(greatest({row_count} / {chunk_rows}, {total_bytes} / {CHUNK_BYTES})), {row_count})"


def _merge_overlapping_cells(cells: DataFrame) -> DataFrame:
    """Merge each cell into the one that is the minimum cell for a majority of its members.

    This consolidates a near-duplicate cluster into one cell without merging chance collisions.
    """
    min_cells = cells.groupBy("id").agg(*aliased_columns(home="min(cell)"))
    merge_targets = (
        cells.join(min_cells, "id")
        .groupBy("cell", "home")
        .agg(*aliased_columns(members="count(*)"))
        .groupBy("cell")
        .agg(
            *aliased_columns(
                merged="if(2 * max(members) > sum(members), max_by(home, members), cell)"
            )
        )
    )
    return (
        lookup_join(cells, merge_targets, "cell", "inner")
        .selectExpr("id", "merged AS cell")
        .distinct()
    )


def _deduplicate_members(tile: pa.Table) -> pa.Table:
    """Return one row per id, in ascending id order."""
    return tile.take(np.unique(tile["id"].to_numpy(), return_index=True)[1])


def _filter_core_members(chunk: pa.Table, core_mask_fn: CoreMaskFn) -> pa.Table:
    chunk = _deduplicate_members(chunk)
    in_core = core_mask_fn(
        chunk["payload"].combine_chunks(), np.flatnonzero(chunk["anchor"].to_numpy())
    )
    return chunk.select(["id", "copies", "cell"]).filter(in_core)


def _link_tile(tile: pa.Table, verify_fn: VerifyFn) -> pa.Table:
    """Return each linked member's ``links`` count and component ``root`` within this tile."""
    cell, left_chunk, right_chunk = (
        tile[name][0].as_py() for name in ("cell", "first", "second")
    )
    tile = _deduplicate_members(tile)
    ids, chunk_ids, copies, core_roots = (
        tile[name].to_numpy() for name in ("id", "chunk", "copies", "root")
    )
    left = np.flatnonzero(chunk_ids == left_chunk)
    right = np.flatnonzero(chunk_ids == right_chunk)

    # Count a pair only in its lowest shared cell, and only if a core has not already counted it.
    cells, offsets = from_list_array(tile["cells"])
    earlier_idx = np.flatnonzero(cells < cell)
    pair_mask = (
        intersection_sizes(
            cells[earlier_idx], np.searchsorted(earlier_idx, offsets), left, right
        )
        == 0
    )
    pair_mask &= core_roots[left, None] != core_roots[right]
    if left_chunk == right_chunk:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask &= verify_fn(tile["payload"].combine_chunks(), left, right)

    left_idx, right_idx = np.nonzero(pair_mask)
    src, dst = left[left_idx], right[right_idx]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = ids[_connected_components(len(ids), src, dst)]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links],
        }
    )


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
