import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    link_summary,
    with_doc_ids,
    generate_prose,
)
from tests.support import collect_rows
from tillworks.llm import chosen_path, linking, runtime, spherical_filters
from tillworks.sources.storage import ScratchSpace


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def reference_jaccard_groups(rows, threshold=0.8) -> dict:
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in doc_words
    ]
    adjacency = [
        [a and len(a & b) / len(a | b) >= threshold for b in shingle_sets]
        for a in shingle_sets
    ]
    return link_summary([doc_id for doc_id, _ in rows], adjacency)


def summary(groups_df, group_col: str) -> dict:
    rows_by_id = collect_by_id(groups_df)
    assert all(
        row.kept == (row[group_col] == row_id) for row_id, row in rows_by_id.items()
    )
    return {row_id: (row.n_links, row[group_col]) for row_id, row in rows_by_id.items()}


def test_jaccard_groups_match_brute_force(spark):
    edit_chain = [generate_prose(1, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    boundary_text = " ".join(f"w{n}" for n in range(14))
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        *edit_chain[::-1],
        *[generate_prose(2, 100)] * 60,
        *(apply_random_edits(generate_prose(2, 100), n, 1 + n % 3) for n in range(70)),
        *(f"{generate_prose(3, 60)} {generate_prose(100 + n, 40)}" for n in range(70)),
        *(boundary_text.rsplit(" ", num_dropped)[0] for num_dropped in (0, 2, 3)),
        *("Two words", "two\nWORDS ", "two words more"),
    ]
    rows = with_doc_ids(texts, first=-5)
    groups_df = chosen_path.jaccard_groups(
        documents(spark, rows), small_bucket=3, chunk_rows=16
    )
    assert summary(groups_df, "class_id") == reference_jaccard_groups(rows)


def test_skewed_bucket_is_verified_in_bounded_tiles_without_double_counting(spark):
    def match_all_pairs(payloads, left, right):
        if len(payloads) > 300:
            raise MemoryError("a tile holds too much of the bucket")
        return np.ones((len(left), len(right)), bool)

    def empty_core_mask(payloads, anchors):
        return np.zeros(len(payloads), bool)

    items_df = spark.range(3000).selectExpr(
        "id", "string(id) AS digest", "1 AS bytes", "0 AS payload"
    )
    members_df = items_df.filter("id % 3 = 0").selectExpr(
        "id", "explode(array(-1, id % 2)) AS bucket"
    )
    with ScratchSpace(spark) as scratch:
        nodes_df = linking.group_exact_duplicates(items_df)
        groups_df = linking.link_buckets(
            nodes_df,
            members_df,
            items_df,
            match_all_pairs,
            empty_core_mask,
            scratch.save,
            100,
        )
        assert collect_rows(groups_df.filter("n_links > 0"), "n_links", "group_id") == {
            (999, 0): 1000
        }


def test_overlapping_buckets_count_core_and_non_core_pairs_once(spark):
    def is_within_distance(payloads, left, right):
        return abs(payloads.to_numpy()[left, None] - payloads.to_numpy()[right]) <= 40

    def core_mask(payloads, anchors):
        return abs(payloads.to_numpy() - payloads.to_numpy()[anchors].mean()) <= 20

    # 1-D points, a third of them duplicated, in buckets that overlap by the distance threshold.
    points = np.random.default_rng(0).permutation(400) % 300
    items_df = spark.createDataFrame(
        with_doc_ids(points.tolist()), "id long, payload long"
    )
    items_df = items_df.selectExpr("*", "string(payload) AS digest", "1 AS bytes")
    nodes_df = linking.group_exact_duplicates(items_df)
    members_df = items_df.join(
        nodes_df.filter("id = representative"), "id", "semi"
    ).selectExpr(
        "id", "explode(array(payload DIV 50, (payload + 40) DIV 50)) AS bucket"
    )
    with ScratchSpace(spark) as scratch:
        groups_df = linking.link_buckets(
            nodes_df,
            members_df,
            items_df,
            is_within_distance,
            core_mask,
            scratch.save,
            16,
        )
        actual = {
            row_id: (row.n_links, row.group_id)
            for row_id, row in collect_by_id(groups_df).items()
        }
    assert actual == link_summary(range(400), abs(points[:, None] - points) <= 40)


def test_dense_clusters_are_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args, **kwargs):
        raise AssertionError("pairs of the crowd were compared")

    monkeypatch.setattr(chosen_path, "_similar", fail_if_called)
    monkeypatch.setattr(spherical_filters, "_close", fail_if_called)
    texts = [
        apply_random_edits(generate_prose(1, 150), n % 900, 1) for n in range(1000)
    ]
    groups_df = chosen_path.jaccard_groups(documents(spark, with_doc_ids(texts)))
    assert collect_rows(groups_df, "n_links", "class_id") == {(999, 0): 1000}
    vectors = 1 + 0.05 * np.random.default_rng(0).standard_normal((1000, 64))
    groups_df = spherical_filters.cosine_groups(
        make_vectors_df(spark, with_doc_ids(vectors.tolist()))
    )
    assert collect_rows(groups_df, "n_links", "component_id") == {(999, 0): 1000}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_all_core_pairs_meet_similarity_threshold(threshold):
    anchors = np.arange(9)
    noise = np.random.default_rng(0).standard_normal((300, 3))
    texts = pa.array(
        [apply_random_edits(generate_prose(1, 500), n, n // 9) for n in range(300)]
    )
    core = np.flatnonzero(chosen_path._core_mask(texts, anchors, threshold, 5))
    adjacency = chosen_path._similar(texts, core, core, threshold, 5)
    assert 9 < len(core) < 300 and (adjacency | np.eye(len(core), dtype=bool)).all()
    vectors = pa.array(
        [*(1 + np.arange(300)[:, None] / 150 * noise).tolist(), [1, 1, 1, 0]]
    )
    core = np.flatnonzero(spherical_filters._central(vectors, anchors, threshold))
    assert (
        9 < len(core) < 300
        and spherical_filters._close(vectors, core, core, threshold).all()
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_prose(1, 20_000)
    rows = with_doc_ids(
        [
            prefix + generate_prose(2, 9000),
            prefix + generate_prose(3, 9000),
            prefix + generate_prose(2, 8000),
        ]
    )
    groups_df = chosen_path.jaccard_groups(documents(spark, rows))
    assert summary(groups_df, "class_id") == {0: (1, 0), 1: (0, 1), 2: (1, 0)}


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_class(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, [*rows, (10, "one text"), (10, "another text")])
    deduplicated_df = chosen_path.remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_rows(
        deduplicated_df
    ) <= collect_rows(docs_df)
    assert collect_rows(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (5, None, 8, 9, 10)
    }


def test_deduplication_does_not_shuffle_or_rehash_retained_rows(spark):
    deduplicated_df = chosen_path.remove_near_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "concat('text ', id % 4) AS text")
    )
    assert collect_rows(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(4)
    }
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "sha2" not in plan


def test_run_count_increases_with_recall_and_path_length():
    runs_for = chosen_path.runs_for
    assert (
        runs_for(0.999, 1, 9)
        == 1
        < runs_for(0.9, 0.8, 3)
        < runs_for(0.999, 0.8, 3)
        < runs_for(0.999, 0.8, 12)
    )


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", "'extra' AS id", "'extra' AS digest", "'extra' AS payload"
    )


def test_decode_returns_exactly_the_filters_within_spherical_cap():
    rng = np.random.default_rng(0)
    codewords = spherical_filters._l2_normalize(
        rng.standard_normal((3, 9, 4))
    ) / np.sqrt(3)
    code = spherical_filters.ProductCode(
        np.linalg.qr(rng.standard_normal((12, 12)))[0], codewords
    )
    filters = np.array(
        [np.concatenate(combination) for combination in product(*codewords)]
    )
    vectors = spherical_filters._l2_normalize(rng.standard_normal((50, 12)))
    expected = np.nonzero(vectors @ code.rotation @ filters.T >= 0.6)
    assert len(expected[0]) > 50 and np.array_equal(code.decode(vectors, 0.6), expected)


def test_cosine_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((200, 64))
    random_walk = centroids[1] + np.cumsum(0.2 * rng.standard_normal((15, 64)), axis=0)
    cluster = centroids[0] + 0.22 * rng.standard_normal((120, 64))
    duplicates = [centroids[0]] * 50
    vectors = np.vstack(
        [
            cluster,
            centroids,
            random_walk,
            duplicates,
            1e-3 * centroids[2:9],
            -centroids[:5],
        ]
    )
    unit_vectors = spherical_filters._l2_normalize(vectors)
    expected = link_summary(range(len(vectors)), unit_vectors @ unit_vectors.T >= 0.95)
    vectors_df = make_vectors_df(spark, with_doc_ids(vectors.tolist()))
    groups_df = spherical_filters.cosine_groups(vectors_df, chunk_rows=32)
    assert summary(groups_df, "component_id") == expected


def test_high_recall_at_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.standard_normal((1500, 64, 2)))[0]
    angles = np.arccos(np.where(np.arange(1500) < 1000, 0.950001, 0.949999))[:, None]
    rotated_vectors = np.cos(angles) * planes[..., 0] + np.sin(angles) * planes[..., 1]
    vectors_df = make_vectors_df(
        spark, with_doc_ids(np.vstack([planes[..., 0], rotated_vectors]).tolist())
    )
    rows_by_id = collect_by_id(spherical_filters.cosine_groups(vectors_df))
    assert sum(rows_by_id[n].n_links for n in range(1000)) >= 995
    assert not any(rows_by_id[n].n_links for n in range(1000, 1500))


def test_cosine_groups_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = with_doc_ids(
        [
            *invalid_vectors,
            *invalid_vectors,
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0, 1.0, 0.0],
            [2.0],
        ]
    )
    groups_df = spherical_filters.cosine_groups(
        make_vectors_df(spark, [*rows, rows[12], (None, [1.0, 1.0])])
    )
    singletons = {n: (0, n) for n in range(16)}
    assert summary(groups_df, "component_id") == singletons | {12: (1, 12), 13: (1, 12)}


def test_empty_tables_have_no_groups(spark):
    assert chosen_path.jaccard_groups(documents(spark, [])).collect() == []
    assert spherical_filters.cosine_groups(make_vectors_df(spark, [])).collect() == []
