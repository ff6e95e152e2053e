from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import get_physical_plan, collect_rows
from tillworks.llm import sharding


def reference_shard_prefixes(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    """Map each hash to its shard prefix by recursively splitting oversized buckets."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: prefix for bits, _ in rows}
    child_prefixes = [prefix + "0", prefix + "1"]
    low, high = (
        reference_shard_prefixes([r for r in rows if r[0].startswith(p)], max_bytes, p)
        for p in child_prefixes
    )
    return low | high


def build_and_assign_shards(docs, max_bytes):
    return sharding.assign_shards(docs, sharding.build_directory(docs, max_bytes))


def test_only_oversized_buckets_are_split(spark):
    rows = with_null_and_duplicate_ids(
        with_doc_ids(
            [
                *EDGE_CASE_TEXTS[:-1],
                *(generate_prose(n, 10 + n * 2) for n in range(150)),
            ]
        )
    )
    docs = documents(spark, rows)
    directory = sharding.build_directory(docs, 2500)
    assigned_df = sharding.assign_shards(docs, directory)
    assert len(directory) > 1 and "Python" not in get_physical_plan(assigned_df)

    bits_expr = f"lpad(bin({sharding._HASH_EXPR}), 63, '0') AS bits"
    result = assigned_df.selectExpr(
        "*", bits_expr, f"{sharding._TEXT_BYTES_EXPR} AS size"
    ).collect()
    expected_prefixes = reference_shard_prefixes(
        [(row.bits, row.size) for row in result], 2500
    )
    shard_sizes = Counter()
    for row in result:
        shard_sizes[row.shard_id] += row.size
    assert len(result) == len(rows)
    for row in result:
        assert (
            bin(row.shard_id)[3:]
            == expected_prefixes[row.bits]
            == row.bits[: row.shard_depth]
        )
        assert (
            row.shard_bytes == shard_sizes[row.shard_id]
            and row.hash == row.slot == "extra"
        )
        assert row.oversized == (row.shard_bytes > 2500)
    assert {row.doc_id for row in result if row.oversized} == {6, rows[-1][0]}


def test_adding_documents_only_splits_existing_shards(spark):
    rows = with_doc_ids(generate_prose(n, 30) for n in range(300))
    before, after = (
        dict(
            build_and_assign_shards(documents(spark, input_rows), 4000)
            .select("doc_id", "shard_id")
            .collect()
        )
        for input_rows in (rows[:250], rows)
    )
    assert all(
        bin(after[n]).startswith(bin(shard_id)) for n, shard_id in before.items()
    )
    assert 0 < sum(after[n] == shard_id for n, shard_id in before.items()) < 250


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = documents(
        spark,
        with_null_and_duplicate_ids(
            with_doc_ids([*EDGE_CASE_TEXTS, *["the same text " * 99] * 90])
        ),
    )
    shards_df = sharding.write_shards(docs, str(tmp_path / "shards"), 40_000)
    assert collect_rows(shards_df, "doc_id", "text", "own") == collect_rows(
        docs, "doc_id", "text", "own"
    )
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(collect_rows(shards_df, "shard_id"))
        > 4
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
