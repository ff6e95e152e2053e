import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir, collect_rows
from tillworks.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.embedding_duplicates,
        queries.text_duplicates,
    ],
)
def test_query_matches_reference_sql(spark, query):
    source_dir = get_data_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.reference_sql(query.__name__))
        result_df = query(spark, source_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def load_sample_texts() -> dict[int, str]:
    table = pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet").sort_by(
        "doc_id"
    )
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_chunk_checksums_match_token_ids(spark, plain_ids):
    ids_by_doc = {
        doc_id: plain_ids(text) for doc_id, text in load_sample_texts().items()
    }
    chunks = queries.packed_pieces(spark, get_data_dir("sf0.001")).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for doc_id, start, length, crc, doc_tokens, _, offset in chunks:
        assert crc == checksum(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id]) and offset + length <= 2048


def test_token_files_have_expected_document_offsets_and_checksums(spark, plain_ids):
    ids_by_doc = {
        doc_id: plain_ids(text) for doc_id, text in load_sample_texts().items()
    }
    lengths = [len(token_ids) for token_ids in ids_by_doc.values()]
    expected = zip(
        ids_by_doc,
        accumulate(lengths, initial=0),
        lengths,
        map(checksum, ids_by_doc.values()),
    )
    contents_df = queries.token_file_contents(spark, get_data_dir("sf0.001"))
    assert sorted(contents_df.collect()) == list(expected)


def test_every_document_is_assigned_to_one_shard(spark):
    shards_df = queries.document_shards(spark, get_data_dir("sf0.001"))
    expected = {
        (doc_id, len(text.encode()), False): 1
        for doc_id, text in load_sample_texts().items()
    }
    assert collect_rows(shards_df, "doc_id", "n_bytes", "oversized") == expected
