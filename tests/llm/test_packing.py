from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import collect_rows
from tillworks.llm import packing


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_assigns_each_chunk_to_best_fit_window(case):
    capacity, lengths = case
    fill_levels: list[int] = []
    for length, window, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity)
    ):
        candidates = [fill for fill in fill_levels if fill + length <= capacity]
        fill_levels += [0] * (not candidates)
        assert offset == fill_levels[window] == max(candidates, default=0)
        fill_levels[window] += length


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_best_fit([9], 8)


def test_packs_each_token_once_with_low_padding(spark, vocabulary, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(generate_prose(n, n % 90) for n in range(600)),
    ]
    rows = with_null_and_duplicate_ids(with_doc_ids(texts))
    packed_df = packing.pack_documents(
        documents(spark, rows), vocabulary, 256, pool_bytes=200_000
    )

    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 256]))
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 256)
    )
    actual, sequences = Counter(), defaultdict(list)
    for chunk in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(ids),
        )
        sequences[chunk.sequence_id] += ids
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
    assert actual == expected
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert sum(map(len, sequences.values())) > 0.99 * 256 * len(sequences)

    assembled = packing.assemble_sequences(packed_df, pad_id=7, capacity=256).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary):
    rows = with_doc_ids(["the same length"] * 50)
    single_partition_df, multi_partition_df = (
        packing.pack_documents(documents(spark, rows, n), vocabulary, 16)
        for n in (1, 7)
    )
    assert collect_rows(single_partition_df) == collect_rows(multi_partition_df)


def test_empty_input_produces_no_chunks(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary, plain_ids):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    (chunk,) = packing.tokenize_and_split(docs, vocabulary).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == plain_ids("a\ufffdb")
