from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import configured
from tillworks.llm import pfor
from tillworks.llm.token_files import (
    TokenFileReader,
    serialize_token_file,
    read_token_files,
    write_token_files,
)


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 97.5, 100]),
    st.booleans(),
)
def test_pfor_blocks_round_trip(count, bit_width, percentile, has_outliers):
    values = np.random.default_rng(count).integers(
        0, 1 << bit_width, count, dtype=np.uint32
    )
    if has_outliers:
        values[::61] = 2**32 - 1
    encoded, block_offsets = pfor.encode(values, percentile)
    assert pfor.decode(encoded, block_offsets[:-1])[:count].tolist() == values.tolist()


def test_pfor_block_stores_minimum_bit_packed_deltas_and_exceptions():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (9 << 2 | 1)
    encoded, _ = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1])
    exception = bytes([5, 9, 0, 0, 0])
    assert encoded.tobytes() == header + bytes([0b11100100] * 32) + exception


def test_reader_supports_arbitrary_token_ranges():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 1000)
    reader = TokenFileReader(
        pa.BufferReader(
            serialize_token_file(pa.array([4, 5]), token_ids, [0, 300, 1000], 90)
        )
    )
    for start, stop in ((0, 1000), (127, 129), (256, 384), (999, 1000), (300, 300)):
        assert reader.ids(start, stop).tolist() == token_ids[start:stop].tolist()


def test_reader_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFileReader(pa.BufferReader(b"PAR1" * 10))


def test_corpus_round_trips_in_doc_id_order(spark, vocabulary, plain_ids, tmp_path):
    rows = with_null_and_duplicate_ids(
        with_doc_ids(
            [*(generate_prose(n, n) for n in range(150)), *EDGE_CASE_TEXTS], first=-20
        )
    )
    rows.append((3, "another text under a used id"))
    output_dir = str(tmp_path / "with space")
    docs_df = documents(spark, rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            docs_df, vocabulary, output_dir, file_text_bytes=9000
        )
    assert manifest_df.count() == len(list(tmp_path.rglob("*.pfor"))) > 8
    # Simulate a partially written file left by a lost executor.
    (
        tmp_path / "with space" / "tokens" / "00000000-000000000000-lost.pfor"
    ).write_bytes(b"TWPF")

    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    expected_ids = [plain_ids(text) for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, offsets, expected_ids)
    ]


def test_empty_corpus_round_trips(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
