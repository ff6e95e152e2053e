import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tillworks.llm import tokens
from tillworks.llm.runtime import iter_text_slices
from tillworks.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words

TEXTS = st.lists(
    st.none() | st.text("aAbé́'sΣ.,(<1 \t\n\x00\x1c ", max_size=40), min_size=1
)


def split_by_offsets(values, offsets) -> list[list]:
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_word_tokenization_matches_regex(texts):
    for translation_table, pattern in (
        (WHITESPACE_TABLE, rb"\S+"),
        (PUNCTUATION_TABLE, rb"[a-z0-9\x80-\xff]+"),
    ):
        words = Words.of(pa.array(texts, pa.string()), translation_table)
        strings = words.strings().to_pylist()
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        assert split_by_offsets(strings, words.bounds) == expected
        hashes = words.hashes().tolist()
        assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_shingles_respect_text_boundaries_and_short_texts_yield_one_shingle():
    texts = pa.array(["a b c d", "B c d", None, "c d", "d c b", "c d"])
    full, suffix, empty, short, reversed_suffix, short_duplicate = split_by_offsets(
        *Words.of(texts, WHITESPACE_TABLE).shingles(3)
    )
    assert full[1:] == suffix and empty == [] and short == short_duplicate
    assert len({*full, *short, *reversed_suffix}) == 4


def test_text_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 500, None, "y" * 5000, *["z" * 100] * 40])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 1000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[:-1]) <= 1000 for batch in batches)
    assert not list(iter_text_slices(texts[:0]))


@settings(deadline=None, max_examples=500)
@given(TEXTS | st.lists(st.text(), min_size=1))
def test_cached_token_ids_match_reference_tokenizer(vocabulary, plain_ids, texts):
    assert split_by_offsets(*vocabulary.encode(pa.array(texts, pa.string()))) == list(
        map(plain_ids, texts)
    )


def test_edge_case_token_ids_match_reference_tokenizer(vocabulary, plain_ids):
    assert split_by_offsets(*vocabulary.encode(pa.array(EDGE_CASE_TEXTS))) == list(
        map(plain_ids, EDGE_CASE_TEXTS)
    )


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids):
    encoder = tokens._Encoder(vocabulary.definition, capacity=100)
    for text in (generate_prose(seed, 200) for seed in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)[:-1]
        assert encoder.wordwise and len(encoder.words) <= 300


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    vocabulary = tokens.Vocabulary.from_file("byte_bpe_50k.json", end_id=50256)
    text = "Two  spaces\nand a line"
    expected = tokens.Tokenizer.from_str(vocabulary.definition).encode(text).ids
    assert vocabulary.encode(pa.array([text]))[0].tolist() == [*expected, 50256]
