import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import get_data_dir
from tillworks.llm import counting, ppm, queries, unigram


def context_symbol_pairs(text: str | None, order: int):
    normalised = b"".join(word + b" " for word in (text or "").encode().lower().split())
    padded = b"\xff" * order + normalised + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm_score(trie, text: str | None, order: int, method: str) -> float:
    """Compute the text's log10 probability one symbol at a time, using textbook PPM."""
    log_prob = 0.0
    for (context, symbol), count in Counter(context_symbol_pairs(text, order)).items():
        probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            symbol_counts = {
                s: n for s, n in trie[context[backoff:]].items() if s not in excluded
            }
            if not symbol_counts:
                continue
            escape_mass = {
                "A": 1,
                "C": len(symbol_counts),
                "D": len(symbol_counts) / 2,
            }[method]
            masses = {s: n - 0.5 * (method == "D") for s, n in symbol_counts.items()}
            probability *= masses.get(symbol, escape_mass) / (
                sum(masses.values()) + escape_mass
            )
            if symbol in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            probability /= 256 - len(excluded)
        log_prob += count * math.log10(probability)
    return log_prob


@pytest.mark.parametrize(("order", "method"), [(1, "A"), (4, "D"), (6, "C")])
def test_scores_match_reference_trie(spark, monkeypatch, order, method):
    monkeypatch.setattr(counting, "BLOCKS_PER_COPY", 3)
    training_texts = [None, "abracadabra", *(generate_prose(n, 60) for n in range(30))]
    trie = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in context_symbol_pairs(text, order):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1

    rows = with_null_and_duplicate_ids(
        with_doc_ids([*EDGE_CASE_TEXTS, *training_texts[:9], generate_prose(77, 80)])
    )
    model = ppm.fit_ppm(documents(spark, with_doc_ids(training_texts)), order)
    scores = ppm.ppm_scores(
        documents(spark, rows), model, method, block_bytes=50_000
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id: row.score for row in scores} == pytest.approx(
        {
            doc_id: reference_ppm_score(trie, text, order, method)
            for doc_id, text in rows
        }
    )


@pytest.mark.parametrize("method", ppm.ESCAPE_METHODS)
@pytest.mark.parametrize("context", [b"an d", b"xxan", b"????", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one_with_exclusion(method, context):
    ngrams = ppm._extract_ngrams(pa.array([generate_prose(1, 500), ""]), 4)[
        0
    ].to_numpy()
    trie = ppm.extend_trie([], ngrams, np.ones(len(ngrams)), 4)
    candidates = (int.from_bytes(context) << 8) + np.arange(256)
    probabilities = 10 ** ppm.log_probabilities(
        trie, candidates, ppm.ESCAPE_METHODS[method]
    )
    assert probabilities.sum() == pytest.approx(1)


def test_models_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, with_doc_ids(["some words", None]))
    model = ppm.fit_ppm(empty_df)
    counts = unigram.count_tokens(empty_df)
    bits_per_symbol = [
        row.bits_per_symbol for row in ppm.ppm_scores(docs, model).collect()
    ]
    assert bits_per_symbol == pytest.approx([8, 8])
    assert ppm.ppm_scores(empty_df, model).collect() == []
    unigram_df = unigram.unigram_scores(docs, counts)
    assert sorted(unigram_df.collect()) == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)]


def test_sample_corpus_scores_match_reference_unigram_model(spark, tmp_path):
    texts = pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    # Simulate corruption by shuffling characters from a sample document.
    texts += [
        *EDGE_CASE_TEXTS,
        *("".join(random.Random(n).sample(texts[0], 300)) for n in range(15)),
    ]
    documents(spark, with_doc_ids(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n in range(len(texts))]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    scores = collect_by_id(queries.language_model_scores(spark, str(tmp_path)))
    for n, doc_tokens in enumerate(tokens):
        in_vocab_count = sum(token in counts for token in doc_tokens)
        assert scores[n][1:5] == (
            held_out[n],
            len(doc_tokens),
            in_vocab_count,
            counts.total(),
        )
        expected_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert scores[n].base_score == pytest.approx(expected_score)
    bits_per_symbol = {
        n: row.bits_per_symbol for n, row in scores.items() if row.held_out
    }
    shuffled_bits_per_symbol = [
        value for n, value in bits_per_symbol.items() if n >= len(texts) - 15
    ]
    assert min(shuffled_bits_per_symbol) > 1.5 * np.median(
        list(bits_per_symbol.values())
    )
