import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import configured, collect_rows
from tillworks.llm import runtime, winnowing

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(30))


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )


def reference_contamination_search(text: str | None, items) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, runtime.MAX_BROADCAST_BYTES])
def test_contamination_hits_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_random_text(num_words: int) -> str:
        return " ".join(rng.choices(["ab", "Ab,", "é", "É"], [9, 9, 9, 1], k=num_words))

    items = with_doc_ids(
        [
            BENCHMARK_ITEM,
            None,
            "?!",
            "Lonely",
            *map(generate_random_text, [*range(6, 15), 30, 50]),
        ],
        first=1,
    )
    items += [
        (1, BENCHMARK_ITEM),
        (1, "the same id again"),
        (None, "nameless item"),
        (100, BENCHMARK_ITEM[12:]),
    ]
    item_words = BENCHMARK_ITEM.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(n) for n in range(0, 120, 3)),
        *(
            " ".join(item_words[:n]) + " pad" * pad_count
            for n, pad_count in ((12, 0), (13, 247), (13, 248))
        ),
        "A LONELY, nameless-item; the same id again",
        f"{generate_prose(1, 30_000)} {'_'.join(item_words[8:]).upper()}",
    ]
    rows = with_null_and_duplicate_ids(with_doc_ids(texts))
    docs_df = documents(spark, rows)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results_by_id = collect_by_id(
            winnowing.find_contamination(docs_df, make_benchmark_df(spark, items))
        )
    for doc_id, text in rows:
        row = results_by_id[doc_id]
        hit_positions = [
            i for start, length in row.spans for i in range(start, start + length)
        ]
        actual = (row.n_words, row.n_hit, hit_positions, row.item_ids, row.contaminated)
        assert actual == reference_contamination_search(text, items)


def test_only_contaminated_rows_are_removed(spark):
    clean_rows = [
        (1, "clean"),
        (1, "clean"),
        (2, "clean too"),
        (None, "clean"),
        (3, None),
    ]
    docs_df = documents(
        spark, [*clean_rows, (2, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    decontaminated_df = winnowing.remove_contaminated(
        docs_df, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert collect_rows(decontaminated_df) == collect_rows(documents(spark, clean_rows))


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_benchmark_result = winnowing.find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_rows(empty_benchmark_result, "n_words", "n_hit", "contaminated") == {
        (30, 0, False): 1
    }
    empty_corpus_result = winnowing.find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert empty_corpus_result.isEmpty()


def test_handles_long_text_with_many_hit_spans(spark):
    docs_df = documents(spark, [(1, "pad lonely " * 100_000)])
    row = winnowing.find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "Lonely")])
    ).first()
    assert (row.n_words, row.n_hit, len(row.spans)) == (200_000, 100_000, 100_000)
