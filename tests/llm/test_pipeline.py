from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    with_null_and_duplicate_ids,
)
from tests.support import get_data_dir, collect_rows
from tillworks.sources.storage import materialize


def write_source_with_docs(docs, source_dir) -> str:
    """Write ``docs`` to a source directory and symlink the sample labels and benchmark tables."""
    docs.write.parquet(str(source_dir / "documents.parquet"))
    for name in ("labels", "benchmark"):
        (source_dir / f"{name}.parquet").symlink_to(
            f"{get_data_dir('sf0.01')}/{name}.parquet"
        )
    return str(source_dir)


def sample(table_name: str) -> list[dict]:
    return pq.read_table(f"{get_data_dir('sf0.01')}/{table_name}.parquet").to_pylist()


def test_each_stage_drops_expected_rows_and_leaves_remaining_rows_unchanged(
    spark, plain_ids, tmp_path
):
    texts = {row["doc_id"]: row["text"] for row in sample("documents")}
    clean_texts = [
        texts[row["doc_id"]]
        for row in sample("labels")
        if row["quality"] > row["toxic"]
    ]
    # Build synthetic documents by reversing the words of clean texts, then adding one defect each.
    reversed_texts = [
        " ".join(text.split()[::-1]) for text in clean_texts if 1500 < len(text) < 2000
    ]
    bad_docs_by_stage = {
        "toxicity": {
            5001: f"{reversed_texts[0]} you stupid worthless idiot, you pathetic loser"
        },
        "quality": {5002: reversed_texts[1].upper().replace(" ", "!! ")},
        "near_duplicates": {
            5003: reversed_texts[2],
            5004: f"{reversed_texts[2]} and more",
        },
        "decontamination": {
            5005: f"{reversed_texts[3]} {sample('benchmark')[0]['text']}"
        },
    }
    rows = [
        *texts.items(),
        *(row for bad_docs in bad_docs_by_stage.values() for row in bad_docs.items()),
    ]
    rows += with_null_and_duplicate_ids(
        [*with_doc_ids(EDGE_CASE_TEXTS, first=6000), (5000, reversed_texts[2])]
    )
    docs = documents(spark, rows)
    source_dir = write_source_with_docs(docs, tmp_path)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, source_dir), name)
        assert filtered_df.dtypes == docs.dtypes and collect_rows(
            filtered_df
        ) <= collect_rows(docs)
        dropped_ids = {
            row[0]
            for row in collect_rows(docs, "doc_id").keys()
            - collect_rows(filtered_df, "doc_id").keys()
        }
        assert dropped_ids & set(range(5000, 5006)) == set(bad_docs_by_stage[name])
        docs = filtered_df

    token_counts = Counter()
    for doc_id, length in (
        pack(spark, docs, source_dir).select("doc_id", "length").collect()
    ):
        token_counts[doc_id] += length
    assert token_counts == {
        row.doc_id: len(plain_ids(row.text)) for row in docs.collect()
    }
    assert len(token_counts) > 0.6 * len(rows)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_source_with_docs(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
