import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import get_data_dir
from tillworks.llm import licenses, queries
from tillworks.llm.license_notices import TEMPLATES, LicenseTemplate


def scan(texts, templates=TEMPLATES) -> list[list[dict]]:
    return (
        licenses.TemplateIndex(templates).scan(pa.array(texts, pa.string())).to_pylist()
    )


def test_each_template_matches_at_any_offset_and_outranks_similar_templates():
    cases = [
        (template, generate_prose(num_words, num_words))
        for template in TEMPLATES
        for num_words in range(40)
    ]
    texts = [
        f"{prefix}\n{template.text.upper()}. {generate_prose(1, 50)}"
        for template, prefix in cases
    ]
    for (template, _), text, (match,) in zip(cases, texts, scan(texts)):
        assert (match["license"], match["containment"]) == (template.license, 1)
        assert (
            text.encode()[match["start"] : match["stop"]].decode()
            == template.text.upper()
        )


def test_matches_agree_with_exact_shingle_containment():
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    notices = [
        [f"t{size}w{n}" for n in range(size)] for size in (3, 7, 12, 20, 45, 130)
    ]
    texts, expected = [], []
    for n in range(1500):
        notice = notices[n % len(notices)]
        # Simulate corruption by replacing random words.
        corrupted = [word if rng.random() > 0.06 else "other" for word in notice]
        texts.append(
            f"{generate_prose(n, n % 70)} {' '.join(corrupted)} {generate_prose(n, n % 9)}"
        )
        containment = len(get_shingles(notice) & get_shingles(corrupted)) / len(
            get_shingles(notice)
        )
        expected.append([(str(len(notice)), containment)] if containment >= 0.8 else [])
    actual = scan(
        texts,
        [LicenseTemplate(str(len(notice)), " ".join(notice)) for notice in notices],
    )
    assert [
        [(m["license"], m["containment"]) for m in doc_matches]
        for doc_matches in actual
    ] == expected
    assert 500 < sum(map(len, expected)) < 1400


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.5])
def test_band_count_is_minimal_for_target_probability(similarity):
    bands = licenses.required_band_count(similarity, 2, 0.999)
    assert (1 - similarity**2) ** bands <= 0.001 < (1 - similarity**2) ** (bands - 1)


def test_rejects_template_shorter_than_shingle():
    with pytest.raises(ValueError, match="3 words"):
        licenses.TemplateIndex([LicenseTemplate("MIT", "MIT License")])


def test_scan_handles_edge_cases(spark):
    licensed_text = (
        f"All rights reserved. {EDGE_CASE_TEXTS[-1]} Released under the MIT license"
    )
    rows = with_null_and_duplicate_ids(with_doc_ids([*EDGE_CASE_TEXTS, licensed_text]))
    result = licenses.scan_licenses(documents(spark, rows)).collect()
    expected_licenses = ("LicenseRef-All-Rights-Reserved", "MIT")
    expected = Counter(
        (doc_id, expected_licenses * (text == licensed_text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.licenses)) for row in result) == expected
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    assert scan([licensed_text], templates=[]) == [[]]


def test_detected_licenses_match_notices_in_sample_corpus(spark):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    source_dir = get_data_dir("sf0.01")
    docs = queries.table(spark, source_dir, "documents")
    rows = queries.document_licenses(spark, source_dir).join(docs, "doc_id").collect()
    assert any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == [
            name for name, notice in notices.items() if notice in row.text
        ]
