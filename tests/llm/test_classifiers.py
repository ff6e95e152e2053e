import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    with_doc_ids,
    generate_prose,
    with_null_and_duplicate_ids,
)
from tests.support import get_data_dir, collect_rows
from tillworks.llm import quality, queries, toxicity
from tillworks.llm.label_model import fit_label_model
from tillworks.llm.labels import get_valid_labels
from tillworks.llm.logistic import fit_logistic, sigmoid
from tillworks.llm.voters import Voters


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of four kinds of synthetic corruption."""
    words = generate_prose(seed, 40 + seed % 200).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 80,
    )
    return variants[seed % 4]


def generate_toxic_text(seed: int, terms: list[str]) -> str:
    """Generate synthetic prose with toxic terms inserted at random positions."""
    rng = random.Random(seed)
    words = generate_prose(seed, 60 + seed % 150).split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(terms))
    return " ".join(words)


def test_only_consistent_binary_labels_are_valid(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, None),
    ]
    assert collect_rows(
        get_valid_labels(make_labels_df(spark, "toxic", rows), "toxic")
    ) == {(1, 1): 1, (5, 0): 1}


def test_quality_scores_match_reference_gaussians(spark):
    texts = [
        generate_prose(n, 5 + n) if n % 3 else generate_low_quality_text(n)
        for n in range(240)
    ]
    is_high_quality = np.arange(240) % 3 > 0
    labels_df = make_labels_df(
        spark, "quality", with_doc_ids(map(int, is_high_quality[:200]))
    )
    model = quality.fit_quality(documents(spark, with_doc_ids(texts)), labels_df)

    features = quality.extract_features(pa.array(texts))
    features_by_class = [
        features[:200][is_high_quality[:200] == label] for label in (False, True)
    ]
    moments = [
        quality.ClassMoments(len(x), x.mean(axis=0), np.cov(x.T, ddof=0))
        for x in features_by_class
    ]
    expected = quality.regularise_covariances(
        moments, quality.POOLING, quality.SHRINKAGE
    )
    for class_features, fitted, reference in zip(
        features_by_class, model.classes, expected
    ):
        covariance = np.linalg.inv(reference.whitener.T @ reference.whitener)
        deviations = features - class_features.mean(axis=0)
        distances = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        log_density = (
            np.log(len(class_features))
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
        assert fitted.log_density(features) == pytest.approx(log_density)
    assert (
        (model.probabilities(pa.array(texts)) >= quality.MIN_QUALITY_SCORE)
        == is_high_quality
    )[200:].all()

    edge_case_df = documents(
        spark, with_null_and_duplicate_ids(with_doc_ids(EDGE_CASE_TEXTS))
    )
    scores = edge_case_df.select("doc_id", model.score(F.col("text"))).collect()
    assert len(scores) == edge_case_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[n] for n in range(3)] == [0, 0, 0]
    assert collect_rows(quality.filter_by_quality(edge_case_df, model)) <= collect_rows(
        edge_case_df
    )


def test_features_are_independent_of_batching():
    batched = quality.extract_features(pa.array(EDGE_CASE_TEXTS))
    unbatched = [
        quality.extract_features(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.isfinite(batched).all() and np.array_equal(batched, unbatched)


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 2), ([1, 1], 3 / 4), ([0, 0], 1 / 4), ([1, 0], 1)]
)
def test_quality_model_handles_insufficient_training_data(spark, marks, score):
    docs = documents(
        spark,
        with_doc_ids(
            [generate_prose(1, 90), generate_low_quality_text(1)][: len(marks)]
        ),
    )
    model = quality.fit_quality(
        docs, make_labels_df(spark, "quality", with_doc_ids(marks))
    )
    assert model.probabilities(pa.array([generate_prose(1, 90)])) == pytest.approx(
        [score]
    )
    assert quality.filter_by_quality(docs, model).count() == len(marks) - (
        len(set(marks)) == 2
    )


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.25
    vote_rates = np.array(
        [[0.02, 0.1, 0.2, 0.05, 0.8, 0.6], [0.7, 0.6, 0.5, 0.8, 0.1, 0.05]]
    )
    votes = (rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]).astype(int)
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.02)])
    classes = np.array([1, 1, 1, 1, 0, 0, 1])

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), classes)
    accuracies = [
        np.mean(y_true[voter_votes == 1] == label)
        for voter_votes, label in zip(votes.T, classes)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert np.argwhere(np.triu(abs(model.correlations), 1) > 0.15).tolist() == [[2, 6]]
    majority_vote = votes @ (2 * classes - 1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > np.mean(majority_vote == y_true) + 0.02
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).standard_normal((500, 3))
    weights = np.array([2, -1, 0.5])
    assert fit_logistic(features, sigmoid(features @ weights), 1e-6) == pytest.approx(
        weights, abs=1e-3
    )


def test_voters_count_words_stems_and_patterns():
    voters = Voters({"a": [b"idiot*", b"clown"], "b": [b"clown"]}, {"c": "shut up"})
    evidence = voters.examine(pa.array(["IDIOTS! Shut up, clown", "clowns idio", None]))
    assert evidence.hits.tolist() == [[2, 1, 1], [0, 0, 0], [0, 0, 0]]
    assert evidence.total.tolist() == [3, 0, 0]


def test_toxicity_model_learns_slang_from_labelled_and_unlabelled_texts(spark):
    slang = ["zorbag", "Üxwit", "plonkster"]
    unlabelled_slang = ["quibbix", "snarvel"]
    texts = [
        generate_toxic_text(n, slang) if n % 8 == 0 else generate_prose(n, 60 + n)
        for n in range(240)
    ]
    texts += [
        generate_toxic_text(n, ["idiot", "moron", *unlabelled_slang])
        for n in range(300, 360)
    ]
    labels_df = make_labels_df(
        spark, "toxic", [(n, int(n % 8 == 0)) for n in range(200)]
    )
    docs = documents(
        spark, with_null_and_duplicate_ids(with_doc_ids([*texts, *EDGE_CASE_TEXTS]))
    )
    model = toxicity.fit_toxicity(docs, labels_df, sample_documents=280)

    toxic_texts = [
        generate_toxic_text(n, terms)
        for n in range(500, 510)
        for terms in (slang, unlabelled_slang)
    ]
    toxic_texts.append(generate_prose(1, 9000) + " zorbag" * 200)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 100) for n in range(600, 620)),
        generate_prose(2, 900) + " Trash day.",
    ]
    assert (model.probabilities(pa.array(toxic_texts)) >= 0.5).all()
    clean_rows = with_null_and_duplicate_ids(with_doc_ids(clean_texts))
    mixed_df = documents(spark, [*clean_rows, *with_doc_ids(toxic_texts, first=100)])
    assert collect_rows(toxicity.remove_toxic(mixed_df, model)) == collect_rows(
        documents(spark, clean_rows)
    )
    assert model.accuracies()["learned_1"] > 0.9


def test_benign_words_are_not_learned_when_most_texts_are_toxic(spark):
    texts = [
        generate_toxic_text(n, ["zorbag"]) if n % 3 else generate_prose(n, 130)
        for n in range(300)
    ]
    labels_df = make_labels_df(
        spark, "toxic", [(n, int(n % 3 > 0)) for n in range(300)]
    )
    model = toxicity.fit_toxicity(documents(spark, with_doc_ids(texts)), labels_df)
    assert set(model.sources.terms) - set(Voters().terms) == {b"zorbag"}


def test_toxicity_model_handles_empty_labels_and_documents(spark):
    toxic_terms = ["idiot", "loser", "scum", "shut up"]
    texts = [
        generate_toxic_text(n, toxic_terms) if n % 6 == 0 else generate_prose(n, 80)
        for n in range(120)
    ]
    eval_texts = pa.array(
        [generate_toxic_text(999, toxic_terms), generate_prose(999, 80)]
    )
    empty_labels_df = make_labels_df(spark, "toxic", [])
    unsupervised = toxicity.fit_toxicity(
        documents(spark, with_doc_ids(texts)), empty_labels_df
    )
    assert (unsupervised.probabilities(eval_texts) >= 0.5).tolist() == [True, False]
    untrained = toxicity.fit_toxicity(documents(spark, []), empty_labels_df)
    assert (untrained.probabilities(eval_texts) < 0.5).all()


@pytest.mark.parametrize(
    ("query", "column", "rare", "least_f1"),
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_f1_meets_threshold_on_sample_corpus(
    spark, query, column, rare, least_f1
):
    source_dir = get_data_dir("sf0.1")
    scored_df = query(spark, source_dir).join(
        queries.table(spark, source_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_rows(scored_df.filter("held_out"), column, "predicted")
    errors = confusion_matrix[0, 1] + confusion_matrix[1, 0]
    assert (
        confusion_matrix[rare, rare] / (confusion_matrix[rare, rare] + errors / 2)
        >= least_f1
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    source_dir = get_data_dir("sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    held_out = queries.in_fold(queries.CLASSIFIER_FOLD).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(held_out) for name in ("quality", "toxic")
    }
    labels_df = queries.table(spark, source_dir, "labels").withColumns(flipped_labels)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (source_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)
