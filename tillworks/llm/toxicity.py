"""Toxicity scoring with weak supervision.

Labeling functions (fixed lexicons and patterns, plus lexicons learned from any available labels)
vote on every document. A generative label model estimates their accuracies and correlations from
these votes. Its posterior labels then train a linear classifier, which also uses a lexicon learned
from those labels to detect terms that no labeling function covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import from_list_array, matrix_to_list_array
from tillworks.llm.label_model import LabelModel, fit_label_model
from tillworks.llm.labels import get_valid_labels
from tillworks.llm.lexicons import learn_lexicon
from tillworks.llm.logistic import fit_logistic, sigmoid
from tillworks.llm.runtime import broadcast_if_small, select_id_and_text, apply_text_udf
from tillworks.llm.voters import Voters
from tillworks.sources.storage import ScratchSpace

SAMPLE_DOCUMENTS = 20_000
NUM_LEARNED_LABELING_FUNCTIONS = 4
# Known terms already explain the posterior labels, so a new term needs much stronger evidence.
MIN_INFERRED_GAIN = 2.5
L2_PENALTY = 0.1
TOXICITY_THRESHOLD = 0.5

_SAMPLED_ID_BYTES = 48


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their label model, and the classifier's feature sources and weights."""

    voters: Voters
    label_model: LabelModel
    sources: Voters
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.sources.examine(texts).features() @ self.weights)

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null scores as having no matches."""
        valid_text = F.make_valid_utf8(text)
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", valid_text
        )

    def accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        return dict(zip(self.voters.classes, self.label_model.accuracies.tolist()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``; ``labels`` may mark any subset as ``toxic`` 0 or 1.

    The label model uses the votes on every document. Lexicons and the classifier are fitted on at
    most ``sample_documents`` documents each, sampled by id hash; null ids are never sampled, and a
    duplicate id is sampled once. Without labels only the fixed labeling functions provide
    supervision, and a model fitted on no documents classifies nothing as toxic.
    """
    docs = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        valid_labels = scratch.save(
            get_valid_labels(labels, "toxic").join(docs, "doc_id", "semi")
        )
        seed_docs = _sample_documents(docs, valid_labels, sample_documents)
        terms = learn_lexicon(
            scratch.save(seed_docs.withColumn("target", F.expr("double(label)")))
        )
        voters = (voters or Voters()).with_lexicons(
            **{
                f"learned_{n + 1}": terms[n::NUM_LEARNED_LABELING_FUNCTIONS]
                for n in range(NUM_LEARNED_LABELING_FUNCTIONS)
            }
        )
        label_model = _fit_label_model_from_votes(docs, valid_labels, voters)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(voters.examine(texts).fired()))

        ids = docs.select("doc_id").distinct().join(valid_labels, "doc_id", "left")
        target = F.coalesce(
            "label", apply_text_udf(compute_posterior, "double", F.col("text"))
        )
        examples = scratch.save(
            _sample_documents(docs, ids, sample_documents).withColumn("target", target)
        )
        inferred_terms = learn_lexicon(
            examples, known=voters.terms, min_gain=MIN_INFERRED_GAIN
        )
        feature_sources = voters.with_lexicons(inferred=inferred_terms)
        return ToxicityModel(
            voters,
            label_model,
            feature_sources,
            _fit_classifier(examples, feature_sources),
        )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _sample_documents(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` ids with ``label`` and ``text``; only sampled texts are shuffled."""
    sampled_ids = broadcast_if_small(
        ids.orderBy(F.xxhash64("doc_id")).limit(size), size * _SAMPLED_ID_BYTES
    )
    return (
        docs.join(sampled_ids, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _fit_label_model_from_votes(
    docs: DataFrame, valid_labels: DataFrame, voters: Voters
) -> LabelModel:
    classes = np.array(list(voters.classes.values()))
    bits = np.arange(len(classes))

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(voters.examine(texts).fired() @ (1 << bits))

    votes = docs.select(
        "doc_id", apply_text_udf(encode_votes, "long", F.col("text")).alias("pattern")
    )
    pattern_counts = (
        votes.join(valid_labels, "doc_id", "left")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts)
    return fit_label_model(
        patterns[:, None] >> bits & 1, counts, labels.astype(float), classes
    )


def _fit_classifier(examples: DataFrame, feature_sources: Voters) -> np.ndarray:
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(feature_sources.examine(texts).features())

    features = apply_text_udf(extract_features, "array<double>", F.col("text")).alias(
        "features"
    )
    table = examples.select("doc_id", features, "target").toArrow().sort_by("doc_id")
    # Always include the empty text as a non-toxic training example.
    empty_features = feature_sources.examine(pa.array([""])).features()
    feature_matrix = np.vstack(
        [
            empty_features,
            from_list_array(table["features"])[0].reshape(-1, empty_features.size),
        ]
    )
    return fit_logistic(
        feature_matrix, np.append(0, table["target"].to_numpy()), L2_PENALTY
    )
