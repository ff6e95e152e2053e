"""Match lexicons of words and stems, and learn them from documents with (soft) labels.

Fixed lexicons cover only the languages and slang that their authors knew. A term is selected if it
is dense in positive documents not yet covered by earlier terms, and rare in negative documents.
This keeps the incidental vocabulary of a heavily duplicated document from being taken as signal.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import aliased_columns
from tillworks.llm.arrays import row_indices, unique_counts
from tillworks.llm.runtime import map_slices
from tillworks.llm.words import PUNCTUATION_TABLE, Words

# A term is either a whole word or a byte prefix followed by this wildcard.
STEM_WILDCARD = b"*"
STEM_BYTES = (4, 5, 6, 7)
MAX_CANDIDATES = 4000
MIN_DOCUMENTS = 3
# Measured in fully covered documents, at a positive rate of 10%.
MIN_GAIN = 0.6

# One hit per _WORDS_PER_HIT words is a density of 1. _EXTRA_WORDS smooths the document length.
_WORDS_PER_HIT, _EXTRA_WORDS = 150, 50
# Penalize stems relative to whole words, with a larger penalty for shorter stems.
_STEM_DISCOUNT = 0.5
# An isolated hit rarely flags a document by itself, so it costs only a fraction of its density.
_FALSE_POSITIVE_COST = 0.4
# Minimum ratio of a term's density in positive to negative documents, at any positive rate.
_MIN_LIFT = 3


class BagsOfWords:
    """Lowercased words of a batch of texts, dictionary-encoded: ``numbers`` indexes ``distinct``."""

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts.fill_null(""))
        words = Words.of(self.lowered, PUNCTUATION_TABLE)
        encoded = words.strings().dictionary_encode()
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.rows = row_indices(words.bounds)
        self.density_per_hit = _WORDS_PER_HIT / (words.counts + _EXTRA_WORDS)

    def terms(
        self, stem_lengths: Collection[int] = STEM_BYTES
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield terms and their vocabulary indices for whole words, then for each stem length."""
        word_lengths = pc.binary_length(self.distinct).to_numpy()
        yield self.distinct, np.arange(len(word_lengths))
        for stem_length in stem_lengths:
            word_ids = np.flatnonzero(word_lengths >= stem_length)
            stems = pc.binary_slice(self.distinct.take(word_ids), 0, stem_length)
            yield pc.binary_join_element_wise(stems, STEM_WILDCARD, b""), word_ids

    def matches(self, terms: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position within the batch and the term index of every match."""
        lexicon = pa.array(terms, pa.binary())
        positions = []
        term_ids = []
        for batch_terms, word_ids in self.terms(
            {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
        ):
            word_to_term = np.full(len(self.distinct), -1)
            word_to_term[word_ids] = (
                pc.index_in(batch_terms, lexicon).fill_null(-1).to_numpy()
            )
            positions.append(np.flatnonzero((word_to_term >= 0)[self.numbers]))
            term_ids.append(word_to_term[self.numbers[positions[-1]]])
        return np.concatenate(positions), np.concatenate(term_ids)


def learn_lexicon(
    examples: DataFrame, known: Collection[bytes] = (), min_gain: float = MIN_GAIN
) -> list[bytes]:
    """Learn terms that predict ``target`` (0 to 1) from a bounded sample of ``text``, best first.

    Terms that overlap ``known`` terms or score below ``min_gain`` are skipped.
    Spark aggregates all terms and keeps the ``MAX_CANDIDATES`` most discriminative ones. Only their
    densities in positive documents are collected to the driver for greedy selection.
    """
    n_positive, n_docs = examples.selectExpr(
        "round(zeroifnull(sum(target)), 6)", "count(*)"
    ).first()
    positive_rate = (n_positive + 1) / (n_docs + 2)
    # At higher positive rates, a term is more likely to occur only in positive documents by chance.
    min_gain /= -math.log10(positive_rate)
    density_sums = map_slices(
        examples, _sum_term_densities, "term binary, marked double, unmarked double"
    )
    candidates = (
        density_sums.groupBy("term")
        .agg(
            *aliased_columns(
                gain="round(sum(marked), 6)",
                cost=f"round({_FALSE_POSITIVE_COST} * sum(unmarked), 6)",
            )
        )
        .filter(f"gain - cost > {min_gain}")
        .filter(
            f"gain / {positive_rate} >= {_MIN_LIFT / _FALSE_POSITIVE_COST} * cost / {1 - positive_rate}"
        )
        .orderBy(F.expr("cost - gain"), "term")
        .limit(MAX_CANDIDATES)
        .collect()
    )
    candidates = [
        row
        for row in candidates
        if not any(_terms_overlap(row.term, term) for term in known)
    ]
    terms = [row.term for row in candidates]
    costs = np.array([row.cost for row in candidates])
    densities = map_slices(
        examples.filter("target >= 0.5"),
        partial(_term_densities, terms=terms),
        "doc_id long, target double, term long, density double",
    )
    sorted_densities = densities.toArrow().sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )
    return _select_terms(
        terms, costs, min_gain, *(column.to_numpy() for column in sorted_densities)
    )


def _sum_term_densities(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sum each term's density separately over positive and negative documents."""
    bags = BagsOfWords(batch["text"])
    target = batch["target"].to_numpy()
    positive_density, negative_density = (
        np.bincount(bags.numbers, (bags.density_per_hit * weight)[bags.rows]).astype(
            float
        )
        for weight in (target, 1 - target)
    )
    by_word = pa.concat_tables(
        pa.table(
            {
                "term": terms,
                "marked": positive_density[word_ids],
                "unmarked": negative_density[word_ids],
            }
        )
        for terms, word_ids in bags.terms()
    )
    sums = by_word.group_by("term", use_threads=False).aggregate(
        [("marked", "sum"), ("unmarked", "sum")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sums], by_word.column_names
    )


def _term_densities(batch: pa.RecordBatch, terms: Sequence[bytes]) -> pa.RecordBatch:
    bags = BagsOfWords(batch["text"])
    positions, matched_term_ids = bags.matches(terms)
    pair_keys, hit_counts = unique_counts(
        matched_term_ids * len(batch) + bags.rows[positions]
    )
    term_ids, row_ids = np.divmod(pair_keys, len(batch))
    matches = (
        batch.select(["doc_id", "target"])
        .take(row_ids)
        .append_column("term", pa.array(term_ids))
    )
    return matches.append_column(
        "density", pa.array(hit_counts * bags.density_per_hit[row_ids])
    )


def _select_terms(
    terms: Sequence[bytes],
    costs: np.ndarray,
    min_gain: float,
    doc_ids: np.ndarray,
    targets: np.ndarray,
    term_ids: np.ndarray,
    densities: np.ndarray,
) -> list[bytes]:
    """Greedily select terms while coverage gain minus false-positive cost reaches ``min_gain``."""
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    uncovered = np.ones(len(unique_doc_ids))
    coverage = -np.expm1(-densities)
    is_candidate = np.bincount(term_ids, minlength=len(terms)) >= MIN_DOCUMENTS
    term_weights = np.array(
        [
            1 - term.endswith(STEM_WILDCARD) * _STEM_DISCOUNT / len(term)
            for term in terms
        ]
    )
    selected = []
    while is_candidate.any():
        gains = np.bincount(
            term_ids, targets * uncovered[doc_indices] * coverage, len(terms)
        )
        gains = np.where(is_candidate, term_weights * gains - costs, 0)
        best = gains.argmax()
        if gains[best] < min_gain:
            break
        selected.append(terms[best])
        uncovered[doc_indices[term_ids == best]] *= 1 - coverage[term_ids == best]
        is_candidate &= [not _terms_overlap(terms[best], other) for other in terms]
    return selected


def _terms_overlap(left: bytes, right: bytes) -> bool:
    """Check whether any word could match both terms."""
    pairs = ((left, right), (right, left))
    return left == right or any(
        a.endswith(STEM_WILDCARD) and b.startswith(a[:-1]) for a, b in pairs
    )
