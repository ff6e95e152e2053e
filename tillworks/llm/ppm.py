"""Score documents using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model codes an escape and backs off to the next shorter context, excluding bytes the
longer context already ruled out. The final fallback is uniform over all remaining bytes.

Contexts form a trie keyed on the preceding bytes, most recent first. The top ``TOP_ORDER`` levels
hold at most 256 ** 3 counts regardless of corpus size and are broadcast. Each subtree below them
belongs to a single shard, so the model is never pruned or collected on one machine.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    lengths_to_offsets,
    find,
    mix64,
    concat_ranges,
    reduce_rows,
    run_starts,
)
from tillworks.llm.counting import BLOCK_BYTES, KeySpec, count_keys, score_by_counts
from tillworks.llm.words import WHITESPACE_TABLE, SPACE, Words

ORDER = 4
TOP_ORDER = 2
# Never occurs in UTF-8. Marks the end of a text and pads the context of its first symbols.
BOUNDARY_SYMBOL = 0xFF


class EscapeMethod(NamedTuple):
    """Escape estimator parameters: the discount per observed symbol and the escape pseudocount."""

    discount: float
    per_symbol: float
    constant: float


# Escape estimators from Cleary and Witten (A), Moffat (C) and Howard (D).
ESCAPE_METHODS = {
    "A": EscapeMethod(0, 0, 1),
    "C": EscapeMethod(0, 1, 0),
    "D": EscapeMethod(0.5, 0.5, 0),
}


@dataclass(frozen=True)
class PpmModel:
    """Counts (``n``) per n-gram (``key``), where an n-gram is ``order`` context bytes and a symbol."""

    order: int
    counts: DataFrame


@dataclass(frozen=True)
class TrieLevel:
    """All trie nodes at one depth. Each n-gram packs its context bytes and symbol into an integer.

    The last four arrays have one entry per node. ``in_parent`` is the total count of the node's
    symbols in the next shorter context, which is excluded there after an escape from this node.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    in_parent: np.ndarray


def fit_ppm(docs: DataFrame, order: int = ORDER) -> PpmModel:
    """Fit a PPM model by counting the byte n-grams in all texts.

    Each text is normalized to its words, with A-Z lowercased and one space after each word,
    followed by an end symbol. Null texts are treated as empty, and duplicate rows are all counted.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    return PpmModel(order, count_keys(docs, _ngram_key_spec(order)))


def ppm_scores(
    docs: DataFrame, model: PpmModel, escape: str = "D", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_symbols``, log10 probability ``score`` and ``bits_per_symbol`` per row.

    Code lengths are summed over the whole text, so scores are finite and never positive. A null or
    empty text is scored as just the end symbol. Null and duplicate ids are passed through. A model
    fitted on no rows assigns eight bits to every symbol.
    """
    order = model.order
    escape_method = ESCAPE_METHODS[escape]
    top_order = min(order, TOP_ORDER)
    top_counts = (
        model.counts.groupBy(F.col("key").bitwiseAND(_ngram_mask(top_order)))
        .sum("n")
        .toArrow()
    )
    top_levels = docs.sparkSession.sparkContext.broadcast(
        extend_trie([], *(column.to_numpy() for column in top_counts), top_order)
    )

    def score_ngrams(
        model_keys: pa.Array, counts: np.ndarray, query_keys: pa.Array
    ) -> np.ndarray:
        trie = extend_trie(top_levels.value, model_keys.to_numpy(), counts, order)
        unique_keys, inverse = np.unique(query_keys.to_numpy(), return_inverse=True)
        return log_probabilities(trie, unique_keys, escape_method)[inverse]

    def aggregate_scores(
        log_probs: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            "n_symbols": np.diff(offsets),
            "score": reduce_rows(np.add, log_probs, offsets),
        }

    schema = "n_symbols long, score double"
    scores = score_by_counts(
        docs,
        model.counts,
        _ngram_key_spec(order),
        score_ngrams,
        aggregate_scores,
        schema,
        block_bytes,
    )
    return scores.withColumn("bits_per_symbol", F.expr("-score * log2(10) / n_symbols"))


def extend_trie(
    top_levels: list[TrieLevel], grams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Return ``top_levels`` extended to depth ``order`` using the given n-gram counts."""
    levels = list(top_levels)
    for depth in range(len(top_levels), order + 1):
        level_grams, inverse = np.unique(
            grams & _ngram_mask(depth), return_inverse=True
        )
        level_counts = np.bincount(inverse, weights=counts)
        offsets = np.append(run_starts(level_grams >> 8), len(level_grams))
        parent_counts = level_counts
        if depth:
            parent_counts = levels[-1].counts[
                find(levels[-1].grams, level_grams & _ngram_mask(depth - 1))
            ]
        totals, parent_totals = (
            reduce_rows(np.add, values, offsets)
            for values in (level_counts, parent_counts)
        )
        levels.append(
            TrieLevel(
                level_grams,
                level_counts,
                level_grams[offsets[:-1]] >> 8,
                totals,
                np.diff(offsets),
                parent_totals,
            )
        )
    return levels


def log_probabilities(
    trie: list[TrieLevel], grams: np.ndarray, escape: EscapeMethod
) -> np.ndarray:
    """Return the log10 probability of each n-gram's symbol given its context."""
    probs = np.ones(len(grams))
    pending = np.ones(len(grams), bool)
    excluded_count = np.zeros(len(grams))
    excluded_symbols = np.zeros(len(grams))
    for depth, level in reversed(list(enumerate(trie))):
        level_grams = grams & _ngram_mask(depth)
        nodes = find(level.contexts, level_grams >> 8)
        active_idx = np.flatnonzero(pending & (nodes >= 0))
        nodes = nodes[active_idx]
        edges = find(level.grams, level_grams[active_idx])

        num_symbols = level.symbols[nodes] - excluded_symbols[active_idx]
        symbol_mass = (
            level.totals[nodes]
            - excluded_count[active_idx]
            - escape.discount * num_symbols
        )
        # Escape with probability 1 when all of a context's symbols are excluded.
        escape_mass = np.where(
            num_symbols > 0, escape.constant + escape.per_symbol * num_symbols, 1
        )
        mass = np.where(edges >= 0, level.counts[edges] - escape.discount, escape_mass)
        probs[active_idx] *= mass / (symbol_mass + escape_mass)

        pending[active_idx] = edges < 0
        excluded_count[active_idx], excluded_symbols[active_idx] = (
            level.in_parent[nodes],
            level.symbols[nodes],
        )
    probs[pending] /= 256 - excluded_symbols[pending]
    return np.log10(probs)


def _ngram_mask(order: int) -> int:
    """Return a bitmask selecting an n-gram's symbol and its last ``order`` context bytes."""
    return (1 << 8 * (order + 1)) - 1


def _ngram_key_spec(order: int) -> KeySpec:
    return KeySpec("long", partial(_extract_ngrams, order=order), _subtree_hash)


def _subtree_hash(grams: pa.Array) -> np.ndarray:
    return mix64((grams.to_numpy().view(np.uint64) & _ngram_mask(TOP_ORDER + 1)) >> 8)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per symbol in ``texts``, and the offsets delimiting each text."""
    words = Words.of(texts, WHITESPACE_TABLE)
    data = np.frombuffer(words.folded, np.uint8)
    keep_mask = data != SPACE
    keep_mask[words.ends] = True
    offsets = lengths_to_offsets(words.lengths + 1)[words.bounds]
    # The first boundary byte after a text is its end symbol; the rest are only context padding.
    stream = np.insert(
        data[keep_mask].clip(max=BOUNDARY_SYMBOL - 1),
        np.repeat(offsets, order),
        BOUNDARY_SYMBOL,
    )
    byte_windows = np.ndarray(
        len(stream) - order, ">u8", np.pad(stream, (0, 8)), strides=1
    )
    ends = offsets[1:] + np.arange(len(texts)) * order
    grams = np.delete(
        byte_windows >> 8 * (7 - order),
        concat_ranges(ends + 1, np.full(len(ends), order - 1)),
    )
    return pa.array(grams.view(np.int64)), offsets + np.arange(len(offsets))
