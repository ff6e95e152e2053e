"""A smoothed unigram model, used as the baseline for language model scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillworks.llm.arrays import lengths_to_offsets, reduce_rows, to_binary_array
from tillworks.llm.counting import BLOCK_BYTES, KeySpec, count_keys, score_by_counts
from tillworks.llm.words import WHITESPACE_TABLE, Words

SMOOTHING = 0.5


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count occurrences of each token: lowercased words plus an empty end-of-text token."""
    return count_keys(docs, _TOKEN_KEYS)


def unigram_scores(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = SMOOTHING,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``train_tokens`` per row.

    The score is the log10 probability of the tokens under ``counts``, with ``smoothing`` added to
    each count, including that of a single out-of-vocabulary token. A null or empty text has only
    the end-of-text token. Null and duplicate ids pass through. With no counts, every score is 0.
    """
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()

    def aggregate_scores(
        token_counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        log_probs = np.log10(
            (token_counts + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": reduce_rows(np.add, token_counts > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, total_tokens),
            "base_score": reduce_rows(np.add, log_probs, offsets),
        }

    schema = "n_tokens long, n_known long, train_tokens long, base_score double"
    return score_by_counts(
        docs, counts, _TOKEN_KEYS, _lookup_counts, aggregate_scores, schema, block_bytes
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts, WHITESPACE_TABLE)
    lengths = np.insert(words.lengths, words.bounds[1:], 0)
    return to_binary_array(
        words.letters(), lengths_to_offsets(lengths)
    ), lengths_to_offsets(words.counts + 1)


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    words = Words.of(tokens, WHITESPACE_TABLE)
    return reduce_rows(np.add, words.hashes(), words.bounds)


def _lookup_counts(known: pa.Array, counts: np.ndarray, asked: pa.Array) -> np.ndarray:
    return np.append(counts, 0)[pc.index_in(asked, known).fill_null(-1).to_numpy()]


_TOKEN_KEYS = KeySpec("binary", _tokenize, _hash_tokens)
