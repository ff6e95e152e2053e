"""Benchmark contamination detection in training documents, using winnowing.

As in Schleimer, Wilkerson and Aiken, "Winnowing" (2003), a text's fingerprints are the minimum
k-gram hash of each sliding span of words. Equal spans have the same minimum hash, so every shared
span shares a fingerprint. Fingerprints are joined first. Each match is then expanded to the windows
that selected it, and those are compared word by word. Only the DataFrame API is used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.expressions import explode_records, literal, aliased_columns
from tillworks.llm.runtime import broadcast_if_small
from tillworks.sources.storage import ScratchSpace, materialize

WINDOW_WORDS = 13
GRAM_WORDS = 7
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are matched.
WORDS_PER_HIT = 20

_WORD_PATTERN = literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_EXPR = f"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {_WORD_PATTERN}, 0)"
# Composite key that distinguishes documents even when their ids are null or duplicated.
_DOCUMENT_KEY_EXPR = "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)"
_KEY_BYTES = 48


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``words`` per sliding window; a shorter item is a single window."""
    last_start = f"greatest(size(words) - {window_words - 1}, 1)"
    return (
        benchmark.selectExpr("string(item_id) AS item_id", f"{_WORDS_EXPR} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(1, {last_start})) AS i")
        .selectExpr("item_id", f"slice(words, i, {window_words}) AS words")
        .distinct()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Find each document's words that match a window of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
    result has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the merged matching ``spans``
    (0-based word ``start`` and ``length``), ``item_ids`` as sorted strings, and ``contaminated``.

    There is one row per distinct id and text: duplicate rows count once, and null ids are kept. A
    null text has no words, so it never matches and has no windows. An item with a null id matches
    words but is omitted from ``item_ids``. With an empty benchmark no document is contaminated.
    """
    keyed_docs = docs.selectExpr(f"{_DOCUMENT_KEY_EXPR} AS document", "text")
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.save(build_benchmark_windows(benchmark, window_words))
        bytes_by_length = _estimate_bytes_by_length(windows)
        span_lengths = _choose_span_lengths(list(bytes_by_length), window_words)
        benchmark_fingerprints = scratch.save(
            _build_benchmark_fingerprints(windows, span_lengths, gram_words)
        )
        benchmark_fingerprints = broadcast_if_small(
            benchmark_fingerprints, benchmark_fingerprints.count() * 2 * _KEY_BYTES
        )
        windows = broadcast_if_small(windows, sum(bytes_by_length.values()))

        doc_hits = scratch.save(
            _join_fingerprints(
                keyed_docs, benchmark_fingerprints, span_lengths, gram_words
            )
        )
        candidates = doc_hits.filter("size(hits) > 0").select("document", "hits")
        hit_count = candidates.agg(F.sum(F.size("hits"))).first()[0] or 0
        candidates = keyed_docs.join(
            broadcast_if_small(candidates, hit_count * 3 * _KEY_BYTES), "document"
        )
        matches = _expand_candidate_windows(candidates).join(windows, "words")
        return materialize(
            _summarise_contamination(doc_hits, matches, words_per_hit), "contamination"
        )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    flagged = find_contamination(docs, benchmark, **options).filter("contaminated")
    keys = flagged.selectExpr("doc_id AS flagged_id", "text_hash")
    keys = broadcast_if_small(keys, keys.count() * _KEY_BYTES)
    same_id = docs["doc_id"].eqNullSafe(keys["flagged_id"])
    return docs.join(
        keys, same_id & (F.xxhash64(docs["text"]) == keys["text_hash"]), "anti"
    )


def _estimate_bytes_by_length(windows: DataFrame) -> dict[int, int]:
    """Estimate the in-memory size of the windows in bytes, grouped by window length."""
    bytes_expr = f"sum(octet_length(concat_ws('', item_id, words)) + 16 * size(words) + {_KEY_BYTES})"
    return dict(windows.groupBy(F.size("words")).agg(F.expr(bytes_expr)).collect())


def _choose_span_lengths(window_lengths: Sequence[int], window_words: int) -> list[int]:
    """Choose ascending span lengths for winnowing, so that no window is shorter than its span.

    Short items need shorter spans, and each span length costs a pass over the words. An item is
    therefore looked up by a prefix if that prefix covers at least half of its words.
    """
    span_lengths: list[int] = []
    for length in sorted(set(window_lengths) - {window_words}):
        if not span_lengths or length > 2 * span_lengths[-1]:
            span_lengths.append(length)
    return [*span_lengths, window_words]


def _reduce_sliding_windows(
    df: DataFrame, column: str, size: int, combine_expr: str
) -> DataFrame:
    """Replace each array element with the reduction of the ``size`` elements starting at it.

    Two adjacent or overlapping windows combine into one of up to twice the length, so this takes
    log2(size) passes. The last ``size - 1`` results cover incomplete windows.
    """
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        shifted = f"slice({column}, {step + 1}, size({column}))"
        df = df.withColumn(
            column, F.expr(f"zip_with({column}, {shifted}, {combine_expr})")
        )
        current_size += step
    return df


def _compute_fingerprints(
    docs: DataFrame, span_lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return a row per document and ``span`` length, with ``words`` and minimum k-gram hashes."""
    df = docs.withColumn("words", F.expr(_WORDS_EXPR)).withColumn(
        "n_words", F.size("words")
    )
    span_records = []
    for span_length in span_lengths:
        column = f"hashes_{span_length}"
        gram_size = min(gram_words, span_length)
        df = df.withColumn(column, F.expr("transform(words, word -> xxhash64(word))"))
        df = _reduce_sliding_windows(df, column, gram_size, "(a, b) -> xxhash64(a, b)")
        df = _reduce_sliding_windows(
            df, column, span_length - gram_size + 1, "(a, b) -> if(b < a, b, a)"
        )
        full_span_minima = (
            f"slice({column}, 1, greatest(n_words - {span_length - 1}, 0))"
        )
        span_records.append({"span": literal(span_length), "minima": full_span_minima})
    return df.selectExpr("*", explode_records(span_records))


def _build_benchmark_fingerprints(
    windows: DataFrame, span_lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Group windows by ``span`` and leading ``fingerprint``, collecting their ``lengths``."""
    longest_fitting_span = f"array_max(filter(array({', '.join(map(str, span_lengths))}), s -> s <= n_words))"
    return (
        _compute_fingerprints(
            windows.selectExpr("array_join(words, ' ') AS text"),
            span_lengths,
            gram_words,
        )
        .filter(f"span = {longest_fitting_span}")
        .groupBy("span", F.expr("minima[0] AS fingerprint"))
        .agg(*aliased_columns(lengths="collect_set(n_words)"))
    )


def _join_fingerprints(
    docs: DataFrame,
    benchmark_fingerprints: DataFrame,
    span_lengths: Sequence[int],
    gram_words: int,
) -> DataFrame:
    """Return every ``document`` with ``n_words`` and its ``hits`` on the benchmark fingerprints.

    Consecutive spans usually have the same minimum hash. Each such run is collapsed into one
    fingerprint, with the ``first`` and ``last`` word positions at which its spans start.
    """
    run_starts = (
        "transform(minima, (least, i) -> if(least = get(minima, i - 1), NULL, i))"
    )
    run_end = "coalesce(get(firsts, n + 1), size(minima)) - 1"
    fingerprints = f"transform(firsts, (i, n) -> struct(minima[i], i, {run_end}))"
    return (
        _compute_fingerprints(docs, span_lengths, gram_words)
        .withColumn("firsts", F.expr(f"array_compact({run_starts})"))
        .selectExpr("*", f"inline_outer({fingerprints}) AS (fingerprint, first, last)")
        .join(benchmark_fingerprints, ["span", "fingerprint"], "left")
        .filter("lengths IS NOT NULL OR coalesce(first, 0) = 0")
        .groupBy("document", "n_words")
        .agg(
            *aliased_columns(
                hits="collect_set(if(lengths IS NULL, NULL, struct(first, last, lengths)))"
            )
        )
    )


def _expand_candidate_windows(candidates: DataFrame) -> DataFrame:
    """Return the ``start`` and ``words`` of every window that starts within one of the ``hits``."""
    windows_at_position = "transform(hit.lengths, n -> struct(i AS start, slice(words, i + 1, n) AS words))"
    windows_per_hit = (
        f"flatten(transform(sequence(hit.first, hit.last), i -> {windows_at_position}))"
    )
    windows = f"inline(flatten(transform(hits, hit -> {windows_per_hit})))"
    return candidates.withColumn("words", F.expr(_WORDS_EXPR)).selectExpr(
        "document", windows
    )


def _summarise_contamination(
    doc_hits: DataFrame, matches: DataFrame, words_per_hit: int
) -> DataFrame:
    """Merge each document's matches into spans and flag contaminated documents."""
    match_positions = "collect_set(sequence(start, start + size(words) - 1))"
    coverage = matches.groupBy("document").agg(
        *aliased_columns(
            hit=f"sort_array(array_distinct(flatten({match_positions})))",
            item_ids="sort_array(collect_set(item_id))",
        )
    )
    starts, ends = (
        f"filter(hit, (word, i) -> NOT get(hit, i + {offset}) <=> word + {offset})"
        for offset in (-1, 1)
    )
    spans = (
        f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b - a + 1 AS length))"
    )
    return (
        doc_hits.join(coverage, "document", "left")
        .selectExpr(
            "document.*",
            "bigint(n_words) AS n_words",
            "bigint(coalesce(array_size(hit), 0)) AS n_hit",
            f"coalesce({spans}, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
        )
    )
