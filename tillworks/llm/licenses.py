"""Finding licence notices in documents, by MinHash bands over overlapping windows.

A notice is a tiny part of a document, so documents are read in windows of about twice its length,
which overlap by half. Band keys of a window retrieve the templates that it may hold, and the exact
share of a template's shingles in the window decides. The scan needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import bounds_of, mix, multipliers, ranges, row_numbers
from tillworks.llm.license_notices import TEMPLATES, Template
from tillworks.llm.runtime import text_function
from tillworks.llm.words import AT_PUNCTUATION, Words

SHINGLE_WORDS = 3
CONTAINMENT = 0.8
COLLISION_PROBABILITY = 0.9999
ROWS_PER_BAND = 2
# The index of the templates is broadcast, so their text is limited.
MAX_TEMPLATE_BYTES = 8 << 20

_SCREEN_BITS = 22
_MATCHES = "array<struct<license: string, template: int, containment: double, start: long, stop: long>>"
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "template": pa.int32(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


class Match(NamedTuple):
    """A template found in a text: the share and the places of the shingles that they share."""

    template: int
    containment: float
    places: frozenset[int]


def bands_for(similarity: float, rows_per_band: int, probability: float) -> int:
    """How many bands make two sets of this Jaccard similarity collide with ``probability``."""
    return math.ceil(
        math.log(1 - probability) / math.log(1 - similarity**rows_per_band)
    )


class _BandIndex:
    """The templates of one size class, by band key.

    A window is two strides long and one begins at every stride, so a passage of up to a stride
    lies wholly in some window. If the window holds the required part of a template, that puts a
    floor under their Jaccard similarity, and the number of bands follows from this floor.
    """

    def __init__(
        self,
        stride: int,
        sets: Mapping[int, np.ndarray],
        containment: float,
        probability: float,
    ) -> None:
        self.stride = stride
        smallest = min(map(len, sets.values()))
        self.least_shared = containment * smallest
        floor = self.least_shared / (2 * stride + smallest - self.least_shared)
        bands = bands_for(floor, ROWS_PER_BAND, probability)
        self._multipliers = multipliers(bands * ROWS_PER_BAND, seed=stride)[:, None]
        self._templates = defaultdict(list)
        for template, shingles in sets.items():
            for key in self._band_keys(shingles):
                self._templates[key].append(template)

    def candidates(self, window: np.ndarray) -> set[int]:
        return {
            each
            for key in self._band_keys(window)
            for each in self._templates.get(key, ())
        }

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        signature = (self._multipliers * shingles).min(axis=1)
        return mix(signature).reshape(-1, ROWS_PER_BAND).sum(axis=1).tolist()


class TemplateIndex:
    """Finds the given templates in texts."""

    def __init__(
        self,
        templates: Sequence[Template],
        containment: float = CONTAINMENT,
        probability: float = COLLISION_PROBABILITY,
    ) -> None:
        words = Words.of(
            pa.array([each.text for each in templates], pa.string()), AT_PUNCTUATION
        )
        if (
            len(words.folded) > MAX_TEMPLATE_BYTES
            or (words.counts < SHINGLE_WORDS).any()
        ):
            raise ValueError(
                f"templates need {SHINGLE_WORDS} words each and may have {MAX_TEMPLATE_BYTES} bytes"
            )
        shingles, bounds = words.shingles(SHINGLE_WORDS)
        self._licenses = [each.license for each in templates]
        self._containment = containment
        self._sets = [np.unique(own) for own in np.split(shingles, bounds[1:-1])]
        self._in_some_template = np.zeros(1 << _SCREEN_BITS, bool)
        self._in_some_template[shingles >> 64 - _SCREEN_BITS] = True

        by_stride = defaultdict(dict)
        for template, length in enumerate(np.diff(bounds)):
            # The stride leaves room for as many added words as may be missing.
            stride = 1 << (math.ceil(length / containment) - 1).bit_length()
            by_stride[stride][template] = self._sets[template]
        self._classes = [
            _BandIndex(*each, containment, probability) for each in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """The matches in each text, in text order, with the bytes that they span."""
        words = Words.of(texts, AT_PUNCTUATION)
        found = [[] for _ in range(len(texts))]
        for row, matches in self._matches(words).items():
            first_word = words.bounds[row]
            first_byte = words.text_bounds[row]
            for template, containment, places in _strongest(matches):
                start = words.starts[first_word + min(places)] - first_byte
                stop = (
                    words.ends[first_word + max(places) + SHINGLE_WORDS - 1]
                    - first_byte
                )
                found[row].append(
                    (self._licenses[template], template, containment, start, stop)
                )
        return pa.array(found, pa.list_(_MATCH))

    def _matches(self, words: Words) -> dict[int, set[Match]]:
        shingles, bounds = words.shingles(SHINGLE_WORDS)
        familiar = bounds_of(self._in_some_template[shingles >> 64 - _SCREEN_BITS])
        matches = defaultdict(set)
        for index in self._classes:
            counts = -(-np.diff(bounds) // index.stride)
            rows = row_numbers(bounds_of(counts))
            starts = bounds[rows] + ranges(0, counts) * index.stride
            stops = np.minimum(starts + 2 * index.stride, bounds[rows + 1])
            # A window with too few shingles of all templates together cannot hold any one of them.
            possible = familiar[stops] - familiar[starts] >= max(
                1, int(index.least_shared)
            )
            for row, start, stop in zip(
                rows[possible], starts[possible], stops[possible]
            ):
                window = shingles[start:stop]
                for template in index.candidates(window):
                    shared = np.flatnonzero(np.isin(window, self._sets[template]))
                    containment = len(set(window[shared].tolist())) / len(
                        self._sets[template]
                    )
                    if containment >= self._containment:
                        places = frozenset((shared + start - bounds[row]).tolist())
                        matches[row].add(Match(template, containment, places))
        return matches


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = CONTAINMENT,
    probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Per row: ``doc_id``, the sorted ``licenses`` that its text states, and their ``matches``.

    A match has the ``license``, the ``template``'s place in ``templates``, its ``containment`` and
    the UTF-8 bytes from ``start`` up to ``stop``. A passage with at least ``containment`` of a
    template's shingles is found with at least ``probability``, and no other is. Case and
    punctuation do not count. Where templates compete for a passage, the best contained wins, then
    the longer, then the earlier. A null or empty text has no matches, and null and repeated ids
    are passed through.
    """
    context = docs.sparkSession.sparkContext
    index = context.broadcast(TemplateIndex(templates, containment, probability))
    matches = text_function(
        lambda texts: index.value.scan(texts), _MATCHES, F.col("text")
    )
    return docs.select("doc_id", matches.alias("matches")).selectExpr(
        "doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches"
    )


def _strongest(matches: Iterable[Match]) -> list[Match]:
    """The matches that share no shingle with a stronger one, in text order."""

    def weakness(match: Match) -> tuple:
        return -match.containment, -len(match.places), match.template, min(match.places)

    kept, taken = [], set()
    for match in sorted(matches, key=weakness):
        if taken.isdisjoint(match.places):
            kept.append(match)
            taken |= match.places
    return sorted(kept, key=lambda match: min(match.places))
