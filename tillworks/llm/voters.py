"""Lexicon and regex labeling functions (voters) for toxicity detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.lexicons import BagsOfWords

# Common abusive English terms, by category. A trailing asterisk matches any suffix.
LEXICONS = {
    "stupidity": "idiot* moron* imbecil* cretin* stupid dumb dimwit halfwit brainless",
    "contempt": "loser losers pathetic worthless useless clown clowns coward jerk creep",
    "disgust": "disgusting repulsive revolting vile filth filthy scum scumbag trash garbage",
    "dehumanising": "vermin subhuman* degenerates parasites maggot maggots lowlife",
    "profanity": "fuck* shit shitty bullshit bitch* asshole* bastard bastards wanker*",
}
# Abusive phrases, as RE2 patterns matched against lowercased text.
PATTERNS = {
    "name_calling": r"you(?: are|'re)? (?:such an?|a bunch of|a piece of|nothing but|little) ",
    "threat": r"(?:i|we)(?: will|'ll| am going to| are going to) (?:kill|hurt|beat|end) you",
    "dismissal": r"shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you",
    "masked_profanity": r"f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole",
}
# Vote patterns are collected to the driver, and there can be up to 2**MAX_VOTERS of them.
MAX_VOTERS = 20

# Density thresholds for two aggregate voters: repeated, dense hits, and sparse or no hits.
_DENSE, _STRAY = 0.6, 0.3
# Scaled-down features need larger weights, so regularisation favours the total over any one source.
_SOURCE_SCALE = 0.2


@dataclass(frozen=True)
class HitStats:
    """Match statistics for each text: ``hits`` per source, total hits, and density per hit."""

    hits: np.ndarray
    total: np.ndarray
    density_per_hit: np.ndarray

    def fired(self) -> np.ndarray:
        """Return the vote matrix: 1 where a labeling function fires, 0 where it abstains."""
        density = self.total * self.density_per_hit
        is_dense = (self.total >= 2) & (density >= _DENSE)
        is_sparse = density < _STRAY
        return np.column_stack([self.hits > 0, is_dense, is_sparse]).astype(np.int64)

    def features(self) -> np.ndarray:
        """Return classifier features: saturating densities, repeated hits, any hit, intercept."""
        source_features = (
            -np.expm1(-self.hits * self.density_per_hit[:, None]) * _SOURCE_SCALE
        )
        density = self.total * self.density_per_hit
        repeated_hit_density = density.clip(max=1) * (self.total >= 2)
        overall_features = [
            -np.expm1(-density),
            repeated_hit_density,
            self.total >= 1,
            np.ones(len(density)),
        ]
        return np.column_stack([source_features, *overall_features])


@dataclass(frozen=True)
class Voters:
    """Labeling functions: named lowercase lexicons and regex patterns that vote when they match."""

    lexicons: Mapping[str, Sequence[bytes]] = field(
        default_factory=lambda: {
            name: terms.encode().split() for name, terms in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.classes) > MAX_VOTERS:
            raise ValueError(f"there may be at most {MAX_VOTERS} voters")

    @property
    def classes(self) -> dict[str, int]:
        """The class that each labeling function votes for, in ``HitStats.fired`` column order."""
        return {
            **dict.fromkeys([*self.lexicons, *self.patterns], 1),
            "dense": 1,
            "stray": 0,
        }

    @property
    def terms(self) -> list[bytes]:
        """The sorted, distinct terms across all lexicons."""
        return sorted(set().union(*self.lexicons.values()))

    def with_lexicons(self, **lexicons: Sequence[bytes]) -> "Voters":
        return replace(self, lexicons={**self.lexicons, **lexicons})

    def examine(self, texts: pa.Array) -> HitStats:
        """Count matches in each full text. A word in several lexicons counts once in the total."""
        bags, terms = BagsOfWords(texts), self.terms
        word_indices, term_indices = bags.matches(terms)

        def count_hits(indices: np.ndarray) -> np.ndarray:
            return np.bincount(bags.rows[np.unique(indices)], minlength=len(texts))

        lexicon_hits = [
            count_hits(
                word_indices[
                    np.array([term in lexicon for term in terms], bool)[term_indices]
                ]
            )
            for lexicon in map(set, self.lexicons.values())
        ]
        pattern_hits = [
            pc.count_substring_regex(bags.lowered, pattern).to_numpy()
            for pattern in self.patterns.values()
        ]
        hits = np.reshape([*lexicon_hits, *pattern_hits], (-1, len(texts))).T
        return HitStats(
            hits, count_hits(word_indices) + sum(pattern_hits), bags.density_per_hit
        )
