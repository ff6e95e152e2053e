"""Vectorised word splitting, shingling and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    reduce_rows,
    to_binary_array,
    to_list_array,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A to Z and maps separators to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
# Words are runs of ASCII letters, digits and non-ASCII characters.
PUNCTUATION_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by a newline, and return the bytes and text offsets."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    data = pc.binary_join(to_list_array(raw, [0, len(raw)]), b"\n")[0].as_py() + b"\n"
    return data, lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into one normalised byte buffer."""

    folded: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using a translation table above; a null text has no words."""
        data, text_bounds = concat_texts(texts)
        # Pad with spaces so that ``hashes`` can read eight bytes at a time.
        normalised = data.translate(translation_table) + b" " * 8
        edges = np.flatnonzero(
            np.diff(np.frombuffer(normalised, np.uint8) != SPACE, prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            normalised, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def letters(self) -> np.ndarray:
        """Return the concatenated bytes of all words, without separators."""
        return np.frombuffer(self.folded.translate(None, b" "), np.uint8)

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.letters(), lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.lengths
        chunk_counts = (lengths + 7) >> 3
        offsets = concat_ranges(0, chunk_counts) << 3
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        values = uint64_view[np.repeat(self.starts, chunk_counts) + offsets]
        values &= _LOW_BYTE_MASKS[
            (np.repeat(lengths, chunk_counts) - offsets).clip(max=8)
        ]
        values = mix64(values + (offsets.view(np.uint64) + 1) * GOLDEN_GAMMA)
        return reduce_rows(
            np.add, values, lengths_to_offsets(chunk_counts)
        ) + lengths.view(np.uint64)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``size``-word shingle, in text order, and per-text offsets.

        A text with fewer words, but at least one, yields a single shingle.
        """
        padded_offsets = self.bounds + np.arange(len(self.bounds)) * (size - 1)
        padded_hashes = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded_hashes[shift : shift + len(rolling_hashes)]
            )
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), lengths_to_offsets(counts)
