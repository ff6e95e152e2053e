"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.arrays import lengths_to_offsets, from_list_array, to_binary_array
from tillworks.llm.words import concat_texts

# Token ids are always serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger slices contain more repeated words, so they need fewer cache lookups.
TOKEN_SLICE_BYTES = 5 << 20
WORD_CACHE_SIZE = 1_250_000

_LETTER, _PUNCTUATION, _SPACE = 1, 2, 3
_WHITESPACE = string.whitespace.encode()
_WORD_END_PUNCTUATION = b'!"#$%&()*,.:;?'
_BYTE_CLASSES = bytes(
    _LETTER * bytes([b]).isalpha()
    + _PUNCTUATION * (b in _WORD_END_PUNCTUATION)
    + _SPACE * (b in _WHITESPACE)
    for b in range(256)
)
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Pipeline steps, in tokenizer file format, that drop whitespace, never match across it and end
# words at punctuation.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that can be shipped to executors, and its EOS token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Read a tokenizer file from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        ids, offsets = _get_encoder(self.definition).encode(texts.fill_null(""))
        # The cache was just copied, and Arrow would otherwise retain the old copy's memory.
        pa.default_memory_pool().release_unused()
        ids_with_eos = np.insert(ids, offsets[1:], self.end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return ids_with_eos, offsets + np.arange(len(offsets))


class _Encoder:
    """Caching encoder that matches the library's output but tokenizes each distinct word once.

    Per-word caching is exact only for tokenizers that ignore whitespace. Others encode whole texts.
    """

    def __init__(self, definition: str, capacity: int = WORD_CACHE_SIZE) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        self.capacity = capacity
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _ID_LIST_TYPE)
        self.uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.wordwise:
            return from_list_array(self._tokenize(texts, at_once=16))
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids_by_word = self._ids_of(words.dictionary.cast(pa.string()))
        ids, word_offsets = from_list_array(ids_by_word.take(words.indices))
        return ids, word_offsets[text_offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self.words) > self.capacity:
            self._forget_rare_words()
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.ids = pa.concat_arrays([self.ids, self._tokenize(new_words, at_once=4096)])
        self.words = pa.concat_arrays([self.words, new_words])
        self.uses = np.pad(self.uses, (0, len(new_words)))
        self.uses[cache_indices] += 1
        return self.ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(-self.uses, kind="stable")[: self.capacity * 3 // 4]
        self.words, self.ids = self.words.take(top_indices), self.ids.take(top_indices)
        self.uses = self.uses[top_indices] // 2

    def _tokenize(self, texts: pa.Array, at_once: int) -> pa.ListArray:
        parts = [pa.array([], _ID_LIST_TYPE)]
        for batch in batched(texts.to_numpy(zero_copy_only=False), at_once):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so its cache is shared across tasks."""
    return _Encoder(definition)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at whitespace and letter-to-punctuation boundaries; return words and text offsets."""
    data, text_offsets = concat_texts(texts)
    byte_classes = np.frombuffer((b" " + data).translate(_BYTE_CLASSES), np.uint8)
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_punct_boundary = (previous == _LETTER) & (current == _PUNCTUATION)
    starts = np.flatnonzero(
        is_punct_boundary | (previous == _SPACE) & (current != _SPACE)
    )
    ends = np.flatnonzero(
        is_punct_boundary | (previous != _SPACE) & (current == _SPACE)
    )
    word_bytes = np.frombuffer(data.translate(None, _WHITESPACE), np.uint8)
    return to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_offsets)


def _is_wordwise(definition: dict) -> bool:
    """Return whether per-word tokenization is guaranteed to match whole-text tokenization."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition[stage]
        return step.get(sequence_key, [step]) if step else []

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_token_bytes = "".join(
        token["content"] for token in definition["added_tokens"]
    ).encode()
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and set(added_token_bytes).isdisjoint(_WHITESPACE + _WORD_END_PUNCTUATION)
    )
