"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Regex character classes that define a word. Each includes all non-ASCII characters.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]"


class Words(NamedTuple):
    """The ASCII-lowercased words of a batch of texts, in order.

    The words of text ``i`` are ``words[bounds[i]:bounds[i + 1]]``. ``starts`` and ``stops`` are each word's byte
    offsets within its source text, and ``text_nos`` holds the index of that text.
    """

    words: pa.Array
    bounds: np.ndarray
    text_nos: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def by_text(self) -> pa.Array:
        """Return one list of words per text."""
        return pa.LargeListArray.from_arrays(self.bounds, self.words)


def split_words(texts: pa.Array, char_class: str) -> Words:
    """Split each ASCII-lowercased text into maximal runs of ``char_class``. Null texts produce no words."""
    data, offsets = concat_bytes(pc.ascii_lower(texts))
    is_word_byte = bytes(bool(re.match(char_class, chr(byte))) for byte in range(256))
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    span_offsets = np.append(np.column_stack([starts, stops]), len(data))
    spans = pa.LargeStringArray.from_buffers(
        len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
    )
    words = spans.take(np.arange(0, len(spans), 2))
    bounds = np.searchsorted(starts, offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    text_starts = offsets[text_indices]
    return Words(words, bounds, text_indices, starts - text_starts, stops - text_starts)


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def lookup_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)
