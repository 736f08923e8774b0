"""Content-defined chunking: boundaries depend on the text's content, so an insertion only shifts nearby boundaries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimrisk.llm.words import NON_SPACE, Words, concat_bytes, split_words

# The 32-bit gear hash is h = (h << 4) + GEAR[byte], so each byte is shifted out after eight more bytes.
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_GEAR_SHIFT = 4
_GEAR_WINDOW = 32 // _GEAR_SHIFT
# Every word is followed by a space, so the hash at the end of a word covers at most this many preceding words.
_WORDS_PER_GEAR_WINDOW = _GEAR_WINDOW // 2 - 1


class ChunkRuns(NamedTuple):
    """Runs of consecutive chunks, each with its text index, its byte range in that text and a 128-bit digest."""

    text_nos: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    digests: np.ndarray


def min_guaranteed_words(passage_words: int, max_chunk_words: int) -> int:
    """Return the minimum number of a passage's words between boundaries that do not depend on the surrounding text."""
    return passage_words - 2 * max_chunk_words - _WORDS_PER_GEAR_WINDOW + 1


def compute_chunk_runs(
    texts: pa.Array, min_run_words: int, max_chunk_words: int
) -> ChunkRuns:
    """Return the shortest run of at least ``min_run_words`` words from each boundary, and back from each text's end.

    Boundaries and digests depend only on the words, with A-Z lower-cased. Byte ranges include trailing whitespace.
    """
    words = split_words(texts, NON_SPACE)
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    stream, word_offsets = concat_bytes(
        pc.binary_join_element_wise(words.words, empty, space)
    )
    boundaries = _find_chunk_boundaries(
        words, _hashes_after_words(words, stream, word_offsets), max_chunk_words
    )

    forward_stops = boundaries[
        np.minimum(
            np.searchsorted(boundaries, boundaries + min_run_words), len(boundaries) - 1
        )
    ]
    tail_starts = boundaries[
        np.maximum(
            np.searchsorted(boundaries, words.bounds - min_run_words, "right") - 1, 0
        )
    ]
    is_new = forward_stops[np.searchsorted(boundaries, tail_starts)] != words.bounds
    is_new[1:] &= words.counts() > 0
    starts = np.append(boundaries, tail_starts[is_new])
    stops = np.append(forward_stops, words.bounds[is_new])
    long_enough = stops - starts >= min_run_words
    starts = starts[long_enough]
    stops = stops[long_enough]
    in_same_text = words.text_nos[starts] == words.text_nos[stops - 1]
    starts = starts[in_same_text]
    stops = stops[in_same_text]

    run_slices = map(slice, word_offsets[starts].tolist(), word_offsets[stops].tolist())
    digests = np.frombuffer(
        b"".join(
            [xxhash.xxh3_128_digest(stream[run_slice]) for run_slice in run_slices]
        ),
        "<i8",
    )
    text_indices = words.text_nos[starts]
    text_bytes = pc.binary_length(texts).fill_null(0).to_numpy()
    next_starts = np.append(words.starts, 0)[stops]
    byte_stops = np.where(
        stops == words.bounds[text_indices + 1], text_bytes[text_indices], next_starts
    )
    return ChunkRuns(
        text_indices, words.starts[starts], byte_stops, digests.reshape(-1, 2)
    )


def gear_hashes(data: bytes) -> np.ndarray:
    """Return the rolling hash after 0, 1, 2, ... bytes. Each pass doubles the number of bytes each hash covers."""
    hashes = np.append(np.uint32(0), _GEAR.take(np.frombuffer(data, np.uint8)))
    width = 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width * _GEAR_SHIFT
        width *= 2
    return hashes


def _hashes_after_words(
    words: Words, stream: bytes, word_offsets: np.ndarray
) -> np.ndarray:
    """Return the rolling hash after each word, reset for each text by subtracting the contribution of earlier texts."""
    hashes = gear_hashes(stream)
    ends = word_offsets[1:]
    text_starts = word_offsets[words.bounds[words.text_nos]]
    word_hashes = hashes[ends]
    leading = np.flatnonzero(ends - text_starts < _GEAR_WINDOW)
    word_hashes[leading] -= hashes[text_starts[leading]] << (
        (ends - text_starts)[leading] * _GEAR_SHIFT
    ).astype(np.uint32)
    return word_hashes


def _find_chunk_boundaries(
    words: Words, hashes: np.ndarray, max_chunk_words: int
) -> np.ndarray:
    """Return boundary word offsets: at text edges, and after the minimum hash in each window of ``max_chunk_words``.

    Unlike a bit mask with a length limit, this bounds chunk length without making a boundary depend on the previous one.
    """
    window_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width < max_chunk_words:
        step = min(width, max_chunk_words - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    in_same_text = (
        words.text_nos[: len(window_min)] == words.text_nos[max_chunk_words - 1 :]
    )
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[(window_min[in_same_text] & 2**31 - 1) + 1] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)
