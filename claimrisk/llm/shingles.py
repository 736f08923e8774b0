"""Convert texts to sets of word shingles, sorted by ascending corpus frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from claimrisk.llm.frames import iter_shards
from claimrisk.llm.words import NON_SPACE, concat_ranges, split_words

# A token is a positive 64-bit integer: the shingle's one-byte frequency level, followed by this many hash bits.
HASH_BITS = 55

_LEVELS_PER_DOUBLING = 10
# Each task splits its counters into this many parts so that reducers can sum them in parallel.
_COUNTER_PARTS = 1024
# The multipliers of the SplitMix64 generator.
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_OTHER_ODD = np.uint64(0x94D049BB133111EB)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order and the shingle count per text. A short text yields one shingle."""
    words = split_words(texts, NON_SPACE)
    vocabulary, word_ids = words.numbered()
    distinct_words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(word_ids) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(word_ids)) + words.text_nos * shingle_words] = word_hashes[
        word_ids
    ]
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD
        hashes ^= hashes >> 31

    counts = np.where(
        words.counts() > 0, np.maximum(words.counts() - shingle_words + 1, 1), 0
    )
    hashes = (
        hashes[
            concat_ranges(
                words.bounds[:-1] + np.arange(len(texts)) * shingle_words, counts
            )
        ]
        * _OTHER_ODD
    )
    return (hashes >> 64 - HASH_BITS).view(np.int64), counts


def estimate_frequency_levels(
    texts: DataFrame, shingle_words: int, n_counters: int
) -> np.ndarray:
    """Count the shingles of ``text`` in a fixed number of hash buckets and quantise the counts to levels 0-255.

    A prefix join is exact for any shingle order, but ordering by approximate frequency makes it fast.
    """
    part_size = -(-n_counters // _COUNTER_PARTS)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(part_size * _COUNTER_PARTS, np.uint32)
        for batch in batches:
            for rows in iter_shards(batch["text"]):
                np.add.at(
                    counts,
                    shingle_hashes(batch["text"][rows], shingle_words)[0] % len(counts),
                    np.uint32(1),
                )
        if counts.any():
            parts = np.minimum(counts, 255).astype(np.uint8).reshape(_COUNTER_PARTS, -1)
            yield pa.record_batch(
                {
                    "part": np.arange(_COUNTER_PARTS),
                    "counts": [part.tobytes() for part in parts],
                }
            )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, np.uint32(0)) + np.frombuffer(
                    counts.as_py(), np.uint8
                )
        for part, counts in sums.items():
            yield pa.record_batch({"part": [part], "counts": [counts.tobytes()]})

    schema = "part bigint, counts binary"
    totals = np.zeros((_COUNTER_PARTS, part_size), np.uint32)
    for part, counts in (
        texts.mapInArrow(count_shingles, schema)
        .repartition("part")
        .mapInArrow(sum_counts, schema)
        .collect()
    ):
        totals[part] = np.frombuffer(counts, np.uint32)
    levels = _LEVELS_PER_DOUBLING * np.log2(
        totals.ravel() - totals.min() + 1, dtype=np.float32
    )
    return np.minimum(levels, 255).astype(np.uint8)


def build_token_sets(
    texts: pa.Array, shingle_words: int, levels: np.ndarray
) -> list[np.ndarray]:
    """Return the sorted, deduplicated tokens of each text."""
    hashes, counts = shingle_hashes(texts, shingle_words)
    tokens = levels[hashes % len(levels)].astype(np.int64) << HASH_BITS | hashes
    offsets = np.append(0, np.cumsum(counts))
    for text_tokens in np.split(tokens, offsets[1:-1]):
        text_tokens.sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return np.split(
        tokens[first_indices], np.searchsorted(first_indices, offsets[1:-1])
    )
