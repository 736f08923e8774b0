"""An FM-index (Ferragina and Manzini, 2000) over word ids. All operations are vectorized over batches of queries."""

import numpy as np

from claimrisk.llm.words import concat_ranges


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each iteration doubles the prefix length used for ranking and re-sorts only tied suffixes.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        keys, sort_order = _sort_with_indices(keys)
        suffixes = suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    ``np.sort`` is several times faster than ``np.argsort``, so indices are packed into the low bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        indices = np.argsort(keys)
        return keys[indices], indices
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & _bit_mask(positions) - 1
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return 1 << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree with one bit vector per level, least significant bit first (layout of Claude and Navarro, 2012).

    Traversing from a position to the leaves yields the number of smaller symbols plus the symbol's rank there.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << level != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return where a stable sort would move ``symbols`` placed at ``positions``. Defaults to the stored symbols."""
        for level, bits in enumerate(self._levels):
            ranks = bits.rank(positions)
            is_set = bits.at(positions) if symbols is None else symbols >> level & 1
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index for finding all occurrences of a phrase in ``symbols``, which must be positive integers.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the position of every ``sample_rate``-th suffix.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        terminated = np.append(symbols, 0).astype(np.uint32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Each phrase is a row of symbols present in the index, left-padded with zeros to a common length.
        """
        phrase_indices, (start_rows, stop_rows) = self._backward_search(phrases)
        counts = stop_rows - start_rows
        return np.repeat(phrase_indices, counts), self._locate(
            concat_ranges(start_rows, counts)
        )

    def _backward_search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.arange(len(phrases))
        intervals = np.tile([[0], [self._size]], len(active))
        for column in phrases.T[::-1]:
            symbols = column[active]
            intervals = np.where(
                symbols > 0, self._transform.sorted_place(intervals, symbols), intervals
            )
            has_match = intervals[0] < intervals[1]
            active = active[has_match]
            intervals = intervals[:, has_match]
        return active, intervals

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row to its text position by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
