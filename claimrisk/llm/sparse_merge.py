"""Divergence between two sparse term distributions. Cost scales with the terms present, not the vocabulary size."""

from typing import NamedTuple

import numpy as np

# Fixed-point scale for a term's share (relative frequency) within a group. A squared share still fits in 64 bits.
SHARE_UNITS = 10**9

# Each intersection pass looks up this many times more terms than the previous pass.
_FAN_OUT = 8


class Profile(NamedTuple):
    """A group's term distribution: sorted ``term_ids``, their smoothed ``shares``, and the share of any absent term."""

    term_ids: np.ndarray
    shares: np.ndarray
    absent_share: int

    @classmethod
    def of(
        cls,
        term_ids: np.ndarray,
        counts: np.ndarray,
        smoothing: int,
        smoothed_total: int,
    ) -> "Profile":
        """Build a profile from term counts, using Python integers for the division to avoid overflow."""
        unique_counts, inverse = np.unique(np.append(0, counts), return_inverse=True)
        shares = (
            1
            + (unique_counts.astype(object) + smoothing)
            * SHARE_UNITS
            // max(smoothed_total, 1)
        ).astype(np.int64)
        return cls(term_ids, shares[inverse[1:]], int(shares[0]))


class Divergence(NamedTuple):
    """Divergence contributions from terms present in both groups, only the first, only the second, or neither."""

    shared: int
    only_first: int
    only_second: int
    absent: int


def triangular_discrimination(
    p: np.ndarray | int, q: np.ndarray | int
) -> np.ndarray | int:
    """Return the per-term triangular discrimination (Le Cam, 1986), rounded down."""
    return (p - q) ** 2 // (p + q)


def compute_divergence(first: Profile, second: Profile, n_terms: int) -> Divergence:
    """Compute the divergence over a vocabulary of ``n_terms`` terms.

    Terms absent from both groups contribute equally, so their total takes a single multiplication.
    """
    first_indices, second_indices = intersection(first.term_ids, second.term_ids)
    n_absent = n_terms - len(first.term_ids) - len(second.term_ids) + len(first_indices)
    return Divergence(
        int(
            triangular_discrimination(
                first.shares[first_indices], second.shares[second_indices]
            ).sum()
        ),
        int(
            triangular_discrimination(
                np.delete(first.shares, first_indices), second.absent_share
            ).sum()
        ),
        int(
            triangular_discrimination(
                np.delete(second.shares, second_indices), first.absent_share
            ).sum()
        ),
        n_absent * triangular_discrimination(first.absent_share, second.absent_share),
    )


def intersection(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly increasing arrays.

    Looks up the shorter array's values in the longer one by galloping search (Bentley and Yao, 1976). To vectorise the
    lookups, it runs coarse-to-fine passes, starting each search from its nearest predecessor's result in the last pass.
    """
    if len(first) > len(second):
        return intersection(second, first)[::-1]
    padded = np.append(second, np.iinfo(second.dtype).max)
    positions = np.zeros(1, np.intp)
    stride = _FAN_OUT ** (len(first).bit_length() // (_FAN_OUT.bit_length() - 1))
    while stride:
        targets = first[::stride]
        positions = _galloping_search(
            padded, targets, np.repeat(positions, _FAN_OUT)[: len(targets)]
        )
        stride //= _FAN_OUT
    matches = np.flatnonzero((positions < len(second)) & (padded[positions] == first))
    return matches, positions[matches]


def _galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return, for each target, the first index at or after its start whose value is >= the target.

    ``values`` must end with a sentinel that is >= every target.
    """
    low = starts.copy()
    high = starts.copy()
    last = len(values) - 1
    expanding = np.flatnonzero(values[high] < targets)
    step = 1
    while len(expanding):
        low[expanding] = high[expanding] + 1
        high[expanding] = np.minimum(high[expanding] + step, last)
        expanding = expanding[values[high[expanding]] < targets[expanding]]
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = values[middle] < targets[active]
        low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        active = active[low[active] < high[active]]
    return low
