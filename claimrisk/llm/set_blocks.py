"""Set similarity join over two bounded blocks: filter group pairs, then expand and verify the candidate set pairs."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimrisk.llm.words import value_counts

_TOKENS_PER_PRODUCT = 4096


class Block(NamedTuple):
    """The digest, group, document count and sorted tokens of each set. Sets in a group share a prefix and size."""

    digests: list[bytes]
    groups: np.ndarray
    copies: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray) -> "Block":
        """Build a block from a struct array whose four fields are in ``Block`` field order."""
        digests, groups, doc_counts, tokens = members.flatten()
        offsets = tokens.offsets.to_numpy()
        sets = np.split(tokens.flatten().to_numpy(), offsets[1:-1] - offsets[0])
        return cls(digests.to_pylist(), groups.to_numpy(), doc_counts.to_numpy(), sets)


def get_prefix(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a set's prefix. Two sets with Jaccard similarity of at least ``threshold`` share a prefix token."""
    return tokens[
        : len(tokens)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    ]


def find_spanning_links(
    left: Block, right: Block, threshold: Fraction
) -> list[tuple[bytes, bytes, int]]:
    """Find all similar pairs across two blocks and summarise them in at most one row per set.

    Each row holds the set's digest, the smallest digest in its connected component, and the total document count of the
    other sets similar to it. Pass the same block twice for a self-join.
    """
    candidates = _candidate_mask(left, right, threshold)
    is_self_join = left.digests[0] == right.digests[0]
    if is_self_join:
        np.fill_diagonal(candidates, False)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if not len(rows):
        return []
    left_sets = [left.sets[row] for row in rows]
    right_sets = [right.sets[column] for column in columns]
    overlap = _intersection_sizes(left_sets, right_sets)
    union = _set_sizes(left_sets)[:, None] + _set_sizes(right_sets) - overlap
    similar = candidates[np.ix_(rows, columns)] & (
        threshold.denominator * overlap >= threshold.numerator * union
    )

    links = []
    by_row = (similar @ right.copies[columns]).tolist()
    by_column = (left.copies[rows] @ similar).tolist()
    if is_self_join:
        # In a self-join each set is both a row and a column. Link the two so they fall in the same component.
        np.fill_diagonal(similar, similar.any(axis=1))
    for component_rows, component_columns in _connected_components(similar):
        members = {left.digests[rows[i]]: by_row[i] for i in component_rows}
        members |= {right.digests[columns[i]]: by_column[i] for i in component_columns}
        min_digest = min(members)
        links += [(digest, min_digest, n_links) for digest, n_links in members.items()]
    return links


def _candidate_mask(left: Block, right: Block, threshold: Fraction) -> np.ndarray:
    """Return a mask of the set pairs that pass the size and prefix filters, evaluated once per pair of groups."""
    sides = []
    for block in (left, right):
        _, first_indices, group_indices = np.unique(
            block.groups, return_index=True, return_inverse=True
        )
        sets = [block.sets[i] for i in first_indices]
        sides.append(
            (
                _set_sizes(sets),
                [get_prefix(tokens, threshold) for tokens in sets],
                group_indices,
            )
        )
    sizes, prefixes, group_indices = zip(*sides)
    size_mask = threshold.denominator * np.minimum.outer(
        *sizes
    ) >= threshold.numerator * np.maximum.outer(*sizes)
    return (size_mask & (_intersection_sizes(*prefixes) > 0))[np.ix_(*group_indices)]


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the tokens both sides share."""
    shared = np.intersect1d(
        *(value_counts(np.concatenate(side))[0] for side in (left, right)),
        assume_unique=True
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _TOKENS_PER_PRODUCT):
        tokens = shared[start : start + _TOKENS_PER_PRODUCT]
        counts += (
            _incidence_matrix(left, tokens) @ _incidence_matrix(right, tokens).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(sets: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
    in_range = [
        row[row.searchsorted(tokens[0]) : row.searchsorted(tokens[-1], "right")]
        for row in sets
    ]
    values = np.concatenate(in_range)
    columns = tokens.searchsorted(values)
    present = tokens[columns] == values
    matrix = np.zeros((len(sets), len(tokens)), np.float32)
    matrix[
        np.repeat(np.arange(len(sets)), _set_sizes(in_range))[present], columns[present]
    ] = 1
    return matrix


def _connected_components(adjacency: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row and column indices of each connected component of a bipartite graph."""
    components, unvisited = [], adjacency.any(axis=1)
    while unvisited.any():
        frontier_rows = np.arange(len(adjacency)) == unvisited.argmax()
        rows = np.zeros_like(frontier_rows)
        columns = np.zeros(adjacency.shape[1], bool)
        while frontier_rows.any():
            frontier_columns = adjacency[frontier_rows].any(axis=0) & ~columns
            rows = rows | frontier_rows
            columns = columns | frontier_columns
            frontier_rows = adjacency[:, frontier_columns].any(axis=1) & ~rows
        unvisited &= ~rows
        components.append((np.flatnonzero(rows), np.flatnonzero(columns)))
    return components
