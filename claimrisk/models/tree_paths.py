"""Exact Shapley values for one tree, vectorised over rows and computed in a single traversal.

Let each feature be known with probability t. A row then satisfies a path's splits on one feature with probability
s + (b - s) t, where s is the fraction of the cover that satisfies those splits, and b is 1 if the row does too, else 0.
The probability of reaching a leaf is the product of these factors, and a Shapley value is the feature's expected
marginal effect integrated over t (Owen, 1972). The integrand is a polynomial of degree less than the number of features
on the path, so Gauss-Legendre quadrature with half as many points is exact.

Descending a branch replaces one factor of the product. On backtracking, the sum over the branch's leaves is known, and
its feature is attributed the effect of the new factor minus that of the replaced one. For a feature that is split on
repeatedly along a path, these terms telescope to the effect of its last factor (Yu, Xu, Bifet and Read, 2022).

The interaction of two features is the same integral over the product of their effects (Grabisch and Roubens, 1999).
Each branch adds the change in its own feature's effect times the other feature's current effect on the path.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from claimrisk.models.trees import Node

# The traversal stores one value per row, quadrature point and tree level. Rows are chunked to about this many values.
_NUMBERS_PER_CHUNK = 2**20


class _Branch(NamedTuple):
    """An edge from a ``split`` node to one ``child``, at a zero-based ``depth``.

    ``earlier`` is the depth of the nearest ancestor branch on the same feature. ``share`` and ``earlier_share`` are the
    feature's cumulative cover fractions at this branch and at that ancestor. ``others`` maps every other feature on the
    path to the depth of its last branch.
    """

    split: Node
    child: Node
    is_left: bool
    depth: int
    earlier: int | None
    share: float
    earlier_share: float
    others: dict[int, int]


class _BranchTables(NamedTuple):
    """Lookup tables indexed by branch, quadrature point and case.

    ``ratios`` holds the branch's factor divided by the one it replaces, ``effects`` its feature's effect, and ``gains``
    the change in that effect times the quadrature weight. The case is 0 if the row failed an earlier split on the
    feature, 1 if it fails this split, and 2 if it passes.
    """

    ratios: np.ndarray
    effects: np.ndarray
    gains: np.ndarray


class _PathStep(NamedTuple):
    """A branch on the current path: its index, and each row's case and reach probability per quadrature point."""

    number: int
    cases: np.ndarray
    chances: np.ndarray


def _left_weight(split: Node) -> float:
    total_cover = split.left.cover + split.right.cover
    return split.left.cover / total_cover if total_cover else 0.5


def expected_value(tree: Node) -> float:
    """Return the mean leaf value, weighting the children of each split by cover."""
    means: list[float] = []
    for node in reversed(list(tree.walk())):
        if node.is_leaf:
            means.append(node.value)
        else:
            means.append(
                _left_weight(node) * means.pop()
                + (1 - _left_weight(node)) * means.pop()
            )
    return means.pop()


def _flatten_branches(tree: Node) -> Iterator[_Branch]:
    """Yield all branches in pre-order."""
    stack = (
        [] if tree.is_leaf else [(tree, is_left, 0, {}) for is_left in (False, True)]
    )
    while stack:
        split, is_left, depth, ancestors = stack.pop()
        prev_depth, prev_fraction = ancestors.get(split.feature, (None, 1.0))
        child, weight = (
            (split.left, _left_weight(split))
            if is_left
            else (split.right, 1 - _left_weight(split))
        )
        fraction = prev_fraction * weight
        path = ancestors | {split.feature: (depth, fraction)}
        other_depths = {
            feature: last_depth
            for feature, (last_depth, _) in ancestors.items()
            if feature != split.feature
        }
        yield _Branch(
            split,
            child,
            is_left,
            depth,
            prev_depth,
            fraction,
            prev_fraction,
            other_depths,
        )
        if not child.is_leaf:
            stack += [(child, is_left, depth + 1, path) for is_left in (False, True)]


def _build_lookup_tables(branches: list[_Branch]) -> _BranchTables:
    points, weights = np.polynomial.legendre.leggauss(
        max(len(branch.others) for branch in branches) // 2 + 1
    )
    p_known, weights = (points + 1) / 2, weights / 2
    fraction, prev_fraction = np.array(
        [(branch.share, branch.earlier_share) for branch in branches]
    ).T[:, :, None]
    factor = fraction + (1 - fraction) * p_known
    prev_factor = prev_fraction + (1 - prev_fraction) * p_known
    cover_ratio = np.divide(
        fraction, prev_fraction, out=np.zeros_like(factor), where=prev_fraction > 0
    )
    ratios = np.stack(
        [cover_ratio, fraction * (1 - p_known) / prev_factor, factor / prev_factor],
        axis=2,
    )

    # An effect is (b - s) / (s + (b - s) t). Once a row fails a split (b = 0), s cancels, so later splits add no gain.
    failed_effect = np.broadcast_to(-1 / (1 - p_known), cover_ratio.shape)
    effects = np.stack([failed_effect, failed_effect, (1 - fraction) / factor], axis=2)
    gains = effects - ((1 - prev_fraction) / prev_factor)[:, :, None]
    gains[:, :, 0] = 0
    return _BranchTables(ratios, effects, gains * weights[:, None])


def feature_pairs(tree: Node) -> set[tuple[int, int]]:
    """Return the feature pairs that share a path, lower index first. Only these pairs can interact."""
    return {
        _pair_key(branch.split.feature, other)
        for branch in _flatten_branches(tree)
        for other in branch.others
    }


def _pair_key(feature: int, other: int) -> tuple[int, int]:
    return min(feature, other), max(feature, other)


def add_contributions(tree: Node, values: np.ndarray, result: np.ndarray) -> None:
    """Add a tree's Shapley values to ``result`` in place. Both arrays are (n_features, n_rows). NaN goes right."""
    for row_slice, feature, attributions, _ in _iter_attributions(tree, values):
        result[feature, row_slice] += _integrate(attributions)


def add_interactions(
    tree: Node,
    values: np.ndarray,
    result: np.ndarray,
    term_indices: Mapping[tuple[int, int], int],
) -> None:
    """Like ``add_contributions``, but add each pairwise interaction to ``result`` at its index in ``term_indices``.

    Half of the interaction is subtracted from each of the two features, leaving their main effects.
    """
    for row_slice, feature, attributions, other_effects in _iter_attributions(
        tree, values
    ):
        result[feature, row_slice] += _integrate(attributions)
        for other, effects in other_effects:
            interaction = _integrate(attributions * effects)
            result[term_indices[_pair_key(feature, other)], row_slice] += interaction
            result[feature, row_slice] -= interaction / 2
            result[other, row_slice] -= interaction / 2


def _integrate(quadrature_terms: np.ndarray) -> np.ndarray:
    # Sum sequentially so that a row's result is bitwise identical regardless of the other rows in its batch.
    return sum(quadrature_terms[1:], quadrature_terms[0])


def _iter_attributions(
    tree: Node, values: np.ndarray
) -> Iterator[tuple[slice, int, np.ndarray, Iterator]]:
    """Yield (row slice, feature, attributions per quadrature point, other effects) for each row chunk and branch.

    The last item lazily yields (feature, effects) for the other features on the path. Consume it before advancing the
    outer iterator, because the path is mutated in place.
    """
    if not (branches := list(_flatten_branches(tree))):
        return
    tables = _build_lookup_tables(branches)

    def iter_other_effects(
        branch: _Branch, path: list[_PathStep]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for other, depth in branch.others.items():
            yield other, tables.effects[path[depth].number].take(
                path[depth].cases, axis=1, mode="clip"
            )

    num_levels = max(branch.depth for branch in branches) + 1
    chunk_size = max(_NUMBERS_PER_CHUNK // (num_levels * tables.ratios.shape[1]), 64)
    for start in range(0, values.shape[1], chunk_size):
        row_slice = slice(start, start + chunk_size)
        for path, subtree_sum in _traverse_postorder(
            branches, tables.ratios, values[:, row_slice]
        ):
            index, cases, _ = path[-1]
            attributions = tables.gains[index].take(cases, axis=1, mode="clip")
            attributions *= subtree_sum
            yield row_slice, branches[
                index
            ].split.feature, attributions, iter_other_effects(branches[index], path)


def _traverse_postorder(
    branches: list[_Branch], ratios: np.ndarray, values: np.ndarray
) -> Iterator[tuple[list[_PathStep], np.ndarray]]:
    """Yield the path to each branch in post-order, with the probability-weighted sum of its subtree's leaf values."""
    path: list[_PathStep] = []
    left_sums: list[np.ndarray] = []
    for index, branch in enumerate(branches):
        passes = (
            values[branch.split.feature] <= branch.split.threshold
        ) == branch.is_left
        cases = (
            passes + 1
            if branch.earlier is None
            else (passes + 1) * (path[branch.earlier].cases == 2)
        )
        probabilities = ratios[index].take(cases, axis=1, mode="clip")
        if path:
            probabilities *= path[-1].chances
        path.append(_PathStep(index, cases, probabilities))
        if not branch.child.is_leaf:
            continue

        subtree_sum = probabilities * branch.child.value
        while path:
            yield path, subtree_sum
            if branches[path.pop().number].is_left:
                left_sums.append(subtree_sum)
                break
            subtree_sum += left_sums.pop()
