"""Shallot nearest-centroid search (Borgelt, 2020), vectorised over a batch of integer points.

Each point has an upper bound on the distance to its assigned centroid and a lower bound on the distance to any other.
No distances are computed while the upper bound stays below the lower bound. Otherwise, the search starts from the
closer of the assigned centroid and the cached runner-up, and visits its neighbours in order of distance. Only centroids
within a ball can be nearest or second nearest, and the ball shrinks whenever a closer runner-up is found.

Bounds are floats padded to absorb rounding error, so they only prune centroids that are strictly further away. The
remaining candidates are compared by exact squared distance, with ties broken by the lowest centroid index.
"""

from typing import NamedTuple

import numpy as np

_UP, _DOWN = 1 + 1e-9, 1 - 1e-9


class Bounds(NamedTuple):
    """Per-point assignments and distance bounds carried between iterations."""

    cluster: np.ndarray
    runner_up: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class Centroids(NamedTuple):
    """Integer centroid coordinates (``points``) and the distance bounds used for pruning.

    ``moved`` is an upper bound on each centroid's latest shift. ``neighbours`` lists the other centroids, nearest
    first, and ``gaps`` holds lower bounds on the distances to them.
    """

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, previous: np.ndarray) -> "Centroids":
        """Build centroids at ``points``, measuring their shifts from the ``previous`` positions."""
        current, previous = promote_if_overflow(points, previous)
        distances = np.array(
            [_float_sqrt(squared_distances(current, point)) for point in current]
        )
        np.fill_diagonal(distances, np.inf)
        neighbours = distances.argsort(axis=1)[:, :-1]
        shifts = _float_sqrt(squared_distances(current, previous)) * _UP
        return cls(
            points,
            shifts,
            neighbours,
            np.take_along_axis(distances, neighbours, axis=1) * _DOWN,
        )


def promote_if_overflow(*matrices: np.ndarray) -> list[np.ndarray]:
    """Promote the matrices to Python integers if a squared distance between their rows could overflow int64."""
    max_diff = 2 * max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    fits_int64 = max_diff**2 * matrices[0].shape[1] < 2**63
    return [matrix if fits_int64 else matrix.astype(object) for matrix in matrices]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances, broadcasting ``others`` if it is a single point."""
    differences = points - others
    return (differences * differences).sum(axis=1)


def _float_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(values.astype(float))


def assign(points: np.ndarray, bounds: Bounds, centroids: Centroids) -> Bounds:
    """Return each point's nearest centroid and updated bounds, given the previous iteration's ``bounds``."""
    points, centres = promote_if_overflow(points, centroids.points)
    cluster = bounds.cluster.copy()
    runner_up = bounds.runner_up.copy()
    second_max_shift, max_shift = np.sort(np.append(centroids.moved, 0))[-2:]
    upper = (bounds.upper + centroids.moved[cluster]) * _UP
    lower = (
        bounds.lower
        - np.where(centroids.moved[cluster] == max_shift, second_max_shift, max_shift)
    ) * _DOWN
    prune_threshold = np.maximum(
        lower, centroids.gaps.min(axis=1, initial=np.inf)[cluster] / 2
    )

    rows = np.flatnonzero(upper >= prune_threshold)
    assigned_sq_dists = squared_distances(points[rows], centres[cluster[rows]])
    upper[rows] = _float_sqrt(assigned_sq_dists) * _UP
    needs_search = upper[rows] >= prune_threshold[rows]
    rows = rows[needs_search]
    assigned_sq_dists = assigned_sq_dists[needs_search]

    centroid_ids = np.array([cluster[rows], runner_up[rows]])
    sq_dists = np.array(
        [assigned_sq_dists, squared_distances(points[rows], centres[runner_up[rows]])]
    )
    _search_ball(points[rows], centres, centroids, centroid_ids, sq_dists)
    cluster[rows], runner_up[rows] = centroid_ids
    upper[rows], lower[rows] = (
        _float_sqrt(sq_dists[0]) * _UP,
        _float_sqrt(sq_dists[1]) * _DOWN,
    )
    return Bounds(cluster, runner_up, upper, lower)


def _search_ball(
    points: np.ndarray,
    centres: np.ndarray,
    centroids: Centroids,
    numbers: np.ndarray,
    sq_dists: np.ndarray,
) -> None:
    """Find each point's two nearest centroids, starting from two candidates.

    Updates the candidates' indices (``numbers``) and squared distances (``sq_dists``) in place, nearest in row 0.
    """

    def is_closer(
        rank: int, rows: np.ndarray, candidate: np.ndarray, sq_dist: np.ndarray
    ) -> np.ndarray:
        return (sq_dist < sq_dists[rank, rows]) | (sq_dist == sq_dists[rank, rows]) & (
            candidate < numbers[rank, rows]
        )

    def sort_top_two(rows: np.ndarray) -> None:
        rows = rows[is_closer(0, rows, numbers[1, rows], sq_dists[1, rows])]
        numbers[:, rows], sq_dists[:, rows] = numbers[::-1, rows], sq_dists[::-1, rows]

    active = np.arange(len(points))
    sort_top_two(active)
    (start, initial_runner_up), start_dist = numbers.copy(), _float_sqrt(sq_dists[0])
    for neighbour_rank in range(centroids.neighbours.shape[1]):
        radius = (start_dist[active] + _float_sqrt(sq_dists[1, active])) * _UP
        active = active[centroids.gaps[start[active], neighbour_rank] <= radius]
        if not len(active):
            break
        rows = active[
            centroids.neighbours[start[active], neighbour_rank]
            != initial_runner_up[active]
        ]
        candidate = centroids.neighbours[start[rows], neighbour_rank]
        sq_dist = squared_distances(points[rows], centres[candidate])
        closer = is_closer(1, rows, candidate, sq_dist)
        numbers[1, rows[closer]], sq_dists[1, rows[closer]] = (
            candidate[closer],
            sq_dist[closer],
        )
        sort_top_two(rows[closer])
