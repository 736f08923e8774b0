"""Nearest-neighbour search with an inverted file (IVF) index.

Reference rows are assigned to the cell of their nearest centroid, and each query probes a few cells.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, to_double_array, with_columns, project
from claimrisk.models.batches import apply_array_udf
from claimrisk.operators.joins import salted_join
from claimrisk.sources.workspace import stage

ROWS_PER_CENTRE = 256
MAX_CENTROIDS = 16_384
_MATMUL_BATCH_ROWS = 256
# Exceeds the floating-point rounding error in a distance.
_DISTANCE_TOLERANCE = 1e-6


def find_nearest_providers(
    queries_df: DataFrame,
    reference_df: DataFrame,
    features: Sequence[str],
    count: int,
    probes: int = 10,
    exact: bool = False,
) -> DataFrame:
    """Find the ``count`` nearest ``known_provider`` rows per query ``Provider``, with ``distance`` and ``case_rank``.

    Distances are exact and Euclidean, with ties broken by provider ID. The search is approximate because it only scans
    the cells of the ``probes`` nearest centroids. Centroids are sampled from the reference rows by hash, so dense
    regions get more of them.

    With ``exact``, a second pass follows. If the first pass found enough rows within distance r, the true neighbours
    belong to centroids at most 2r further from the query than its nearest centroid.
    """
    # Among rows with identical feature vectors, only the first `count` can ever be selected.
    duplicate_rank_expr = (
        "row_number() OVER (PARTITION BY known_values ORDER BY known_provider)"
    )
    reference_df = project(
        reference_df,
        *features,
        known_provider="Provider",
        known_values=to_double_array(features),
    )
    reference_df = stage(
        with_columns(reference_df, twin_no=duplicate_rank_expr).filter(
            f"twin_no <= {count}"
        )
    )
    distinct_vectors_df = reference_df.filter("twin_no = 1").select("known_values")
    num_centroids = min(
        math.ceil(distinct_vectors_df.count() / ROWS_PER_CENTRE), MAX_CENTROIDS
    )
    sampled_df = distinct_vectors_df.orderBy(F.xxhash64("known_values")).limit(
        num_centroids
    )
    centroids = np.array(
        [row.known_values for row in sampled_df.collect()]
        or np.zeros((1, len(features)))
    )

    index_df = reference_df.select(
        "known_provider", "known_values", _explode_nearest_cells(centroids, features, 1)
    )
    queries_df = project(
        queries_df, "Provider", *features, own=to_double_array(features)
    )
    queries_df = stage(queries_df) if exact else queries_df

    def search(df: DataFrame, cells: Column) -> DataFrame:
        return _find_nearest_in_cells(
            stage(df.select("Provider", "own", cells)), index_df, len(features), count
        )

    neighbours_df = search(
        queries_df, _explode_nearest_cells(centroids, features, max(probes, count))
    )
    if not exact:
        return neighbours_df
    radius_df = aggregate(
        neighbours_df,
        ["Provider"],
        reach=f"if(count(*) = {count}, max(distance), NULL)",
    )
    return search(
        queries_df.join(radius_df, "Provider", "left"),
        _explode_cells_in_radius(centroids, features),
    )


def _find_nearest_in_cells(
    query_cells_df: DataFrame, index_df: DataFrame, num_features: int, count: int
) -> DataFrame:
    diff_exprs = [
        f"(own[{index}] - known_values[{index}])" for index in range(num_features)
    ]
    pairs_df = project(
        salted_join(query_cells_df, index_df, ["cell"]),
        "Provider",
        "known_provider",
        distance=f"sqrt({' + '.join(f'{diff} * {diff}' for diff in diff_exprs)})",
    )
    ranked_df = with_columns(
        pairs_df,
        case_rank="row_number() OVER (PARTITION BY Provider ORDER BY distance, known_provider)",
    )
    return ranked_df.filter(f"case_rank <= {count}")


def _explode_cells_in_radius(centroids: np.ndarray, features: Sequence[str]) -> Column:
    """Generate one row per ``cell`` that may hold a neighbour within radius ``reach``. A null radius selects all cells."""

    def find_cells_in_radius(batch: pa.Array) -> pa.Array:
        cell_ids = []
        for *point, radius in batch.to_pylist():
            distances = np.linalg.norm(centroids - point, axis=1)
            max_distance = (
                math.inf
                if radius is None
                else (distances.min() + 2 * radius) * (1 + _DISTANCE_TOLERANCE)
                + _DISTANCE_TOLERANCE
            )
            cell_ids.append(np.flatnonzero(distances <= max_distance))
        return pa.array(cell_ids, pa.list_(pa.int64()))

    candidate_cells = F.arrow_udf(
        find_cells_in_radius, "array<bigint>"
    ).asNondeterministic()(F.expr(to_double_array([*features, "reach"])))
    return F.explode(candidate_cells.cast("array<int>")).alias("cell")


def _explode_nearest_cells(
    centroids: np.ndarray, features: Sequence[str], count: int
) -> Column:
    """Generate one row for each of the ``count`` nearest centroids, with the centroid's index as ``cell``."""
    count, squared_norms = (
        min(count, len(centroids)),
        (centroids**2).sum(axis=1)[:, None],
    )

    def find_nearest_centroids(vectors: np.ndarray) -> np.ndarray:
        chunks = np.hsplit(
            vectors, range(_MATMUL_BATCH_ROWS, vectors.shape[1], _MATMUL_BATCH_ROWS)
        )
        indices_per_chunk = (
            (squared_norms - 2 * centroids @ chunk).argpartition(count - 1, axis=0)
            for chunk in chunks
        )
        return np.hstack(
            [indices[:count].astype(float) for indices in indices_per_chunk]
        )

    return F.explode(
        apply_array_udf(find_nearest_centroids, features).cast("array<int>")
    ).alias("cell")
