"""Test k-means clustering against a brute-force implementation of Lloyd's algorithm. All vectors are synthetic."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs, shallot, statements
from claimrisk.llm.clustering import assign_vectors, cluster_vectors
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.texts import assert_matches_sql, with_placeholder_columns


def create_vectors_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def find_nearest_centroid(point, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(rows, n_clusters, rounds):
    points = [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows]
    hashed_points = sorted(
        (
            hashlib.sha256(f"1:{'' if vec_id is None else vec_id}".encode()).digest(),
            point,
        )
        for vec_id, point in points
    )
    centroids = [point for _, point in hashed_points[:n_clusters]]
    for _ in range(rounds):
        clusters = [
            [
                point
                for _, point in points
                if find_nearest_centroid(point, centroids)[0] == n
            ]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(point, centroids)) for vec_id, point in points
    ], centroids


def make_initial_bounds(n_points, n_centroids):
    second_nearest = np.full(n_points, min(1, n_centroids - 1))
    return shallot.Bounds(
        np.zeros(n_points, int),
        second_nearest,
        np.full(n_points, np.inf),
        np.zeros(n_points),
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.integers(1, 3),
    st.sampled_from([1, 3**17, 2**58]),
)
def test_assign_finds_nearest_centroid_with_ties_across_updates(
    seed, n_centroids, dimensions, scale
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-5, 6, (40, dimensions)) * scale + rng.integers(
        0, 2, (40, dimensions)
    )
    centroids, bounds = rng.integers(
        -5, 6, (n_centroids, dimensions)
    ) * scale, make_initial_bounds(40, n_centroids)
    for _ in range(5):
        previous, centroids = centroids, centroids + rng.choice(
            [0, 0, 0, 1, -scale], centroids.shape
        )
        bounds = shallot.assign(
            points, bounds, shallot.Centroids.at(centroids, previous)
        )
        assert bounds.cluster.tolist() == [
            find_nearest_centroid(point, centroids.tolist())[0]
            for point in points.tolist()
        ]


def test_pruning_skips_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(1)
    distance_counts = []
    squared_distances = shallot.squared_distances
    centroids = rng.integers(0, 10_000, (100, 2))
    points = centroids.repeat(20, axis=0) + rng.integers(-150, 150, (2000, 2))
    bounds = shallot.assign(
        points,
        make_initial_bounds(2000, 100),
        shallot.Centroids.at(centroids, centroids),
    )
    updated_centroids = shallot.Centroids.at(
        centroids + rng.integers(-20, 20, centroids.shape), centroids
    )
    monkeypatch.setattr(
        shallot,
        "squared_distances",
        lambda *args: distance_counts.append(len(args[0])) or squared_distances(*args),
    )
    shallot.assign(points, bounds, updated_centroids)
    assert 0 < sum(distance_counts) < len(points) / 2


@pytest.mark.parametrize(
    ("n_clusters", "rounds", "partitions"), [(7, 3, 5), (1, 1, 1), (500, 0, 2)]
)
def test_clusters_match_brute_force_with_invalid_vectors_duplicates_and_column_collisions(
    spark, n_clusters, rounds, partitions
):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-9, 9) / 100 for _ in range(3)])
        for vec_id in [*range(-5, 150), None, None, 7]
    ]
    rows += [rows[0]] * 80
    invalid_vectors = [
        None,
        [],
        [0.0] * 2,
        [0.0] * 5000,
        [0.0, None, 0.0],
        [0.0, math.nan, 0.0],
        [0.0, 0.0, -math.inf],
    ]
    vectors_df = with_placeholder_columns(
        create_vectors_df(spark, rows + list(enumerate(invalid_vectors, 1000))),
        "Cluster",
        "id",
        "point",
        "x",
    )
    result = cluster_vectors(
        vectors_df.repartition(partitions), n_clusters, rounds, dimensions=3
    )
    expected, centroids = reference_kmeans(rows, n_clusters, rounds)
    assert_same_rows(result.assignments.collect(), expected)
    assert result.centroids == centroids and result.inertia == sum(
        distance for *_, distance in expected
    )
    assert result.inertias == [
        sum(row[2] for row in expected if row[1] == n) for n in range(len(centroids))
    ]


def test_large_components_compare_exactly_and_distance_is_null_on_bigint_overflow(
    spark,
):
    rows = list(
        enumerate(
            [
                [1e17, 0.0],
                [1e17, 1.0],
                [1e17, 3.0],
                [-1e17, 0.0],
                [0.0, 0.0],
                [1e7, 0.5],
                [5e16, 0.0],
            ]
        )
    )
    result = cluster_vectors(create_vectors_df(spark, rows), 3, dimensions=2)
    expected, centroids = reference_kmeans(rows, 3, 3)
    assert_same_rows(
        result.assignments.collect(),
        [(*row[:2], row[2] if row[2] < 2**63 else None) for row in expected],
    )
    assert (result.centroids, result.inertia) == (centroids, None)
    assert cluster_vectors(
        create_vectors_df(spark, [(1, [1e308])]), rounds=1, dimensions=1
    ).centroids == [[2**63 - 1]]


def test_assign_vectors_picks_nearest_centroid_without_shuffle(spark):
    centroids = [[2, 0], [0, 0], [0, 2], [0, 0]]
    points = [
        (None, [1, 1]),
        *enumerate([x, y] for x in range(-1, 4) for y in range(-1, 4)),
    ] * 2
    rows = [(vec_id, [x / 64 for x in point]) for vec_id, point in points] + [
        (90, None),
        (91, [0.0]),
        (92, [0.0, math.nan]),
    ]
    vectors_df = with_placeholder_columns(
        create_vectors_df(spark, rows), "Cluster", "id", "distance"
    )
    assigned_df = assign_vectors(vectors_df, centroids)
    assert_same_rows(
        assigned_df.collect(),
        [
            (vec_id, *find_nearest_centroid(point, centroids))
            for vec_id, point in points
        ],
    )
    assert "Exchange" not in get_executed_plan(assigned_df)
    assert assign_vectors(vectors_df.limit(0), centroids).collect() == []
    with pytest.raises(ValueError, match="must be a centroid"):
        assign_vectors(vectors_df, [])


def test_handles_empty_input_and_rejects_invalid_parameters(spark, tmp_path):
    create_vectors_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.cluster_embeddings(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="must be a cluster"):
        cluster_vectors(create_vectors_df(spark, []), n_clusters=0)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.cluster_embeddings(spark, small_dir),
        statements.EMBEDDING_CLUSTERS,
        small_dir,
    )
