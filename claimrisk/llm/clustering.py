"""K-means on embeddings in exact integer arithmetic, so results do not depend on the Spark cluster or partitioning.

Each iteration is a single pass that does not shuffle vectors. Each task assigns its vectors with the ``shallot``
search, writes them to shared storage with their updated bounds, and emits one row of partial sums per cluster. Only the
partial sums are shuffled.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimrisk.functions.sql import aggregate, with_columns, literal, project, quoted
from claimrisk.llm import shallot
from claimrisk.llm.frames import successive_tables
from claimrisk.sources.workspace import stage

_MAX_BIGINT = 2**63 - 1


class ClusteringResult(NamedTuple):
    """The id, ``cluster`` and squared ``distance`` of each vector, and the centroid and inertia of each cluster."""

    assignments: DataFrame
    centroids: list[list[int]]
    inertias: list[int | None]

    @property
    def inertia(self) -> int | None:
        """The sum of squared distances over all vectors, or None on bigint overflow."""
        return (
            None
            if None in self.inertias or sum(self.inertias) > _MAX_BIGINT
            else sum(self.inertias)
        )


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Run Lloyd's k-means on vectors quantized by rounding each component down to a multiple of 1 / ``scale``.

    The initial centroids are the vectors with the smallest SHA-256 of '<seed>:<id>', numbered in that order. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    non-empty cluster's centroid to its mean, rounded down. A final pass then reassigns the vectors. Executor memory is
    quadratic in ``n_clusters``.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a null or non-finite
    component. A null id is hashed as '', and hash ties are broken by the vector. Duplicate rows all count and get
    identical results. With fewer vectors than clusters, each vector becomes a centroid; with none, the result is empty.
    Scaled components are clamped to the bigint range, and a distance or sum that overflows it is null. Other columns
    are ignored.
    """
    if n_clusters < 1 or dimensions < 1 or rounds < 0:
        raise ValueError(
            "There must be a cluster and a dimension, and the rounds cannot be negative."
        )
    spark = vectors.sparkSession
    with successive_tables(spark) as materialize:
        points = materialize(
            _quantize_vectors(vectors, dimensions, scale, id_column, vector_column)
        )
        id_hash = F.expr(f"sha2('{int(seed)}:' || coalesce(string(id), ''), 256)")
        centres = np.array(
            [
                row.point
                for row in points.orderBy(id_hash, "point").limit(n_clusters).collect()
            ],
            np.int64,
        )
        if not len(centres):
            return ClusteringResult(
                _null_assignments(points.limit(0)).withColumnRenamed("id", id_column),
                [],
                [],
            )

        state = _init_bounds(points, len(centres))
        centroids_bc = spark.sparkContext.broadcast(
            tuple(shallot.Centroids.at(centres, centres))
        )
        for _ in range(rounds):
            assigned = materialize(_run_iteration(state, centroids_bc))
            state, prev_centres = assigned.where("sums IS NULL").drop("sums"), centres
            centres = _update_centroids(
                assigned.where("sums IS NOT NULL"), prev_centres
            )
            centroids_bc = spark.sparkContext.broadcast(
                tuple(shallot.Centroids.at(centres, prev_centres))
            )
        assignments = stage(_compute_final_assignments(state, centroids_bc))

    inertia_sql = "if(count(distance) = count(*), try_cast(sum(cast(distance AS decimal(28))) AS bigint), NULL)"
    inertia_by_cluster = dict(
        aggregate(assignments, ["cluster"], inertia=inertia_sql).collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster_id, 0) for cluster_id in range(len(centres))
    ]
    return ClusteringResult(
        assignments.withColumnRenamed("id", id_column), centres.tolist(), inertias
    )


def assign_vectors(
    vectors: DataFrame,
    centroids: Sequence[Sequence[int]],
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, nearest ``cluster`` and squared ``distance`` of new vectors, in one pass without a shuffle.

    ``centroids`` must come from a ``ClusteringResult`` with the same ``scale``, and are not updated. Ties, invalid
    vectors, duplicate rows, other columns and empty input are handled as in ``cluster_vectors``.
    """
    centres = np.array(centroids, np.int64)
    if centres.ndim != 2 or not centres.size:
        raise ValueError("There must be a centroid and a dimension.")
    points = _quantize_vectors(
        vectors, centres.shape[1], scale, id_column, vector_column
    )
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        tuple(shallot.Centroids.at(centres, centres))
    )
    return _compute_final_assignments(
        _init_bounds(points, len(centres)), centroids_bc
    ).withColumnRenamed("id", id_column)


def _init_bounds(points: DataFrame, n_centroids: int) -> DataFrame:
    """Add initial distance bounds that do not prune any centroid."""
    return with_columns(
        points,
        cluster="0",
        runner_up=str(min(1, n_centroids - 1)),
        upper="double('inf')",
        lower="0D",
    )


def _quantize_vectors(
    vectors: DataFrame,
    dimensions: int,
    scale: float,
    id_column: str,
    vector_column: str,
) -> DataFrame:
    rows = project(
        vectors,
        id=quoted(id_column),
        vector=f"cast({quoted(vector_column)} AS array<double>)",
    )
    valid_rows = rows.where(
        f"size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return project(
        valid_rows, "id", point=f"transform(vector, x -> floor(x * {literal(scale)}))"
    )


def _assign_batches(
    batches: Iterator[pa.RecordBatch], centroids: shallot.Centroids
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, shallot.Bounds]]:
    """Yield each non-empty state batch with its points and their updated bounds."""
    for batch in filter(len, batches):
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        bounds = shallot.Bounds(
            *(batch[name].to_numpy() for name in shallot.Bounds._fields)
        )
        yield batch, points, shallot.assign(points, bounds, centroids)


def _run_iteration(state: DataFrame, centroids_bc: Broadcast) -> DataFrame:
    """Return the updated state, plus one ``sums`` row per task and cluster: the component sums, then the count."""
    schema = with_columns(
        state, sums="cast(NULL AS array<decimal(38)>)"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_and_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch, points, bounds in _assign_batches(
            batches, shallot.Centroids(*centroids_bc.value)
        ):
            order = np.argsort(bounds.cluster)
            cluster_ids, starts, counts = np.unique(
                bounds.cluster[order], return_index=True, return_counts=True
            )
            totals = np.add.reduceat(
                *shallot.promote_if_overflow(points[order]), starts
            )
            for cluster_id, subtotal in zip(
                cluster_ids.tolist(), np.column_stack([totals, counts]).astype(object)
            ):
                sums[cluster_id] = sums.get(cluster_id, 0) + subtotal
            columns = [batch["id"], batch["point"], *bounds, pa.nulls(len(batch))]
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)
        rows = [
            {"cluster": cluster_id, "sums": list(map(Decimal, subtotal))}
            for cluster_id, subtotal in sums.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return state.mapInArrow(assign_and_sum, schema)


def _update_centroids(subtotals: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, rounded down. Empty clusters keep their centroid."""
    exploded = subtotals.selectExpr("cluster", "posexplode(sums) AS (place, subtotal)")
    sums = np.zeros((len(centres), centres.shape[1] + 1), object)
    for cluster_id, position, total in aggregate(
        exploded, ["cluster", "place"], total="sum(subtotal)"
    ).collect():
        sums[cluster_id, position] = int(total)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centres).astype(
        np.int64
    )


def _null_assignments(points: DataFrame) -> DataFrame:
    return project(points, "id", cluster="int(NULL)", distance="bigint(NULL)")


def _compute_final_assignments(state: DataFrame, centroids_bc: Broadcast) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shallot.Centroids(*centroids_bc.value)
        for batch, points, bounds in _assign_batches(batches, centroids):
            sq_dists = shallot.squared_distances(
                *shallot.promote_if_overflow(points, centroids.points[bounds.cluster])
            )
            distances = pa.array(
                np.minimum(sq_dists, _MAX_BIGINT).astype(np.int64),
                mask=sq_dists > _MAX_BIGINT,
            )
            yield pa.record_batch(
                {"id": batch["id"], "cluster": bounds.cluster, "distance": distances}
            )

    return state.mapInArrow(assign_partition, _null_assignments(state).schema)
