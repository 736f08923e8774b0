"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that can be isolated with few random splits.

Spark samples the rows for each tree and builds the trees in parallel. Only the bounded-size trees are collected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import (
    aggregate,
    to_double_array,
    with_columns,
    literal,
    project,
    quoted,
)
from claimrisk.models import SEED
from claimrisk.models.batches import apply_scalar_udf
from claimrisk.models.trees import (
    NODE_DDL,
    Node,
    TreeEnsemble,
    tree_from_rows,
    tree_to_rows,
)
from claimrisk.operators.ordering import lower_quantile
from claimrisk.sources.workspace import stage

OUTLIER = -1
INLIER = 1


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1.0
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    key: str | None = None,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = SEED,
) -> TreeEnsemble:
    """Fit an isolation forest, treating nulls as 0. Leaves are scaled so that 2^margin is the standard anomaly score.

    Sampling depends on the seed and the unique ``key`` (or the feature values if omitted), never on partitioning.
    """
    n_rows = df.count()
    if n_rows == 0:
        raise ValueError("An isolation forest needs at least one row.")
    n_samples = min(sample_size, n_rows)

    def build_node(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Node:
        low, high = sample.min(axis=0), sample.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth >= math.log2(n_samples) or splittable_features.size == 0:
            path_length = depth + expected_path_length(len(sample))
            return Node(
                len(sample),
                -(
                    path_length / expected_path_length(n_samples)
                    if n_samples > 1
                    else 1.0
                )
                / trees,
            )
        feature = int(rng.choice(splittable_features))
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        left_mask = sample[:, feature] <= threshold
        left = build_node(sample[left_mask], depth + 1, rng)
        right = build_node(sample[~left_mask], depth + 1, rng)
        return Node(len(sample), None, feature, threshold, left, right)

    def fit_tree(candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates["tree_id"].iloc[0])
        sample = np.stack(candidates.nsmallest(n_samples, "lot")["point"].to_list())
        tree = build_node(sample, 0, np.random.default_rng([seed, tree_id]))
        return pd.DataFrame(
            [(tree_id, *node) for node in tree_to_rows(tree, features)], dtype=object
        )

    # Oversample by eight standard deviations so that every tree has enough candidates for an exact-size sample.
    rate = min(1.0, (n_samples + 8 * math.sqrt(n_samples) + 32) / n_rows)
    candidates = _sample_candidates(
        df.fillna(0, list(features)), features, key, trees, rate, seed
    )
    # Repartition explicitly: the samples are so small that AQE would coalesce all trees into a single task.
    partitioned = candidates.repartition(
        min(trees, df.sparkSession.sparkContext.defaultParallelism), "tree_id"
    )
    nodes = defaultdict(list)
    for node in (
        partitioned.groupBy("tree_id")
        .applyInPandas(fit_tree, f"tree_id int, {NODE_DDL}")
        .collect()
    ):
        nodes[node.tree_id].append(node)
    return TreeEnsemble(
        tuple(features),
        tuple(tree_from_rows(nodes[tree_id], features) for tree_id in range(trees)),
    )


def _sample_candidates(
    df: DataFrame,
    features: Sequence[str],
    key: str | None,
    trees: int,
    rate: float,
    seed: int,
) -> DataFrame:
    """Sample rows per tree with probability ``rate``. Return ``tree_id``, ``point`` and the random sort key ``lot``."""
    if key:
        points = project(
            df,
            point=to_double_array(features),
            copies="1L",
            identity=f"xxhash64({seed}, {quoted(key)})",
        )
    else:
        # Duplicate rows share a hash and would be kept or dropped together, so count them and sample proportionally.
        row_counts = aggregate(df, features, copies="count(*)")
        points = project(
            row_counts,
            "copies",
            point=to_double_array(features),
            identity=f"xxhash64({seed}, {to_double_array(features)})",
        )
    # Sample a shared pool first to avoid exploding every row of a large table once per tree.
    pool_rate = min(1.0, rate * trees)
    exploded = with_columns(
        _downsample_points(points, pool_rate, "identity"),
        tree_id=f"explode(sequence(0, {trees - 1}))",
    )
    sampled = with_columns(
        _downsample_points(exploded, rate / pool_rate, "identity, tree_id"),
        copy_no="explode(sequence(1, copies))",
    )
    return project(
        sampled, "tree_id", "point", lot="xxhash64(identity, tree_id, copy_no)"
    )


def _downsample_points(points: DataFrame, rate: float, hash_columns: str) -> DataFrame:
    """Downsample each point's ``copies`` by ``rate``, with stochastic rounding based on a hash of ``hash_columns``."""
    uniform = f"shiftrightunsigned(xxhash64({hash_columns}), 16) / {literal(2**48)}"
    return with_columns(
        points, copies=f"floor(copies * {literal(rate)} + {uniform})"
    ).where("copies > 0")


def flag_outliers(
    df: DataFrame, forest: TreeEnsemble, inlier_fraction: float = 0.995
) -> DataFrame:
    """Add ``anomaly_score`` (0 to 1) and ``verdict``: -1 above the exact ``inlier_fraction`` quantile, otherwise 1."""
    anomaly_score = apply_scalar_udf(
        lambda values: np.exp2(forest.margins(np.nan_to_num(values))), forest.features
    )
    scored = stage(df.withColumn("anomaly_score", anomaly_score))
    threshold = lower_quantile(scored, "anomaly_score", inlier_fraction)
    return scored.withColumn(
        "verdict", F.when(F.col("anomaly_score") > threshold, OUTLIER).otherwise(INLIER)
    )
