"""Shapley values: each feature's contribution to a row's score, relative to a base value.

Both the exact and the sampling method add the columns ``base_value`` and ``contributions``, an array in feature order,
without introducing a shuffle. The base value and a row's contributions sum to its score.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import to_double_array
from claimrisk.models import SEED, tree_paths
from claimrisk.models.batches import BatchFunction, apply_array_udf
from claimrisk.models.forest import Forest
from claimrisk.models.trees import Node, TreeEnsemble, with_model_inputs

# Synthetic rows per predict call: enough to amortise call overhead while limiting memory to tens of megabytes.
_HYBRIDS_PER_CALL = 100_000


def _get_trees(model: TreeEnsemble | Forest) -> tuple[Node, ...]:
    if not isinstance(model, TreeEnsemble | Forest):
        raise ValueError(
            "Exact contributions need a model of trees; model_agnostic_contributions explains any model."
        )
    return model.trees


def base_value(model: TreeEnsemble | Forest) -> float:
    """Return the expected margin (probability for a forest) with no features known, weighting leaves by cover."""
    return math.fsum(map(tree_paths.expected_value, _get_trees(model)))


def explain_trees(df: DataFrame, model: TreeEnsemble | Forest) -> DataFrame:
    """Add exact Shapley values for the sum of leaf values, marginalising unknown features by node cover.

    This is path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018). Trees may have any depth. The cost per row is the
    number of nodes times the number of features on a path; see ``tree_paths``.
    """
    trees = _get_trees(model)

    def compute_contributions(values: np.ndarray) -> np.ndarray:
        result = np.zeros_like(values)
        for tree in trees:
            tree_paths.add_contributions(tree, values, result)
        return result

    return with_model_inputs(df, model).withColumns(
        {
            "base_value": F.lit(base_value(model)),
            "contributions": apply_array_udf(compute_contributions, model.features),
        }
    )


def interaction_terms(model: TreeEnsemble | Forest) -> list[tuple[int, int]]:
    """Return the feature indices of each ``interactions`` entry: main effects (i, i), then pairs sharing a path."""
    pairs = set().union(*map(tree_paths.feature_pairs, _get_trees(model)))
    return [(feature, feature) for feature in range(len(model.features))] + sorted(
        pairs
    )


def explain_interactions(df: DataFrame, model: TreeEnsemble | Forest) -> DataFrame:
    """Like ``explain_trees``, but add an ``interactions`` array of main and pairwise effects instead.

    A pairwise effect is the exact Shapley interaction index. A main effect is the feature's contribution minus half of
    each of its pairwise effects, so the array still sums to the score minus ``base_value``. Trees may have any depth.
    """
    trees = _get_trees(model)
    term_indices = {term: index for index, term in enumerate(interaction_terms(model))}

    def compute_interactions(values: np.ndarray) -> np.ndarray:
        result = np.zeros((len(term_indices), values.shape[1]))
        for tree in trees:
            tree_paths.add_interactions(tree, values, result, term_indices)
        return result

    return with_model_inputs(df, model).withColumns(
        {
            "base_value": F.lit(base_value(model)),
            "interactions": apply_array_udf(compute_interactions, model.features),
        }
    )


def sample_background(
    df: DataFrame, features: Sequence[str], size: int = 100, seed: int = SEED
) -> np.ndarray:
    """Collect a reproducible random sample of ``size`` providers as a matrix of shape (n_features, n_rows)."""
    sample_df = (
        df.orderBy(F.xxhash64(F.lit(seed), "Provider"), "Provider")
        .limit(size)
        .selectExpr(to_double_array(features))
    )
    return np.array([row[0] for row in sample_df.collect()], dtype=float).T


def explain_predictions(
    df: DataFrame,
    predict: BatchFunction,
    features: Sequence[str],
    background: np.ndarray,
    seed: int = SEED,
) -> DataFrame:
    """Estimate model-agnostic Shapley values by permutation sampling.

    Each background provider's features are replaced with the explained row's one at a time, in random order, and each
    change in prediction is attributed to the replaced feature (Strumbelj and Kononenko, 2014). The estimate is unbiased
    and exactly additive. All rows share the same permutations, so identical rows get identical contributions.
    """
    num_features, num_samples = background.shape
    permutations = np.random.default_rng(seed).permuted(
        np.tile(np.arange(num_features), (num_samples, 1)), axis=1
    )
    feature_positions = permutations.argsort(axis=1).T
    background_values = np.take_along_axis(background.T, permutations, axis=1)
    background_predictions = predict(background)
    chunk_size = max(1, _HYBRIDS_PER_CALL // permutations.size)

    def explain_chunk(values: np.ndarray) -> np.ndarray:
        # Skip steps where the value equals the background value, since the prediction cannot change.
        row, sample, step = np.nonzero(values.T[:, permutations] != background_values)
        is_replaced = feature_positions.take(sample, axis=1) <= step
        predictions = predict(
            np.where(
                is_replaced, values.take(row, axis=1), background.take(sample, axis=1)
            )
        )
        is_first_step = np.diff(row * num_samples + sample, prepend=-1) != 0
        prev_predictions = np.where(
            is_first_step, background_predictions[sample], np.roll(predictions, 1)
        )
        result = np.zeros_like(values)
        np.add.at(
            result,
            (permutations[sample, step], row),
            (predictions - prev_predictions) / num_samples,
        )
        return result

    def compute_contributions(values: np.ndarray) -> np.ndarray:
        split_indices = range(chunk_size, values.shape[1], chunk_size)
        return np.hstack(
            [explain_chunk(chunk) for chunk in np.hsplit(values, split_indices)]
        )

    base_col = F.lit(float(background_predictions.mean()))
    return df.withColumns(
        {
            "base_value": base_col,
            "contributions": apply_array_udf(compute_contributions, features),
        }
    )
