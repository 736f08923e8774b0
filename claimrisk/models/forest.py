"""Random forest on unscaled features, trained with MLlib and converted to this library's model format."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.models import SEED
from claimrisk.models.examples import prepare_training_set, read_trees
from claimrisk.models.trees import Node, TreeEnsemble
from claimrisk.schemas import FEATURE_NAMES


class Forest(NamedTuple):
    """A random forest over named features. A row's leaf values sum to a probability rather than to log-odds."""

    features: tuple[str, ...]
    trees: tuple[Node, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each column of a matrix of shape (n_features, n_rows)."""
        return TreeEnsemble(self.features, self.trees).margins(values).clip(0, 1)

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return ``probabilities`` as log-odds, which are infinite where the probability is 0 or 1."""
        probs = self.probabilities(values)
        with np.errstate(divide="ignore"):
            return np.log(probs / (1 - probs))


def fit_random_forest(
    df: DataFrame,
    features: Sequence[str] = FEATURE_NAMES,
    trees: int = 60,
    depth: int = 8,
    seed: int = SEED,
) -> Forest:
    """Fit ``trees`` unweighted trees, each on a bootstrap sample of ``df``."""
    fitted = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        prepare_training_set(df, features).rows
    )
    return convert_forest(df.sparkSession, fitted, features)


def convert_forest(
    spark: SparkSession,
    fitted: RandomForestClassificationModel,
    features: Sequence[str],
) -> Forest:
    """Convert a fitted MLlib random forest to a ``Forest``."""
    n_trees = fitted.getNumTrees

    def compute_leaf_value(_: int, leaf: Row) -> float:
        # A forest trained without fraud examples only has a count for label 0.
        return sum(leaf.impurityStats[1:]) / max(sum(leaf.impurityStats), 1) / n_trees

    return Forest(tuple(features), read_trees(spark, fitted, compute_leaf_value))
