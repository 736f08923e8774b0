"""Gradient-boosted trees with log loss, trained with MLlib and converted to this library's model format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.models import SEED
from claimrisk.models.examples import (
    UNWEIGHTED,
    TrainingSet,
    prepare_training_set,
    read_trees,
)
from claimrisk.models.trees import TreeEnsemble
from claimrisk.schemas import FEATURE_NAMES

# Leaf values are quantized to multiples of this step so that margins do not depend on summation order.
_LEAF_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``min_split_gain`` is the minimum gain required for a split, summed over its rows."""

    trees: int = 70
    depth: int = 5
    learning_rate: float = 0.05
    class_weights: tuple[float, float] = UNWEIGHTED
    min_leaf_rows: int = 1
    min_split_gain: float = 0.0
    bins: int = 64
    seed: int = SEED


# A false negative (missed fraud) costs nine times as much as a false positive.
WEIGHTED = BoostingSettings(class_weights=(0.1, 0.9), min_leaf_rows=20)
REGULARIZED = BoostingSettings(min_split_gain=0.05)


def fit_boosting(
    df: DataFrame, settings: BoostingSettings, features: Sequence[str] = FEATURE_NAMES
) -> TreeEnsemble:
    """Fit a gradient-boosted ensemble whose margin is the log-odds of fraud."""
    return boost(prepare_training_set(df, features), settings, features)


def boost(
    examples: TrainingSet, settings: BoostingSettings, features: Sequence[str]
) -> TreeEnsemble:
    """Fit like ``fit_boosting`` on a prepared training set, which can be reused for hyperparameter tuning."""
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        weightCol="weight",
        minInstancesPerNode=settings.min_leaf_rows,
        # MLlib's threshold is per row, so this is exact only at the root. `read_trees` enforces it on deeper nodes.
        minInfoGain=settings.min_split_gain / sum(examples.counts),
        maxBins=settings.bins,
        seed=settings.seed,
    )
    fitted = classifier.fit(examples.weighted(settings.class_weights))
    return convert_boosted_model(
        examples.rows.sparkSession, fitted, features, settings.min_split_gain
    )


def convert_boosted_model(
    spark: SparkSession,
    fitted: GBTClassificationModel,
    features: Sequence[str],
    min_split_gain: float = 0.0,
) -> TreeEnsemble:
    """Convert a fitted MLlib GBT model to a ``TreeEnsemble``."""
    weights = fitted.treeWeights

    def compute_log_odds(tree_id: int, leaf: Row) -> float:
        # MLlib's margin is half the log-odds.
        return round(2 * weights[tree_id] * leaf.prediction / _LEAF_STEP) * _LEAF_STEP

    return TreeEnsemble(
        tuple(features), read_trees(spark, fitted, compute_log_odds, min_split_gain)
    )
