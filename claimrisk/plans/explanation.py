"""Jobs that explain provider scores through feature contributions and feature importance.

The saved model is loaded from ``model_dir``, which defaults to ``data_dir``. If ``table_path`` is set, features are
read from it instead of computed from the raw claims. Contributions are in log-odds of fraud unless stated otherwise.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import aggregate, project
from claimrisk.models import permutation, shapley
from claimrisk.models.forest import Forest
from claimrisk.models.logistic import explain_logistic, fit_logistic
from claimrisk.models.trees import TreeEnsemble, score
from claimrisk.operators import explanations
from claimrisk.plans.datasets import (
    load_training_table_and_model,
    training_table,
    load_scoring_table_and_model,
)
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.session import repartition_if_small, repartition_across_cores
from claimrisk.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the audit table of exact SHAP values and the top reason for each labelled provider's score."""
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    log.info("Contributions start from a base value of %.6f", shapley.base_value(model))
    scored = score(table, model)
    return explanations.build_audit_table(
        shapley.explain_trees(scored, model), model.features
    )


def tree_contributions(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute exact SHAP values for a saved tree model of any depth, one row per labelled provider and feature."""
    return contributions_by_feature(
        *load_training_table_and_model(spark, data_dir, table_path, model_dir)
    )


def contributions_by_feature(
    table: DataFrame, model: TreeEnsemble | Forest
) -> DataFrame:
    """Return the ``contribution``, ``base_value`` and ``margin`` for each ``Provider`` and ``feature``.

    A provider's contributions plus the base value equal its margin. The margin is the sum of the predicted leaf values,
    which is a probability for a forest.
    """
    explained = shapley.explain_trees(
        repartition_across_cores(table, "Provider"), model
    )
    scored = score(explained, TreeEnsemble(model.features, model.trees))
    contributions = explanations.unpivot_contributions(
        scored, model.features, ["Provider", "base_value", "margin"]
    )
    return contributions.select(
        "Provider", "feature", "contribution", "base_value", "margin"
    )


def shap_importance(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    count: int = 15,
) -> DataFrame:
    """Return the top ``count`` features by SHAP importance across the labelled providers."""
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    explained = shapley.explain_trees(table, model)
    return explanations.compute_feature_importance(explained, model.features, count)


def feature_interactions(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank main effects and pairwise interactions by mean absolute contribution across the labelled providers.

    Rows where ``other_feature`` equals ``feature`` are main effects. Pairs that share no tree path are omitted.
    """
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    explained = shapley.explain_interactions(
        repartition_across_cores(table, "Provider"), model
    )
    importance = explanations.compute_interaction_importance(
        explained, _named_terms(model)
    )
    return importance.orderBy(
        importance.mean_abs_contribution.desc(), "feature", "other_feature"
    )


def pair_contributions(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    """Compute SHAP interaction values for each flagged unlabelled provider, or for the given ``provider``.

    This reveals flags driven by a combination of features, such as long stays with high payments. The terms match
    ``feature_interactions``. Together with ``base_value`` they sum to the margin, or to the probability for a forest.
    """
    table, model = load_scoring_table_and_model(spark, data_dir, table_path, model_dir)
    selected_providers = (
        table.filter(table.Provider == provider)
        if provider
        else score(table, model).filter("prediction = 1")
    )
    explained = shapley.explain_interactions(
        repartition_across_cores(selected_providers, "Provider"), model
    )
    interactions = explanations.explode_interactions(
        explained, _named_terms(model), ["Provider", "base_value"]
    )
    return interactions.select(
        "Provider", "feature", "other_feature", "contribution", "base_value"
    )


def _named_terms(model: TreeEnsemble | Forest) -> list[tuple[str, str]]:
    return [
        (model.features[i], model.features[j])
        for i, j in shapley.interaction_terms(model)
    ]


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    shuffles: int = 5,
) -> DataFrame:
    """Measure the drop in ROC AUC when each feature is permuted across the labelled providers, for any model type."""
    return permutation.compute_permutation_auc(
        *load_training_table_and_model(spark, data_dir, table_path, model_dir), shuffles
    )


def shap_summary(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    count: int = 15,
) -> DataFrame:
    """Return SHAP summary plot data: each labelled provider's value and contribution for the top ``count`` features."""
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    explained = checkpoint(shapley.explain_trees(table, model))
    return explanations.summary(explained, model.features, count)


def shap_waterfall(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    """Return the waterfall from base value to score for each flagged unlabelled provider, or the given ``provider``."""
    table, model = load_scoring_table_and_model(spark, data_dir, table_path, model_dir)
    selected_providers = (
        table.filter(table.Provider == provider)
        if provider
        else score(table, model).filter("prediction = 1")
    )
    return explanations.build_waterfall(
        shapley.explain_trees(selected_providers, model), model.features
    )


def top_reason_counts(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Count how often each feature is the top reason for a score, among flagged and unflagged unlabelled providers."""
    table, model = load_scoring_table_and_model(spark, data_dir, table_path, model_dir)
    explained = shapley.explain_trees(score(table, model), model)
    reasons = project(
        explanations.with_top_reason(explained, model.features),
        "top_reason",
        "probability",
        predictions="prediction",
        towards_fraud="contribution > 0",
    )
    group_keys = ["predictions", "top_reason", "towards_fraud"]
    return aggregate(
        reasons,
        group_keys,
        provider_count="count(*)",
        mean_probability="avg(probability)",
    )


def misclassified_providers(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return false negatives and false positives among labelled providers, each with its top contributing feature."""
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    misclassified = score(table, model).filter("prediction != label")
    return project(
        explanations.with_top_reason(
            shapley.explain_trees(misclassified, model), model.features
        ),
        "Provider",
        error_kind="if(label = 1, 'missed', 'false_alarm')",
        probability="probability",
        top_reason="top_reason",
        contribution="contribution",
    )


def linear_contributions(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Fit a logistic regression on all labelled providers and return log-odds contributions by provider and feature."""
    table = checkpoint(training_table(spark, data_dir, table_path))
    explained = explain_logistic(table, fit_logistic(table))
    contributions = explanations.unpivot_contributions(
        explained, FEATURE_NAMES, ["Provider", "base_value"]
    )
    return contributions.selectExpr(
        "Provider",
        "feature",
        "feature_value AS scaled_value",
        "contribution",
        "base_value",
    )


def model_agnostic_contributions(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    background_size: int = 100,
) -> DataFrame:
    """Estimate each feature's contribution to each labelled provider's *probability*, for any model type.

    Returns one row per provider and feature. ``base_value`` is the mean probability of the background sample. Adding
    a provider's contributions to it gives that provider's ``probability``.
    """
    table, model = load_training_table_and_model(spark, data_dir, table_path, model_dir)
    scored = checkpoint(score(table, model))
    background = shapley.sample_background(scored, model.features, background_size)
    explained = shapley.explain_predictions(
        repartition_if_small(scored), model.probabilities, model.features, background
    )
    contributions = explanations.unpivot_contributions(
        explained, model.features, ["Provider", "base_value", "probability"]
    )
    return contributions.select(
        "Provider",
        "feature",
        "feature_value",
        "contribution",
        "base_value",
        "probability",
    )
