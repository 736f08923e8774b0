"""Model selection for boosted models: cross-validation and hyperparameter search on held-out providers."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import union_all
from claimrisk.models.batches import apply_scalar_udf
from claimrisk.models.boosting import BoostingSettings, boost, fit_boosting
from claimrisk.models.examples import prepare_training_set
from claimrisk.models.trees import score
from claimrisk.operators import metrics
from claimrisk.operators.splits import assign_folds
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.session import run_in_parallel
from claimrisk.sources.workspace import checkpoint


def cross_validate(
    df: DataFrame,
    settings: BoostingSettings,
    num_folds: int = 5,
    features: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Assign each row a stratified ``fold`` and add its out-of-fold scores."""
    folds_df = checkpoint(assign_folds(df, num_folds, settings.seed))

    def score_fold(fold: int) -> DataFrame:
        return score(
            folds_df.filter(f"fold = {fold}"),
            fit_boosting(folds_df.filter(f"fold != {fold}"), settings, features),
        )

    return union_all(
        run_in_parallel(
            df.sparkSession,
            [partial(score_fold, fold) for fold in range(1, num_folds + 1)],
        )
    )


def evaluate_candidates(
    train_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[BoostingSettings],
    features: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Return the validation ``roc_auc`` and ``pr_auc`` per ``candidate``, an index into ``candidates``.

    A smaller ensemble is a prefix of a larger one, so candidates that differ only in tree count share a single fit.
    """
    max_trees = max(settings.trees for settings in candidates)
    full_settings = [replace(settings, trees=max_trees) for settings in candidates]
    unique_settings = list(dict.fromkeys(full_settings))
    training_set = prepare_training_set(train_df, features)
    fit_tasks = [
        partial(boost, training_set, settings, features) for settings in unique_settings
    ]
    fitted = dict(
        zip(unique_settings, run_in_parallel(train_df.sparkSession, fit_tasks))
    )

    models = [
        fitted[full]._replace(trees=fitted[full].trees[: candidate.trees])
        for candidate, full in zip(candidates, full_settings)
    ]
    margins = F.array(*(apply_scalar_udf(model.margins, features) for model in models))
    scored_df = validation_df.select("label", margins.alias("margins"))
    exploded_df = scored_df.selectExpr(
        "label", "posexplode(margins) AS (candidate, margin)"
    )
    return metrics.compute_auc(
        metrics.threshold_counts(exploded_df, "margin", ["candidate"]), ["candidate"]
    )
