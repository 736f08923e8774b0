"""Model selection, retraining and promotion for the gradient-boosted trees."""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.scores import round_probability
from claimrisk.functions.sql import project, create_small_dataframe
from claimrisk.models import SEED, selection
from claimrisk.models.boosting import WEIGHTED, BoostingSettings, fit_boosting
from claimrisk.models.examples import UNWEIGHTED
from claimrisk.models.shapley import explain_trees
from claimrisk.models.storage import load_model, save_model
from claimrisk.models.trees import score
from claimrisk.operators import metrics
from claimrisk.operators.explanations import with_top_reason
from claimrisk.operators.splits import assign_split
from claimrisk.plans.datasets import scoring_table, load_split_table, training_table
from claimrisk.schemas import LABEL
from claimrisk.session import run_in_parallel
from claimrisk.sources.outputs import has_output, write_parquet
from claimrisk.sources.versions import list_committed_versions
from claimrisk.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

SEARCH_SPACE = tuple(
    replace(
        WEIGHTED,
        trees=trees,
        depth=depth,
        learning_rate=learning_rate,
        class_weights=class_weights,
    )
    for trees, depth, learning_rate, class_weights in itertools.product(
        (20, 40, 70), (3, 5), (0.05, 0.2), (WEIGHTED.class_weights, UNWEIGHTED)
    )
)

_SEARCH_DDL = """trees int, depth int, learning_rate double, other_weight double, fraud_weight double,
    validation_roc_auc double, validation_pr_auc double, chosen boolean, test_roc_auc double, test_pr_auc double"""
_DECISION = {
    "saved_auc": "double",
    "challenger_auc": "double",
    "standard_error": "double",
    "promoted": "boolean",
}


def cross_validate_boosting(
    spark: SparkSession, data_dir: str, table_path: str | None = None, folds: int = 5
) -> DataFrame:
    """Return each labelled provider's out-of-fold fraud probability from class-weighted boosted trees."""
    scored = selection.cross_validate(
        checkpoint(training_table(spark, data_dir, table_path)), WEIGHTED, folds
    )
    return scored.select("Provider", "label", "fold", "probability", "prediction")


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
    candidates: Sequence[BoostingSettings] = SEARCH_SPACE,
) -> DataFrame:
    """Run a hyperparameter search, save the refitted best candidate as ``model`` and return one row per candidate.

    Candidates are fitted on 80% of the training set and validated on the rest by PR AUC, which suits imbalanced
    classes better than ROC AUC. The ``chosen`` candidate is refitted on the full training set. Only that model is
    evaluated on the test set, so its test metrics are free of selection bias.
    """
    split_df = load_split_table(spark, data_dir, table_path)
    train_df = split_df.filter("split = 'train'").drop("split")
    tuning_df = assign_split(train_df, SEED + 1)
    auc_df = selection.evaluate_candidates(
        tuning_df.filter("split = 'train'"),
        tuning_df.filter("split = 'test'"),
        candidates,
    )
    results = sorted(auc_df.collect(), key=lambda result: result.candidate)
    best_idx = max(results, key=lambda result: result.pr_auc or 0).candidate
    log.info("Chose %s", candidates[best_idx])

    model = fit_boosting(train_df, candidates[best_idx])
    save_model(
        spark,
        model,
        f"{resolve_output_folder(spark, output_dir, 'tuned-boosting')}/model",
    )
    test_auc = metrics.compute_auc(
        metrics.threshold_counts(
            score(split_df.filter("split = 'test'"), model), "margin"
        )
    ).first()

    rows = []
    for settings, result in zip(candidates, results):
        hyperparams = (
            settings.trees,
            settings.depth,
            settings.learning_rate,
            *settings.class_weights,
        )
        outcome = (
            (True, test_auc.roc_auc, test_auc.pr_auc)
            if result.candidate == best_idx
            else (False, None, None)
        )
        rows.append((*hyperparams, result.roc_auc, result.pr_auc, *outcome))
    return create_small_dataframe(spark, rows, _SEARCH_DDL)


def challenge_saved_model(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    standard_errors: float = 1.96,
) -> DataFrame:
    """Train a class-weighted boosted challenger and promote it only if it significantly outperforms the saved model.

    Both models are evaluated on the same test set, which must also have been held out from the saved model. The
    challenger is ``promoted`` if its ROC AUC is higher by more than ``standard_errors`` standard errors of the paired
    difference; see ``metrics.compare_roc_auc``. Writes the ``decision`` table and the selected ``model``, for use by
    the scoring jobs, to ``output_dir``. Returns both margins for every labelled provider, with the decision columns.
    """
    df = load_split_table(spark, data_dir, table_path)
    saved_model = load_model(spark, model_dir or data_dir)
    challenger = fit_boosting(df.filter("split = 'train'"), WEIGHTED)
    for margin_col, model in {
        "saved_margin": saved_model,
        "challenger_margin": challenger,
    }.items():
        df = score(df, model).withColumnRenamed("margin", margin_col)
    margins = checkpoint(
        df.select("Provider", "label", "split", "saved_margin", "challenger_margin")
    )

    test_df = margins.filter("split = 'test'")
    saved_auc, challenger_auc, std_err = metrics.compare_roc_auc(
        test_df, "saved_margin", "challenger_margin"
    ).first()
    promoted = (
        std_err is not None and challenger_auc - saved_auc > standard_errors * std_err
    )
    decision = dict(zip(_DECISION, (saved_auc, challenger_auc, std_err, promoted)))
    log.info("Decision: %s", decision)

    folder = resolve_output_folder(spark, output_dir, "challenge")
    decision_columns = {
        name: F.lit(value).cast(_DECISION[name]) for name, value in decision.items()
    }
    # Write the decision first, so an interrupted run never leaves a published model without an audit record.
    write_parquet(
        spark.range(1, numPartitions=1).withColumns(decision_columns).drop("id"),
        f"{folder}/decision",
    )
    save_model(spark, challenger if promoted else saved_model, f"{folder}/model")
    return margins.withColumns(decision_columns)


def retrain_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all labelled data, save and reload the model, then score and explain the unlabelled providers.

    Starts from the raw tables and writes ``training_table``, ``scoring_table`` and ``model`` to ``output_dir``. A rerun
    on the same folder reuses completed outputs, so use a new folder to retrain from scratch.
    """
    folder = resolve_output_folder(spark, output_dir, "retraining")
    training_path = f"{folder}/training_table"
    scoring_path = f"{folder}/scoring_table"
    model_dir = f"{folder}/model"

    def train() -> None:
        if not list_committed_versions(spark, model_dir):
            fitted_model = fit_boosting(
                training_table(spark, data_dir, training_path), WEIGHTED
            )
            save_model(spark, fitted_model, model_dir)
            if load_model(spark, model_dir) != fitted_model:
                raise RuntimeError(
                    f"The model in {model_dir} differs from the one that was just saved there."
                )

    def prepare_scoring() -> None:
        if not has_output(spark, scoring_path):
            write_parquet(scoring_table(spark, data_dir), scoring_path)

    if not has_output(spark, training_path):
        write_parquet(
            training_table(spark, data_dir).withColumnRenamed("label", LABEL),
            training_path,
        )
    run_in_parallel(spark, [train, prepare_scoring])

    model = load_model(spark, model_dir)
    explained_df = explain_trees(
        score(scoring_table(spark, data_dir, scoring_path), model), model
    )
    return project(
        with_top_reason(explained_df, model.features),
        "Provider",
        "margin",
        predictions="prediction",
        Fraud_Probability=round_probability(),
        base_value="base_value",
        contributions="contributions",
        top_reason="top_reason",
    )
