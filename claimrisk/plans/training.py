"""Train the classifiers on 80% of the labelled providers and evaluate them on the rest.

With ``table_path``, labels and features come from a stored training table instead of the raw claims. Each ``train_``
job returns predictions for all providers, and writes its ``model`` and evaluation results (see ``write_evaluation``) to
subfolders of ``output_dir``.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import (
    with_columns,
    project,
    create_small_dataframe,
    union_with_source,
)
from claimrisk.models import logistic
from claimrisk.models.batches import apply_scalar_udf
from claimrisk.models.boosting import (
    REGULARIZED,
    WEIGHTED,
    BoostingSettings,
    fit_boosting,
)
from claimrisk.models.forest import Forest, fit_random_forest
from claimrisk.models.isolation import OUTLIER
from claimrisk.models.shapley import explain_trees
from claimrisk.models.storage import Model, load_model, save_model
from claimrisk.models.trees import score, with_model_inputs
from claimrisk.operators import metrics, splits
from claimrisk.operators.explanations import with_top_reason
from claimrisk.operators.prepare import provider_labels
from claimrisk.plans.datasets import scoring_table, load_split_table, training_table
from claimrisk.plans.outliers import mark_provider_outliers
from claimrisk.schemas import FEATURE_NAMES, LABEL
from claimrisk.session import run_in_parallel
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("Provider", "label", "split", "probability", "prediction")
_TRAIN = "split = 'train'"
_TEST = "split = 'test'"


def split_training_table(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``train`` and ``test`` sets stratified by fraud label, and return each provider's split assignment."""
    table = load_split_table(spark, data_dir, table_path)
    negatives, positives = splits.count_labels(table)
    test_negatives, test_positives = splits.allocate_test_counts((negatives, positives))
    for label, count, n_test in (
        (0, negatives, test_negatives),
        (1, positives, test_positives),
    ):
        log.info(
            "Label %d: %d providers, %d to train on and %d to test on",
            label,
            count,
            count - n_test,
            n_test,
        )
    columns = ["Provider", f"label AS {LABEL}", *FEATURE_NAMES]
    split_dfs = {
        "train": table.filter(_TRAIN).selectExpr(*columns),
        "test": table.filter(_TEST).selectExpr(*columns),
    }
    _write_tables(resolve_output_folder(spark, output_dir, "split"), **split_dfs)
    return table.select("Provider", "label", "split")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance overall and per split, before and after class weighting."""
    labels = provider_labels(Inputs.labelled(spark, data_dir)["providers"])
    return splits.class_balance(labels, WEIGHTED.class_weights)


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop training outliers, scale features, fit and evaluate logistic regression, and write its ``coefficients``."""
    folder = resolve_output_folder(spark, output_dir, "logistic")
    model, scored = _fit_logistic_without_outliers(
        load_split_table(spark, data_dir, table_path)
    )
    predictions = checkpoint(
        scored.select(
            "Provider", "label", "split", "outlier", "probability", "prediction"
        )
    )
    save_model(spark, model, f"{folder}/model")
    coefficients = logistic.rank_coefficients(spark, model)
    write_evaluation(
        predictions.filter("NOT outlier"), folder, coefficients=coefficients
    )
    return predictions


def _fit_logistic_without_outliers(
    table: DataFrame,
) -> tuple[logistic.LogisticModel, DataFrame]:
    train_df = project(
        mark_provider_outliers(table.filter(_TRAIN)),
        *table.columns,
        outlier=f"verdict = {OUTLIER}",
    )
    model = logistic.fit_logistic(train_df.filter("NOT outlier"))
    return model, score(
        train_df.unionByName(with_columns(table.filter(_TEST), outlier="false")), model
    )


def train_weighted_boosting(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and evaluate the class-weighted boosted trees, which favour recall. Scoring jobs can load the ``model``."""
    folder = resolve_output_folder(spark, output_dir, "weighted-boosting")
    return _train_boosting(
        load_split_table(spark, data_dir, table_path), WEIGHTED, folder
    )


def train_regularized_boosting(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and evaluate unweighted boosted trees with a minimum split gain."""
    folder = resolve_output_folder(spark, output_dir, "regularized-boosting")
    return _train_boosting(
        load_split_table(spark, data_dir, table_path), REGULARIZED, folder
    )


def _train_boosting(
    table: DataFrame, settings: BoostingSettings, folder: str
) -> DataFrame:
    model = fit_boosting(table.filter(_TRAIN), settings)
    _require_same_features(table.filter(_TEST), model.features)
    save_model(table.sparkSession, model, f"{folder}/model")
    predictions = checkpoint(score(table, model).select(*_PREDICTION_COLUMNS))
    write_evaluation(predictions, folder)
    return predictions


def _require_same_features(test: DataFrame, train_features: Sequence[str]) -> None:
    """Raise if test and training features differ. Scoring treats missing features as 0, silently skewing metrics."""
    test_features = [name for name in test.columns if name in train_features]
    if test_features != list(train_features):
        raise ValueError(
            f"The test features {test_features} differ from the training features {list(train_features)}."
        )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and evaluate a random forest."""
    folder = resolve_output_folder(spark, output_dir, "random-forest")
    table = load_split_table(spark, data_dir, table_path)
    model = fit_random_forest(table.filter(_TRAIN))
    save_model(spark, model, f"{folder}/model")
    predictions = checkpoint(score(table, model).select(*_PREDICTION_COLUMNS))
    write_evaluation(predictions, folder)
    return predictions


def explain_saved_forest(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute a saved forest's exact Shapley values for each labelled provider, on the *probability* scale.

    Without ``model_dir``, a forest is first fitted as in ``train_random_forest`` and saved in ``output_dir``.
    """
    table = load_split_table(spark, data_dir, table_path)
    if not model_dir:
        model_dir = f"{resolve_output_folder(spark, output_dir, 'random-forest')}/model"
        save_model(spark, fit_random_forest(table.filter(_TRAIN)), model_dir)
    forest = load_model(spark, model_dir)
    if not isinstance(forest, Forest):
        raise ValueError(f"The model in {model_dir} is no random forest.")
    explained = with_top_reason(
        explain_trees(score(table, forest), forest), forest.features
    )
    return explained.select(
        "Provider",
        "label",
        "split",
        "probability",
        "base_value",
        "contributions",
        "top_reason",
    )


def model_consensus(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    scoring_path: str | None = None,
    logistic_dir: str | None = None,
    forest_dir: str | None = None,
    boosting_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled providers with saved logistic, forest and boosted models, and count the votes for fraud.

    Any model whose folder is not given is first fitted as in its training job, and saved in ``output_dir``.
    """
    trainers: dict[str, Callable[[DataFrame], Model]] = {
        "logistic": lambda table: _fit_logistic_without_outliers(table)[0],
        "forest": lambda table: fit_random_forest(table.filter(_TRAIN)),
        "boosting": lambda table: fit_boosting(table.filter(_TRAIN), WEIGHTED),
    }
    model_dirs = dict(zip(trainers, (logistic_dir, forest_dir, boosting_dir)))
    if unfitted := [name for name, model_dir in model_dirs.items() if not model_dir]:
        labelled = load_split_table(spark, data_dir, table_path)
        base_dir = resolve_output_folder(spark, output_dir, "consensus")
        for name, model in zip(
            unfitted,
            run_in_parallel(
                spark, [partial(trainers[name], labelled) for name in unfitted]
            ),
        ):
            model_dirs[name] = f"{base_dir}/{name}"
            save_model(spark, model, model_dirs[name])

    scored = scoring_table(spark, data_dir, scoring_path)
    columns = [f"{name}_probability" for name in model_dirs]
    for column, model_dir in zip(columns, model_dirs.values()):
        model = load_model(spark, model_dir)
        probability = apply_scalar_udf(model.probabilities, model.features)
        scored = with_model_inputs(scored, model).withColumn(column, probability)
    votes_df = project(
        scored,
        "Provider",
        *columns,
        votes=" + ".join(f"int({column} > 0.5)" for column in columns),
    )
    return with_columns(votes_df, disputed=f"votes NOT IN (0, {len(columns)})")


def compare_models(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Compare the logistic and both boosted models on one split: test errors, accuracy, overfitting gap and AUCs."""
    table = load_split_table(spark, data_dir, table_path)

    def fit_predict_logistic() -> DataFrame:
        return (
            _fit_logistic_without_outliers(table)[1]
            .filter("NOT outlier")
            .select(*_PREDICTION_COLUMNS)
        )

    def fit_predict_boosting(settings: BoostingSettings) -> DataFrame:
        return score(table, fit_boosting(table.filter(_TRAIN), settings)).select(
            *_PREDICTION_COLUMNS
        )

    pipelines = {
        "logistic": fit_predict_logistic,
        "weighted_boosting": partial(fit_predict_boosting, WEIGHTED),
        "regularized_boosting": partial(fit_predict_boosting, REGULARIZED),
    }
    scored = union_with_source(
        dict(zip(pipelines, run_in_parallel(spark, pipelines.values()))), "model_name"
    )
    return metrics.holdout_summary(checkpoint(scored), ["model_name"])


def logistic_coefficients(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Fit a logistic model on all labelled providers and rank the features by coefficient magnitude."""
    model = logistic.fit_logistic(
        checkpoint(training_table(spark, data_dir, table_path))
    )
    return logistic.rank_coefficients(spark, model)


def sparse_logistic_coefficients(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Select features with a class-weighted, L1-penalised logistic model. Unselected features have coefficient 0."""
    model = logistic.fit_logistic(
        checkpoint(training_table(spark, data_dir, table_path)), logistic.SPARSE
    )
    terms = logistic.coefficients(model) | {"intercept": model.intercept}
    rows = [
        (term, coefficient, coefficient != 0) for term, coefficient in terms.items()
    ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, selected boolean"
    )


def write_evaluation(
    predictions: DataFrame, folder: str, **extra_tables: DataFrame
) -> None:
    """Write the test results as Parquet tables in ``folder``, and log the summary and classification report.

    Writes ``summary`` (confusion matrix, train and test accuracy, their gap and the AUCs), ``classification_report``,
    ``roc_curve``, ``pr_curve`` and any ``extra_tables``. The 'train' split must match the rows the model was fitted on.
    """
    test = predictions.filter(_TEST)
    counts = metrics.threshold_counts(test, "probability")
    reports = {
        "summary": metrics.holdout_summary(predictions, test_counts=counts),
        "classification_report": metrics.classification_report(test),
    }
    paths = _write_tables(
        folder,
        **reports,
        roc_curve=metrics.roc_curve(counts),
        pr_curve=metrics.pr_curve(counts),
        **extra_tables,
    )
    for name, report in reports.items():
        for row in (
            report.sparkSession.read.schema(report.schema)
            .parquet(paths[name])
            .collect()
        ):
            log.info("Test %s: %s", name, row.asDict())


def _write_tables(folder: str, **tables: DataFrame) -> dict[str, str]:
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_parquet, table, f"{folder}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, writes)))
