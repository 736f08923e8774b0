"""Apply the saved model to the unlabelled providers.

The model is loaded from ``model_dir``, which defaults to ``data_dir``. If ``table_path`` is set, features are read from
a saved scoring table instead of being computed from the raw claims.
"""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import project, union_with_source
from claimrisk.functions.values import quarter_end
from claimrisk.models.calibration import CURVE_SCHEMA, calibrate, fit_calibration_curve
from claimrisk.models.shapley import explain_trees
from claimrisk.models.storage import load_model
from claimrisk.models.trees import score
from claimrisk.operators import explanations, investigation
from claimrisk.operators.features import (
    build_feature_history,
    fill_nulls_with_zero,
    collect_period_ends,
    build_provider_features,
)
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.plans.datasets import (
    load_training_table_and_model,
    scoring_table,
    load_scoring_table_and_model,
)
from claimrisk.schemas import FEATURES
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.tables import read_table
from claimrisk.sources.workspace import resolve_output_folder, stage

_REASON_COLUMNS = ("reason_1", "reason_2", "reason_3")


def score_providers(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a fraud flag and probability for every unlabelled provider."""
    features_df, model = load_scoring_table_and_model(
        spark, data_dir, table_path, model_dir
    )
    return investigation.published_scores(score(features_df, model))


def top_suspicious_providers(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    count: int = 100,
) -> DataFrame:
    """Return the top ``count`` flagged providers by fraud probability."""
    return investigation.most_suspicious(
        score_providers(spark, data_dir, table_path, model_dir), count
    )


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
    training_path: str | None = None,
    output_dir: str | None = None,
    curve_path: str | None = None,
) -> DataFrame:
    """Calibrate the model's overestimated probabilities for both labelled and unlabelled providers.

    The calibration curve is fitted to the labelled providers' fraud rates and written to ``output_dir``. Pass a saved
    curve as ``curve_path`` to calibrate only the unlabelled providers, which requires no labels.
    """
    if curve_path:
        features_df, model = load_scoring_table_and_model(
            spark, data_dir, table_path, model_dir
        )
        populations = {}
    else:
        labelled_df, model = load_training_table_and_model(
            spark, data_dir, training_path, model_dir
        )
        features_df = scoring_table(spark, data_dir, table_path)
        populations = {
            "labelled": stage(
                score(labelled_df, model).select("Provider", "label", "probability")
            )
        }
        curve_path = write_parquet(
            fit_calibration_curve(populations["labelled"]),
            resolve_output_folder(spark, output_dir, "calibration"),
        )
    populations["scoring"] = project(
        score(features_df, model),
        "Provider",
        label="int(NULL)",
        probability="probability",
    )
    return calibrate(
        union_with_source(populations, "population"),
        read_table(spark, curve_path, CURVE_SCHEMA),
    )


def investigation_worklist(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the flagged providers ranked by risk, with their total reimbursement and top three reasons."""
    features_df, model = load_scoring_table_and_model(
        spark, data_dir, table_path, model_dir
    )
    flagged = score(features_df, model).filter("prediction = 1")
    explained_df = explanations.with_fraud_reasons(
        explain_trees(flagged, model), model.features, _REASON_COLUMNS
    )
    scores = investigation.published_scores(explained_df, *_REASON_COLUMNS)
    scores_with_totals = investigation.with_reimbursed(
        scores, Inputs.unlabelled(spark, data_dir).claims()
    )
    worklist = investigation.with_risk_rank(scores_with_totals).orderBy("risk_rank")
    return project(
        worklist,
        "Provider",
        "risk_rank",
        "Fraud_Probability",
        "reimbursed",
        *_REASON_COLUMNS
    )


def flagged_provider_claims(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return all claims of the flagged providers, ranked by descending amount within each provider."""
    flagged = investigation.flagged_providers(
        score_providers(spark, data_dir, table_path, model_dir)
    )
    return investigation.claims_by_amount(
        Inputs.unlabelled(spark, data_dir).claims(), flagged
    )


def flagged_physicians(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Find attending physicians who appear on claims of two or more flagged providers and may link their cases."""
    scores = score_providers(spark, data_dir, table_path, model_dir)
    exposure = investigation.physician_exposure(
        Inputs.unlabelled(spark, data_dir).claims(), scores
    )
    return exposure.filter("flagged_count > 1")


def recode_sensitive_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find providers whose score depends on unmapped disease codes, which training ignores but scoring sums as numbers.

    ``strict_probability`` is the score with those codes ignored; ``flag_changes`` is true if that flips the prediction.
    """
    providers, claims, beneficiaries = Inputs.unlabelled(spark, data_dir).year()
    model = load_model(spark, model_dir or data_dir)

    def compute_scores(strict: bool) -> DataFrame:
        recoded = recode_beneficiaries(beneficiaries, strict)
        return score(
            fill_nulls_with_zero(
                build_provider_features(claims, FEATURES, recoded, providers)
            ),
            model,
        )

    strict_df = project(
        compute_scores(strict=True),
        "Provider",
        strict_probability="probability",
        strict_flag="prediction",
    )
    changed_df = (
        compute_scores(strict=False)
        .join(strict_df, "Provider")
        .filter("probability != strict_probability")
    )
    return project(
        changed_df,
        "Provider",
        "probability",
        "strict_probability",
        flag_changes="prediction != strict_flag",
    )


def quarterly_score_history(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each provider's point-in-time score at every quarter end, marking when it would first be flagged."""
    providers, claims, beneficiaries = Inputs.unlabelled(spark, data_dir).year()
    quarters = collect_period_ends(claims, quarter_end)
    history = build_feature_history(
        providers, claims, recode_beneficiaries(beneficiaries), quarter_end, quarters
    )
    return project(
        score(
            history.withColumnRenamed("as_of", "quarter_end"),
            load_model(spark, model_dir or data_dir),
        ),
        "Provider",
        "quarter_end",
        "probability",
        predictions="prediction",
        first_flag="prediction = 1 AND sum(prediction) OVER (PARTITION BY Provider ORDER BY quarter_end) = 1",
    )
