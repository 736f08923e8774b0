"""Exploratory analysis comparing the claims and features of fraudulent and non-fraudulent providers."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import claim_statistics, feature_statistics
from claimrisk.operators.joins import skew_join
from claimrisk.operators.prepare import provider_labels
from claimrisk.plans.datasets import scoring_table, training_table
from claimrisk.schemas import FEATURE_NAMES, INPATIENT, LABEL, OUTPATIENT
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.workspace import checkpoint

AMOUNT_BIN_WIDTHS = {INPATIENT: 1000, OUTPATIENT: 50}
AMOUNT_PER_MILLES = (250, 500, 750, 900, 990, 995)


def _load_labelled_claims(
    spark: SparkSession, data_dir: str, *claim_types: str
) -> DataFrame:
    inputs = Inputs.labelled(spark, data_dir)
    return skew_join(
        inputs.claims(*claim_types), provider_labels(inputs["providers"]), ["Provider"]
    )


def claim_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the reimbursed amount by claim type and fraud label."""
    return claim_statistics.amount_histogram(
        _load_labelled_claims(spark, data_dir), AMOUNT_BIN_WIDTHS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper-tail quantiles of the reimbursed amount by claim type and fraud label."""
    return claim_statistics.amount_quantiles(
        _load_labelled_claims(spark, data_dir), AMOUNT_PER_MILLES
    )


def hospital_stay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics by payment group and fraud label."""
    return claim_statistics.stay_statistics(
        _load_labelled_claims(spark, data_dir, INPATIENT)
    )


def diagnoses_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in each diagnosis's billing frequency for fraudulent versus non-fraudulent providers."""
    return claim_statistics.diagnosis_lift(_load_labelled_claims(spark, data_dir))


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claim and patient counts per provider, using bounded memory regardless of provider size."""
    return claim_statistics.estimated_volumes(Inputs.labelled(spark, data_dir).claims())


def features_by_label(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Compute each feature's mean and median by fraud label, and its univariate class separation."""
    return feature_statistics.compare_features_by_label(
        training_table(spark, data_dir, table_path), FEATURE_NAMES
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among all features and the fraud label."""
    table = checkpoint(
        training_table(spark, data_dir, table_path).withColumnRenamed("label", LABEL)
    )
    return feature_statistics.compute_correlations(table, [LABEL, *FEATURE_NAMES])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the labelled year and the scoring year. Review it before relying on scores."""
    return feature_statistics.compute_drift(
        training_table(spark, data_dir), scoring_table(spark, data_dir), FEATURE_NAMES
    )
