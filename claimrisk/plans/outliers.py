"""Outlier detection for providers and claims using an isolation forest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimrisk.models.isolation import INLIER, fit_isolation_forest, flag_outliers
from claimrisk.operators.prepare import prepare_prefixed_claims
from claimrisk.plans.datasets import training_table
from claimrisk.schemas import FEATURE_NAMES, INPATIENT, LABEL
from claimrisk.session import repartition_if_small
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)

CLAIM_NUMERIC_COLUMNS = (
    "IP_InscClaimAmtReimbursed",
    "IP_DeductibleAmtPaid",
    "IP_Number_of_Days_in_Hospital",
    "IP_Claim_Days",
    "IP_Unique_Disease_Count",
    "IP_Unique_Treatment_Count",
)


def mark_provider_outliers(table: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``verdict`` to training rows.

    The label is included as a feature because it can also be anomalous.
    """
    scored_df = flag_outliers(
        table, fit_isolation_forest(table, [*FEATURE_NAMES, "label"], key="Provider")
    )
    row_counts = scored_df.selectExpr(
        "count(*)", f"count_if(verdict = {INLIER})"
    ).first()
    log.info("Rows before outlier removal: %d; after: %d", *row_counts)
    return scored_df


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the training table without the most anomalous 0.5% of rows, and return every provider's ``verdict``."""
    scored_df = mark_provider_outliers(
        checkpoint(training_table(spark, data_dir, table_path))
    )
    inliers = scored_df.filter(f"verdict = {INLIER}").selectExpr(
        "Provider", f"label AS {LABEL}", *FEATURE_NAMES
    )
    write_parquet(
        inliers,
        resolve_output_folder(spark, output_dir, "training-table-without-outliers"),
    )
    return scored_df.select("Provider", "label", "anomaly_score", "verdict")


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared inpatient claims with anomaly scores. The most anomalous 0.5% have ``verdict`` -1."""
    prepared_claims = prepare_prefixed_claims(
        Inputs.labelled(spark, data_dir)[INPATIENT], INPATIENT
    )
    claims = checkpoint(repartition_if_small(prepared_claims))
    return flag_outliers(claims, fit_isolation_forest(claims, CLAIM_NUMERIC_COLUMNS))
