"""Fraud indicators that need no model: rule-based billing checks and provider network analysis."""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.operators import billing_patterns, networks
from claimrisk.operators.prepare import provider_labels
from claimrisk.schemas import INPATIENT, OUTPATIENT
from claimrisk.sources.inputs import Inputs


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits billed under multiple claim IDs, matching on patient, date and first diagnosis."""
    return billing_patterns.find_double_billed_visits(
        Inputs.labelled(spark, data_dir).claims()
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients billed for two overlapping inpatient stays."""
    return billing_patterns.overlapping_stays(
        Inputs.labelled(spark, data_dir)[INPATIENT]
    )


def visits_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outpatient visits billed for a day that the patient spent entirely in hospital."""
    inputs = Inputs.labelled(spark, data_dir)
    return billing_patterns.visits_during_stays(inputs[OUTPATIENT], inputs[INPATIENT])


def claims_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that start after the patient's date of death, when no service could have been rendered."""
    inputs = Inputs.labelled(spark, data_dir)
    return billing_patterns.claims_after_death(inputs.claims(), inputs["beneficiaries"])


def billing_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's inpatient payments with those of other providers for the same payment groups."""
    return billing_patterns.billing_against_peers(
        Inputs.labelled(spark, data_dir)[INPATIENT]
    )


def billing_spikes(
    spark: SparkSession, data_dir: str, factor: float = 5.0, min_history: int = 3
) -> DataFrame:
    """Find monthly payment spikes relative to each provider's own history, which a yearly mean would hide."""
    return billing_patterns.billing_spikes(
        Inputs.labelled(spark, data_dir).claims(), factor, min_history
    )


def shared_patient_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find pairs of providers with at least ``min_shared`` patients in common."""
    return networks.shared_patient_pairs(
        Inputs.labelled(spark, data_dir).claims(), min_shared
    )


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of providers connected by shared attending physicians, with the known fraud cases in each."""
    inputs = Inputs.labelled(spark, data_dir)
    return networks.find_physician_networks(
        provider_labels(inputs["providers"]), inputs.claims()
    )


def propagate_fraud_risk(
    spark: SparkSession, data_dir: str, steps: int = 10, label_weight: float = 0.15
) -> DataFrame:
    """Propagate fraud labels over the shared-patient graph to score providers by proximity to known fraud."""
    inputs = Inputs.labelled(spark, data_dir)
    return networks.propagate_risk(
        provider_labels(inputs["providers"]), inputs.claims(), steps, label_weight
    )
