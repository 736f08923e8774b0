"""Data quality reports for the labelled inputs. Review them before relying on a model trained on that data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.recodes import CONDITION_CODES, LABEL_CODES, RENAL_CODES
from claimrisk.functions.sql import project, union_with_source, union_all
from claimrisk.functions.values import parse_iso_date
from claimrisk.operators import quality
from claimrisk.operators.features import build_training_input_with_nulls
from claimrisk.operators.ordering import head_and_tail
from claimrisk.schemas import (
    CLAIM_SCHEMAS,
    CONDITIONS,
    FEATURE_NAMES,
    INPATIENT,
    LABEL,
    OUTPATIENT,
    RENAL,
)
from claimrisk.session import run_in_parallel
from claimrisk.sources.inputs import Inputs

_KEY_COLUMNS = {
    "providers": "Provider",
    INPATIENT: "ClaimID",
    OUTPATIENT: "ClaimID",
    "beneficiaries": "BeneID",
}


def claims_head_tail(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first and last outpatient claims by start date, for spot-checking a load."""
    claims = Inputs.labelled(spark, data_dir)[OUTPATIENT]
    parsed_df = claims.selectExpr(
        f"{parse_iso_date('ClaimStartDt')} AS start_date",
        "ClaimID",
        "Provider",
        "BeneID",
    )
    return head_and_tail(
        parsed_df.filter("start_date IS NOT NULL"), parsed_df.columns, size
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct rows and distinct keys of each input and of the provider-patient pairs."""
    inputs = Inputs.labelled(spark, data_dir)
    tables = inputs.tables()
    tasks = {
        name: partial(quality.profile, tables[name], key, mostly_unique=True)
        for name, key in _KEY_COLUMNS.items()
    }
    tasks["claim_pairs"] = partial(
        quality.profile, project(inputs.claims(), "Provider", "BeneID"), "Provider"
    )
    return union_with_source(
        dict(zip(tasks, run_in_parallel(spark, tasks.values()))), "table_name"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the four inputs, with a total per table."""
    tables = Inputs.labelled(spark, data_dir).tables()
    return union_with_source(
        {name: quality.count_missing_values(table) for name, table in tables.items()},
        "table_name",
    )


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero-filled nulls and the actual zeros in each column of the training table."""
    training_df = build_training_input_with_nulls(
        *Inputs.labelled(spark, data_dir).year()
    )
    return quality.count_nulls_and_zeros(training_df, [LABEL, *FEATURE_NAMES])


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, valid and unparseable values in each claim date column."""
    return quality.count_date_parse_failures(
        Inputs.labelled(spark, data_dir).tables(*CLAIM_SCHEMAS)
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped label and disease codes, which recoding would otherwise handle silently."""
    inputs = Inputs.labelled(spark, data_dir)
    disease_codes = {RENAL: RENAL_CODES, **dict.fromkeys(CONDITIONS, CONDITION_CODES)}
    unmapped_labels = quality.count_unknown_codes(
        inputs["providers"], {LABEL: LABEL_CODES}
    )
    return unmapped_labels.union(
        quality.count_unknown_codes(inputs["beneficiaries"], disease_codes)
    )


def unmatched_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider and patient keys in claims that are missing from the dimension tables, with the claim amounts."""
    inputs = Inputs.labelled(spark, data_dir)
    claims = inputs.claims()
    dimensions = inputs.tables("providers", "beneficiaries")
    return union_all(
        quality.find_unmatched_keys(claims, df, _KEY_COLUMNS[name])
        for name, df in dimensions.items()
    )


def repeated_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims. Each duplicate counts towards its provider's means and modes."""
    return quality.find_duplicate_claims(Inputs.labelled(spark, data_dir).claims())


def provider_beneficiary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider-patient pairs in both claim tables, and whether each patient is in the beneficiary table."""
    inputs = Inputs.labelled(spark, data_dir)
    return quality.get_provider_patient_pairs(inputs.claims(), inputs["beneficiaries"])
