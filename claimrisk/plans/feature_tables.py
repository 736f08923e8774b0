"""Build feature tables with one row per provider from raw claims.

Jobs that write a table validate their inputs first and write nothing if any is missing or empty. ``date_formats`` lists
the Spark datetime patterns accepted for claim dates.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import (
    aggregate,
    explode_features,
    to_double_array,
    with_columns,
    quoted,
    union_with_source,
)
from claimrisk.functions.values import ISO_DATE_FORMATS
from claimrisk.models.scaling import RangeScaler
from claimrisk.models.storage import load_feature_names
from claimrisk.operators import features
from claimrisk.operators.accounting import (
    DATE_COLUMNS,
    build_features_with_audit_counts,
    prepare_claims_with_audit_counts,
)
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.plans.datasets import scoring_table, training_table
from claimrisk.plans.input_checks import (
    report_size,
    report_unparseable_dates,
    require_rows,
)
from claimrisk.schemas import (
    BENEFICIARY_FEATURES,
    CLAIM_SCHEMAS,
    FEATURE_NAMES,
    INPATIENT,
    INPATIENT_FEATURES,
    INPUT_SCHEMAS,
    OUTPATIENT,
    OUTPATIENT_FEATURES,
)
from claimrisk.session import run_in_parallel
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.outputs import write_csv
from claimrisk.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    temporary_tables,
)

log = logging.getLogger(__name__)

EXTRACT_DATE_FORMATS = (
    *ISO_DATE_FORMATS,
    "MM/dd/yyyy",
    "dd.MM.yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm:ss",
)


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Write the training table as CSV, with a 0/1 label and 34 features per labelled provider."""
    output_path = resolve_output_folder(spark, output_dir, "training-table")
    return _build_and_write_table(
        Inputs.labelled(spark, data_dir), output_path, date_formats, for_training=True
    ).drop("_account")


def training_table_from_paths(
    spark: SparkSession,
    providers: str,
    inpatient: str,
    outpatient: str,
    beneficiaries: str,
    output_dir: str,
    date_formats: Sequence[str] = EXTRACT_DATE_FORMATS,
) -> DataFrame:
    """Write a training table from the external extracts at the given paths, and return it with date parsing counts.

    For each provider, ``converted_dates`` counts dates in any format but the first, and ``unreadable_dates`` counts
    parse failures. For dates with a time component, durations are measured in whole elapsed days.
    """
    inputs = Inputs(
        spark,
        dict(zip(INPUT_SCHEMAS, (providers, inpatient, outpatient, beneficiaries))),
    )
    return with_columns(
        _build_and_write_table(inputs, output_dir, date_formats, for_training=True),
        converted_dates=" + ".join(
            f"_account.{claim_type}_converted" for claim_type in CLAIM_SCHEMAS
        ),
        unreadable_dates=" + ".join(
            f"_account.{claim_type}_unreadable_{date_column}"
            for claim_type, date_column in DATE_COLUMNS
        ),
    ).drop("_account")


def onboard_claim_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = EXTRACT_DATE_FORMATS,
) -> DataFrame:
    """Run ``training_table_from_paths`` on extracts stored in ``data_dir`` under the standard table names."""
    input_paths = Inputs.labelled(spark, data_dir).paths
    output_path = resolve_output_folder(spark, output_dir, "training-table")
    return training_table_from_paths(
        spark, **input_paths, output_dir=output_path, date_formats=date_formats
    )


def model_input_from_paths(
    spark: SparkSession,
    providers: str,
    inpatient: str,
    outpatient: str,
    beneficiaries: str,
    output_dir: str,
    row_limit: int | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Write the provider list and its 34 features as CSV, given four input paths. Any label remains a string."""
    inputs = Inputs(
        spark,
        dict(zip(INPUT_SCHEMAS, (providers, inpatient, outpatient, beneficiaries))),
        row_limit,
    )
    return _build_and_write_table(inputs, output_dir, date_formats).drop("_account")


def prepare_model_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Write the labelled providers' features as CSV, computed as for scoring and with the label left as a string."""
    inputs = Inputs.labelled(spark, data_dir, row_limit)
    return _build_and_write_table(
        inputs, resolve_output_folder(spark, output_dir, "model-input"), date_formats
    ).drop("_account")


def build_scoring_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Write the unlabelled providers' features as CSV, ready for scoring."""
    inputs = Inputs.unlabelled(spark, data_dir, row_limit)
    return _build_and_write_table(
        inputs, resolve_output_folder(spark, output_dir, "scoring-table"), date_formats
    ).drop("_account")


def _build_and_write_table(
    inputs: Inputs,
    output_path: str,
    date_formats: Sequence[str],
    for_training: bool = False,
) -> DataFrame:
    """Validate inputs, build features, log totals and write the table. Return it with ``_account`` audit counts."""
    require_rows(inputs)
    providers, claims, beneficiaries = inputs.year()
    listed_providers = (
        features.encode_provider_labels(providers) if for_training else providers
    )
    prepared_claims, recoded_beneficiaries = prepare_claims_with_audit_counts(
        claims, date_formats
    ), recode_beneficiaries(beneficiaries, for_training)
    with temporary_tables(inputs.spark) as materialize:
        # The build scans its inputs column by column. Materialize only the required columns so CSV is parsed once.
        prepared_claims = (
            materialize(prepared_claims)
            if inputs.has_csv(*CLAIM_SCHEMAS)
            else prepared_claims
        )
        recoded_beneficiaries = (
            materialize(recoded_beneficiaries)
            if inputs.has_csv("beneficiaries")
            else recoded_beneficiaries
        )

        def build_features() -> DataFrame:
            return checkpoint(
                features.fill_nulls_with_zero(
                    build_features_with_audit_counts(
                        listed_providers, prepared_claims, recoded_beneficiaries
                    )
                )
            )

        provider_features, beneficiary_count = run_in_parallel(
            inputs.spark, [build_features, recoded_beneficiaries.count]
        )

    report_size(inputs, "beneficiaries", beneficiary_count)
    row_count = _report_audit_totals(inputs, provider_features)
    table = provider_features.filter("_account.listed = 1")
    write_csv(table.drop("_account"), output_path)
    log.info(
        "The feature table has %d rows, %d columns", row_count, len(table.columns) - 1
    )
    return table


def _report_audit_totals(inputs: Inputs, provider_features: DataFrame) -> int:
    """Log audit totals across all providers and return the provider list's row count. Raise if any feature is null."""
    has_null_feature = " OR ".join(f"{quoted(name)} IS NULL" for name in FEATURE_NAMES)
    sum_exprs = {
        name: f"sum(_account.{name})"
        for name in provider_features.schema["_account"].dataType.names
    }
    totals = aggregate(
        provider_features, incomplete=f"count_if({has_null_feature})", **sum_exprs
    ).first()

    record_counts = {
        claim_type: totals[f"{claim_type}_records"] for claim_type in CLAIM_SCHEMAS
    }
    for name, row_count in ({"providers": totals.listed} | record_counts).items():
        report_size(inputs, name, row_count)
    for claim_type, date_column in DATE_COLUMNS:
        report_unparseable_dates(
            claim_type, date_column, totals[f"{claim_type}_unreadable_{date_column}"]
        )
    log.info("Distinct providers: %d", totals.listed_first)
    log.info(
        "Provider-patient pairs: %d before and %d after removing repeats",
        sum(record_counts.values()),
        totals.ids_pairs,
    )
    if totals.incomplete:
        raise ValueError(
            f"Missing values remain in {totals.incomplete} rows of the feature table."
        )
    return totals.listed


def inpatient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inpatient volumes, mean amounts, and modal durations and code counts for each listed provider."""
    inputs = Inputs.labelled(spark, data_dir)
    listed_providers = inputs["providers"].select("Provider")
    return features.build_provider_features(
        inputs.claims(INPATIENT), INPATIENT_FEATURES, providers=listed_providers
    )


def outpatient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outpatient volumes, mean amounts, and modal duration and code counts per billing provider, listed or not."""
    return features.build_provider_features(
        Inputs.labelled(spark, data_dir).claims(OUTPATIENT), OUTPATIENT_FEATURES
    )


def beneficiary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient features per billing provider: patient count, conditions, coverage months and annual amounts."""
    inputs = Inputs.labelled(spark, data_dir)
    recoded_beneficiaries = recode_beneficiaries(inputs["beneficiaries"])
    return features.build_provider_features(
        inputs.claims(), BENEFICIARY_FEATURES, recoded_beneficiaries
    )


def align_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Align inpatient-only features to the saved model's inputs, returning one row per provider and model feature."""
    feature_names = load_feature_names(spark, model_dir or data_dir)
    aligned = features.align_to_features(
        inpatient_features(spark, data_dir), feature_names
    )
    return explode_features(
        aligned,
        ["Provider"],
        feature_names,
        feature_value=to_double_array(feature_names),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the training and scoring features using the labelled providers' ranges, without clipping."""
    labelled = checkpoint(training_table(spark, data_dir))
    combined = union_with_source(
        {"labelled": labelled, "scoring": scoring_table(spark, data_dir)}, "population"
    )
    scaled = (
        RangeScaler(inputCols=list(FEATURE_NAMES)).fit(labelled).transform(combined)
    )
    unpivoted = explode_features(
        scaled,
        ["population", "Provider"],
        FEATURE_NAMES,
        scaled_value=to_double_array(FEATURE_NAMES),
    )
    return unpivoted.drop("feature_pos")
