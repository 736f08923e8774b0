"""Structured Streaming jobs that process claims incrementally.

Each job processes the data that has arrived since its last run and returns the stored table. Schedule it with a fixed
``output_dir``, which holds both the table and the streaming checkpoint, so an interrupted run resumes without losing or
duplicating rows. ``files_per_batch`` limits the size of a micro-batch.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import project
from claimrisk.models.storage import load_model
from claimrisk.models.trees import score
from claimrisk.operators.billing_patterns import compute_monthly_totals
from claimrisk.operators.claim_files import parse_records
from claimrisk.operators.features import fill_nulls_with_zero
from claimrisk.operators.investigation import flagged_providers, published_scores
from claimrisk.operators.joins import skew_join
from claimrisk.operators.merges import MergeRule, latest_row
from claimrisk.operators.prepare import (
    PREPARED_COLUMNS,
    prepare_claims,
    recode_beneficiaries,
)
from claimrisk.plans.scoring import score_providers
from claimrisk.schemas import FEATURES, OUTPATIENT, OUTPATIENT_FEATURES, REIMBURSED
from claimrisk.sources.deliveries import (
    is_landing_folder,
    stream_deliveries,
    find_zero_byte_files,
)
from claimrisk.sources.inputs import Inputs, find_table
from claimrisk.sources.versions import TABLE, StoredTable
from claimrisk.sources.workspace import resolve_output_folder
from claimrisk.streaming import sinks
from claimrisk.streaming.features import StreamingFeatureTable
from claimrisk.streaming.repeats import deduplicate_stream

log = logging.getLogger(__name__)


def stream_claim_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append prepared claims from incoming files to a stored table, dropping duplicates however late they arrive.

    Files with no records are logged once, and their names are recorded in the ``empty_files`` table.
    """
    path = find_table(spark, data_dir, "claim_files")
    folder = resolve_output_folder(spark, output_dir, "claims")
    table = StoredTable(spark, f"{folder}/{TABLE}")
    empty_files = StoredTable(spark, f"{folder}/empty_files")
    records = prepare_claims(
        parse_records(stream_deliveries(spark, path, files_per_batch), keep_empty=True)
    )
    stream_df = project(
        records, *PREPARED_COLUMNS, file_name="if(record_no IS NULL, file_name, NULL)"
    )

    def process_batch(load_name: str, batch_df: DataFrame) -> None:
        try:
            # Run this first: it consumes the whole batch even on a replay, which is needed to commit the stream's state.
            _record_empty_files(
                empty_files, load_name, batch_df.persist().select("file_name").dropna()
            )
            table.apply(
                load_name, batch_df.filter("file_name IS NULL").drop("file_name")
            )
        finally:
            batch_df.unpersist()

    sinks.apply_batches(deduplicate_stream(stream_df), process_batch, folder)
    if is_landing_folder(spark, path):
        zero_byte_files = find_zero_byte_files(spark, path).select("file_name")
        unreported_files = (
            zero_byte_files.exceptAll(empty_files.read())
            if empty_files.loads()
            else zero_byte_files
        )
        _record_empty_files(
            empty_files, f"listing-{len(empty_files.loads())}", unreported_files
        )
    return table.read()


def _record_empty_files(
    empty_files: StoredTable, load_name: str, names: DataFrame
) -> None:
    count, example = names.selectExpr("count(*)", "min(file_name)").first()
    if count:
        log.warning("%d delivered files hold no records, among them %s", count, example)
        empty_files.apply(load_name, names)


def stream_flagged_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append incoming claims of flagged providers to a queue table. The flagged set is fixed on the first run."""
    folder = resolve_output_folder(spark, output_dir, "claim-queue")
    flagged_table = StoredTable(spark, f"{folder}/flagged_providers")
    if not flagged_table.loads():
        flagged_table.apply(
            "initial",
            flagged_providers(score_providers(spark, data_dir, model_dir=model_dir)),
        )
    records = parse_records(
        stream_deliveries(
            spark, find_table(spark, data_dir, "claim_files"), files_per_batch
        )
    )
    flagged_claims = project(
        skew_join(records, flagged_table.read(), ["Provider"]),
        "file_name",
        "record_no",
        "claim_type",
        "ClaimID",
        "Provider",
        reimbursed=REIMBURSED,
        Fraud_Probability="Fraud_Probability",
    )
    return sinks.append_to_table(flagged_claims, folder)


def stream_monthly_billing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert monthly outpatient totals per provider. Late-arriving claims count towards their month of service."""
    claims = Inputs.labelled(spark, data_dir).claim_stream(
        OUTPATIENT, files_per_batch=files_per_batch
    )
    folder = resolve_output_folder(spark, output_dir, "monthly-billing")
    table = StoredTable(
        spark, f"{folder}/{TABLE}", MergeRule(latest_row, ["Provider", "month_start"])
    )
    sinks.load_stream_into_table(table, compute_monthly_totals(claims), folder)
    return table.read()


def stream_outpatient_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain exact outpatient features for each provider in the providers table."""
    inputs = Inputs.labelled(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "outpatient-features")
    table = StreamingFeatureTable(
        folder, inputs["providers"].select("Provider"), OUTPATIENT_FEATURES
    )
    return table.catch_up(
        inputs.claim_stream(OUTPATIENT, files_per_batch=files_per_batch)
    )


def stream_provider_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore unlabelled providers as their claims arrive, for early fraud detection."""
    inputs = Inputs.unlabelled(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    volume_columns = ("IP_Claim_Count", "OP_Claim_Count", "Total_Beneficiaries")
    scores_table = StreamingFeatureTable(
        resolve_output_folder(spark, output_dir, "provider-scores"),
        inputs["providers"].select("Provider"),
        FEATURES,
        recode_beneficiaries(inputs["beneficiaries"]),
        publish=lambda features_df: published_scores(
            score(fill_nulls_with_zero(features_df), model), *volume_columns
        ),
    )
    return scores_table.catch_up(inputs.claim_stream(files_per_batch=files_per_batch))
