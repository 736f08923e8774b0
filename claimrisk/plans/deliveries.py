"""Ingest and validate delivered claim files. ``claim_files`` is a table of file contents or a CSV landing directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import aggregate, with_columns, project
from claimrisk.operators import claim_files, intake
from claimrisk.operators.prepare import PREPARED_COLUMNS, prepare_claims
from claimrisk.plans.datasets import load_delivered_files
from claimrisk.plans.input_checks import warn_on_unparseable_dates
from claimrisk.schemas import CLAIM_DATES, INPATIENT_SCHEMA, REIMBURSED, STAY_DATES
from claimrisk.session import run_in_parallel
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.workspace import checkpoint, resolve_output_folder, stage

log = logging.getLogger(__name__)

_RECORD_KEY = ("file_name", "record_no")


def read_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered files into one typed table, tolerating reordered or missing columns."""
    records = claim_files.parse_records(load_delivered_files(spark, data_dir))
    return project(records, *_RECORD_KEY, "claim_type", *INPATIENT_SCHEMA)


def preview_claim_files(
    spark: SparkSession, data_dir: str, row_limit: int = 10
) -> DataFrame:
    """Preview the IDs and reimbursed amounts of the first ``row_limit`` records in each delivered file."""
    records = claim_files.parse_records(
        load_delivered_files(spark, data_dir), row_limit
    )
    return project(records, *_RECORD_KEY, "ClaimID", "BeneID", "Provider", REIMBURSED)


def prepare_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare claims from the delivered files. Missing columns and unparseable dates log a warning and become null."""
    files = load_delivered_files(spark, data_dir, with_zero_bytes=True)
    missing_columns = aggregate(
        claim_files.find_missing_columns(files), ["column_name"], files="count(*)"
    )
    for column, file_count in sorted(missing_columns.collect()):
        log.warning(
            "%d delivered files lack the expected column %s", file_count, column
        )
    records = with_columns(
        claim_files.parse_records(files),
        dates=f"struct({', '.join(CLAIM_DATES + STAY_DATES)})",
    )
    prepared_claims = checkpoint(
        project(prepare_claims(records), *_RECORD_KEY, *PREPARED_COLUMNS, "dates")
    )
    warn_on_unparseable_dates({"claim_files": prepared_claims.select("dates.*")})
    return prepared_claims.drop("dates")


def check_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's size and whether it is accepted. Files with no records are rejected."""
    return claim_files.check_files(
        load_delivered_files(spark, data_dir, with_zero_bytes=True)
    )


def validate_claim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns missing from each delivered file."""
    return claim_files.find_missing_columns(
        load_delivered_files(spark, data_dir, with_zero_bytes=True)
    )


def take_in_claim_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_malformed: bool = False,
    row_limit: int | None = None,
) -> DataFrame:
    """Ingest valid claim files, regardless of line endings, and quarantine the rest.

    See ``ingest_files``. For a trial run, set ``row_limit`` to read and validate only the first records of each file.
    """
    files = load_delivered_files(
        spark, data_dir, with_zero_bytes=True, records_needed=row_limit
    )
    if row_limit is not None:
        files = stage(intake.truncate_files(files, row_limit))
    return ingest_files(files, output_dir, fail_on_malformed)


def ingest_files(
    files: DataFrame, output_dir: str | None = None, fail_on_malformed: bool = False
) -> DataFrame:
    """Load or reject each delivered file as a whole, and return one row per loaded record and per rejected file.

    Records are written with all claim columns to the ``claims`` table in ``output_dir``. The name, contents and
    ``status`` of each malformed or empty file are written to ``quarantine``; see ``intake.validate_files``. If
    ``fail_on_malformed`` is set, a malformed file raises ``ValueError`` instead and nothing is written.
    """
    spark = files.sparkSession
    validated = intake.validate_files(files)
    tables = {
        "claims": intake.get_valid_records(validated),
        "quarantine": intake.get_rejected_files(validated),
    }
    if fail_on_malformed:
        _fail_if_malformed(tables["quarantine"])
    output_path = resolve_output_folder(spark, output_dir, "intake")
    paths = run_in_parallel(
        spark,
        [
            partial(write_parquet, table, f"{output_path}/{name}")
            for name, table in tables.items()
        ],
    )
    claims, quarantine = (
        spark.read.schema(table.schema).parquet(path)
        for table, path in zip(tables.values(), paths)
    )

    for status, file_count, example_file in aggregate(
        quarantine, ["status"], files="count(*)", one="min(file_name)"
    ).collect():
        log.warning(
            "%d delivered files are quarantined as %s, among them %s",
            file_count,
            status,
            example_file,
        )
    return intake.build_load_report(
        claims,
        quarantine,
        "ClaimID",
        "BeneID",
        "Provider",
        REIMBURSED,
        "OtherPhysician",
    )


def _fail_if_malformed(rejected_files: DataFrame) -> None:
    malformed = rejected_files.filter(f"status != '{intake.EMPTY}'")
    file_count, first_error = aggregate(
        malformed, files="count(*)", first="min(struct(file_name, record_no, status))"
    ).first()
    if file_count:
        reason = f"{first_error.status} in record {first_error.record_no}"
        raise ValueError(
            f"{file_count} delivered files are malformed, among them {first_error.file_name} ({reason})."
        )
