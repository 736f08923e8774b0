"""Parse delivered files (see ``claimrisk.sources.deliveries``) into claim records. No operator here shuffles."""

from pyspark.sql import DataFrame

from claimrisk.functions import csv_text
from claimrisk.functions.sql import with_columns, literal_list, project
from claimrisk.functions.values import null_if_missing, parse_amount
from claimrisk.schemas import CLAIM_SCHEMAS, INPATIENT_SCHEMA


def parse_records(
    files: DataFrame,
    row_limit: int | None = None,
    keep_empty: bool = False,
    line: str = csv_text.LF_LINE_PATTERN,
) -> DataFrame:
    """Parse the 30 raw claim columns with ``csv_text.bind_records``. Missing values and invalid amounts become null."""
    column_exprs = {
        name: parse_amount(name) if data_type == "double" else null_if_missing(name)
        for name, data_type in INPATIENT_SCHEMA.items()
    }
    return with_columns(
        csv_text.bind_records(
            files, "csv_text", list(column_exprs), row_limit, keep_empty, line
        ),
        **column_exprs,
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's column count, record count and ``accepted`` flag, which requires at least one record."""
    file_counts = project(
        files,
        "file_name",
        column_count=f"size({csv_text.parse_header('csv_text')})",
        record_count=f"greatest(size({csv_text.split_lines('csv_text')}) - 1L, 0L)",
    )
    return with_columns(file_counts, accepted="record_count > 0")


def find_missing_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and ``column_name`` that is in its claim type's schema but missing from its header."""
    schema_cases = " ".join(
        f"WHEN '{claim_type}' THEN array({literal_list(schema)})"
        for claim_type, schema in CLAIM_SCHEMAS.items()
    )
    missing_columns = f"array_except(CASE claim_type {schema_cases} END, {csv_text.parse_header('csv_text')})"
    return project(
        files, "file_name", "claim_type", column_name=f"explode({missing_columns})"
    )
