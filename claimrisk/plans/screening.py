"""Validate CSV extracts and quarantine their malformed records.

Every other job fails fast on the first malformed record. On a terabyte-scale extract that would mean one failed run per
bad record, so this job finds them all in one pass and writes the valid records as Parquet, which is also faster to read.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import union_with_source
from claimrisk.schemas import INPUT_SCHEMAS
from claimrisk.session import run_in_parallel
from claimrisk.sources import filesystem
from claimrisk.sources.csv_files import ValidationResult, read_csv_with_quarantine
from claimrisk.sources.inputs import find_table
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.tables import cast_to_schema, detect_file_format
from claimrisk.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

MALFORMED = "malformed"

_SCHEMAS = {
    f"{prefix}{name}": schema
    for prefix in ("", "scoring_")
    for name, schema in INPUT_SCHEMAS.items()
}


def screen_csv_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_malformed_share: float = 0.01,
) -> DataFrame:
    """Write the valid records of each CSV input as Parquet, and return the malformed ones with their file and error.

    Each table is written to ``output_dir`` under its input name, so batch jobs can use that folder as ``data_dir``.
    Quarantined records go to the ``malformed`` table there. Nothing is written if the malformed fraction of any input
    exceeds ``max_malformed_share``. That fraction counts every line of a malformed record, since an unclosed quote may
    span many records.
    """
    folder = resolve_output_folder(spark, output_dir, "screened-inputs")
    if folder == data_dir.rstrip("/"):
        raise ValueError(
            "The screened tables have the names of the inputs, and so need a folder of their own."
        )
    paths = {name: find_table(spark, data_dir, name) for name in _SCHEMAS}
    csv_names = [name for name, path in paths.items() if _is_csv(spark, path)]
    if not csv_names:
        raise FileNotFoundError(f"{data_dir} holds no input as CSV.")
    tasks = [
        partial(_validate_with_error_threshold, spark, paths[name], max_malformed_share)
        for name in csv_names
    ]
    results = dict(zip(csv_names, run_in_parallel(spark, tasks)))

    # Write the quarantine table first, so an interrupted run never leaves a filtered input without an audit trail.
    malformed_df = union_with_source(
        {name: result.malformed for name, result in results.items()}, "table_name"
    )
    malformed_path = write_parquet(malformed_df, f"{folder}/{MALFORMED}")
    valid_tables = {
        name: cast_to_schema(result.sound, _SCHEMAS[name])
        for name, result in results.items()
    }
    run_in_parallel(
        spark,
        [
            partial(write_parquet, table, f"{folder}/{name}")
            for name, table in valid_tables.items()
        ],
    )
    return spark.read.parquet(malformed_path)


def _is_csv(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, path) and detect_file_format(spark, path) == "csv"


def _validate_with_error_threshold(
    spark: SparkSession, path: str, max_share: float
) -> ValidationResult:
    result = read_csv_with_quarantine(spark, path)
    n_valid = result.sound.count()
    n_malformed_lines = result.malformed.selectExpr(
        r"coalesce(sum(regexp_count(text, r'[^\r\n]+')), 0)"
    ).first()[0]
    summary = f"{path} has {n_valid} sound records, and {n_malformed_lines} lines in malformed ones"
    if n_malformed_lines > max_share * (n_valid + n_malformed_lines):
        example = result.malformed.select("file", "fault").first()
        raise ValueError(
            f"Malformed CSV: {summary}. For one, {example.file} has {example.fault}."
        )
    log.log(logging.WARNING if n_malformed_lines else logging.INFO, summary)
    return result
