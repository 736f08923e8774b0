"""Strict ingestion of delivered files: each is independently loaded in full or rejected. No operator here shuffles."""

from pyspark.sql import DataFrame

from claimrisk.functions import csv_text
from claimrisk.functions.sql import with_columns, project
from claimrisk.operators.claim_files import parse_records

LOADED = "loaded"
EMPTY = "empty"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, unless it is ``LOADED``, the number of the first invalid record as ``fault_no``.

    Lines end in LF, CRLF or CR. A header or record is malformed if it has an unclosed quote, or else if it has more
    fields than the header, including empty ones. The header is record 0. Any other file without records is ``EMPTY``.
    """
    lines = csv_text.split_lines("csv_text", csv_text.ANY_LINE_PATTERN)
    line_error = f"""CASE WHEN place = size(file.lines) - 1 AND {csv_text.has_unclosed_quote("line")} THEN '{UNCLOSED_QUOTE}'
        WHEN {csv_text.has_extra_fields("line", "file.width")} THEN '{TOO_MANY_FIELDS}' END"""
    line_results = f"transform(file.lines, (line, place) -> struct({line_error} AS status, bigint(place) AS fault_no))"
    file_result = f"""coalesce(
        get(filter({line_results}, finding -> finding.status IS NOT NULL), 0),
        if(size(file.lines) > 1, struct('{LOADED}' AS status, bigint(NULL) AS fault_no), NULL),
        struct('{EMPTY}' AS status, 0L AS fault_no))"""
    parsed_file = f"struct({lines} AS lines, size({csv_text.parse_header('csv_text', csv_text.ANY_LINE_PATTERN)}) AS width)"
    # The generator ensures each file is split into lines only once, however the result is used downstream.
    return files.selectExpr(
        "*", f"inline(transform(array({parsed_file}), file -> {file_result}))"
    )


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return the rejected files with their text, ``status`` and the ``record_no`` of the first invalid record."""
    return validated_files.filter(f"status != '{LOADED}'").withColumnRenamed(
        "fault_no", "record_no"
    )


def get_valid_records(validated_files: DataFrame) -> DataFrame:
    """Return all records of the loaded files, with a 1-based ``record_no`` and the 30 raw claim columns."""
    loaded_files = validated_files.filter(f"status = '{LOADED}'").drop(
        "status", "fault_no"
    )
    return parse_records(loaded_files, line=csv_text.ANY_LINE_PATTERN)


def truncate_files(files: DataFrame, row_limit: int) -> DataFrame:
    """Truncate each file to its header and first ``row_limit`` records. The rest is neither parsed nor validated."""
    return with_columns(
        files, csv_text=csv_text.take_first_lines("csv_text", row_limit + 1)
    )


def build_load_report(
    records: DataFrame, rejected_files: DataFrame, *claim_columns: str
) -> DataFrame:
    """Return one row per loaded record and one per rejected file. ``claim_columns`` are null for rejected files."""
    loaded = project(
        records,
        "file_name",
        "record_no",
        status=f"'{LOADED}'",
        **{name: name for name in claim_columns},
    )
    return loaded.unionByName(
        rejected_files.select("file_name", "record_no", "status"),
        allowMissingColumns=True,
    )
