"""Read CSV files with a header as string columns, using Spark's CSV reader with strict record validation.

By default, Spark silently accepts unclosed quotes and cannot distinguish a record with missing trailing fields, which
is harmless, from one with extra fields. However, its corrupt record column exposes the raw text of any record that does
not match the schema. Padding the schema with an extra column lets each record be parsed and validated in a single scan.
"""

import csv
import io
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimrisk.functions import csv_text
from claimrisk.functions.sql import with_columns, literal, literal_list, project
from claimrisk.session import clone_session
from claimrisk.sources import filesystem
from claimrisk.sources.workspace import stage, stage_first_rows

log = logging.getLogger(__name__)

# Set this to true or false on the session to skip the scan for quoted line breaks.
LINE_BREAKS_SETTING = "spark.claimrisk.csv.quotedLineBreaks"

# Treat a field of this length as an unclosed quote, to avoid buffering the rest of the file in memory.
MAX_FIELD_CHARS = 2**23

_BUFFER_SIZE = 2**14
_DIALECT = {
    "escape": '"',
    "recursiveFileLookup": True,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "record",
    # The parser has to see all fields to count them. Spark still converts only those that a query uses.
    "columnPruning": False,
    "inputBufferSize": _BUFFER_SIZE,
}
# Setting the file open cost and the maximum partition size to the same large value forces one task per file.
_TASK_PER_FILE = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "64t"
)
# Spark omits the raw text of records that match the padded schema. One extra field is common, but this many is not.
_SPARES_FOR_TEXT = 101


class ValidationResult(NamedTuple):
    """The valid records (``sound``), and the ``file``, ``fault`` and raw ``text`` of each ``malformed`` record."""

    sound: DataFrame
    malformed: DataFrame


class _CsvLayout(NamedTuple):
    """The column ``names`` from the header, and the reader ``options`` that determine record boundaries."""

    names: list[str]
    options: dict[str, object]


def read_csv(
    spark: SparkSession,
    path: str,
    row_limit: int | None = None,
    quoted_line_breaks: bool | None = None,
) -> DataFrame:
    """Read the CSV files at ``path``. All non-empty files must have the same header.

    Line endings may be LF, CRLF or CR. Blank lines and repeated headers are skipped, and missing trailing fields are
    null. An unclosed quote, text after a closing quote or an extra field fails the job that reads the record, with the
    file name in the error.

    Files are split across tasks unless they have ``quoted_line_breaks``, in which case each is read by one task and
    bare CRs cannot be mixed with other line endings. If neither the argument nor ``LINE_BREAKS_SETTING`` is set, a text
    scan detects quoted line breaks. ``row_limit`` skips that scan and stops reading after that many records.
    """
    layout = _detect_layout(
        spark,
        path,
        _is_multi_line(spark, path, quoted_line_breaks, may_search=row_limit is None),
    )
    if not layout.names:
        return spark.range(0).select()
    records, files = _read_validated_records(spark.read, path, layout), None
    if row_limit is not None:
        records = stage_first_rows(records, row_limit)
        files = [row.file for row in records.select("file").distinct().collect()]
    _require_matching_headers(spark, path, layout, files)
    return _apply_column_names(records, layout.names)


def read_csv_with_quarantine(
    spark: SparkSession, path: str, quoted_line_breaks: bool | None = None
) -> ValidationResult:
    """Read like ``read_csv``, but quarantine malformed records. The files are parsed once, without a shuffle.

    An unclosed quote merges all lines up to the next quote into one malformed record. If the source has no multiline
    fields, pass ``quoted_line_breaks=False`` so that an unclosed quote invalidates only its own line.
    """
    layout = _detect_layout(
        spark, path, _is_multi_line(spark, path, quoted_line_breaks)
    )
    if not layout.names:
        raise ValueError(f"No file at {path} has a header.")
    _require_matching_headers(spark, path, layout)
    records = stage(
        _read_validated_records(spark.read, path, layout, keep_malformed=True)
    )
    valid_df = records.filter("fault IS NULL").drop("fault", "text")
    return ValidationResult(
        _apply_column_names(valid_df, layout.names),
        records.filter("fault IS NOT NULL").select("file", "fault", "text"),
    )


def stream_csv(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream like ``read_csv``. Later files may have quoted line breaks unless ``LINE_BREAKS_SETTING`` is false."""
    layout = _detect_layout(
        spark, path, multi_line=_get_line_breaks_setting(spark) is not False
    )
    if not layout.names:
        raise ValueError(f"No file at {path} has a header yet.")
    _require_matching_headers(spark, path, layout)
    return _apply_column_names(
        _read_validated_records(reader, path, layout), layout.names
    )


def _is_multi_line(
    spark: SparkSession,
    path: str,
    quoted_line_breaks: bool | None,
    may_search: bool = True,
) -> bool:
    setting = (
        _get_line_breaks_setting(spark)
        if quoted_line_breaks is None
        else quoted_line_breaks
    )
    return (
        (not may_search or _has_quoted_line_breaks(spark, path))
        if setting is None
        else setting
    )


def _get_line_breaks_setting(spark: SparkSession) -> bool | None:
    setting = spark.conf.get(LINE_BREAKS_SETTING, None)
    if setting is not None and setting.lower() not in ("true", "false"):
        raise ValueError(f"{LINE_BREAKS_SETTING} is true or false, not {setting!r}.")
    return None if setting is None else setting.lower() == "true"


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path, recursiveFileLookup=True)
    first_match = (
        lines.filter(csv_text.has_unclosed_quote("value"))
        .select("_metadata.file_path")
        .first()
    )
    if first_match:
        log.info(
            "A line of %s ends within quotes, so each file at %s is read by one task",
            first_match.file_path,
            path,
        )
    return first_match is not None


def _detect_layout(spark: SparkSession, path: str, multi_line: bool) -> _CsvLayout:
    for file in filesystem.iter_data_files(spark, path):
        names, line_sep = _read_header(spark, file)
        if names:
            multi_line_options = {
                "multiLine": True,
                "lineSep": line_sep,
                "maxCharsPerColumn": MAX_FIELD_CHARS,
            }
            return _CsvLayout(names, multi_line_options if multi_line else {})
    return _CsvLayout([], {})


def _read_header(
    spark: SparkSession, file: str, n_bytes: int = _BUFFER_SIZE
) -> tuple[list[str], str]:
    """Return the header's column names and line separator, retrying with a larger buffer if it fills ``n_bytes``."""
    head_bytes = filesystem.read_first_bytes(spark, file, n_bytes)
    text = head_bytes.decode("utf-8-sig", "replace")
    lines = io.StringIO(text, newline="")
    names = []
    parse_error = None
    try:
        names = next(
            (row for row in csv.reader(lines, strict=True) if ",".join(row).strip()), []
        )
    except csv.Error as error:
        parse_error = error
    if len(head_bytes) == n_bytes and lines.tell() == len(text):
        return _read_header(spark, file, 4 * n_bytes)
    if parse_error:
        raise ValueError(
            f"Malformed CSV: {file} has an unclosed quote in its header."
        ) from parse_error
    return names, "\r" if text[: lines.tell()].endswith("\r") else "\n"


def _scan(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema_ddl: str,
    options: dict,
) -> DataFrame:
    """Read the ``schema_ddl`` columns and source ``file``, plus the raw ``record`` text on a schema mismatch."""
    df = reader.options(**_DIALECT, **options).csv(path, f"{schema_ddl}, record string")
    return with_columns(df, file="_metadata.file_path")


def _is_non_blank_expr(record: str) -> str:
    return rf"({record} >= '!' OR {record} RLIKE r'[^\x00-\x20]')"


def _matches_header_expr(names: Sequence[str], record: str) -> str:
    """Build a SQL predicate for records that equal the header. A substring check short-circuits most records."""
    search_term = literal(max(names, key=len).partition('"')[0])
    return f"(contains({record}, {search_term}) AND {csv_text.split_fields(record)} = array({literal_list(names)}))"


def _require_matching_headers(
    spark: SparkSession,
    path: str,
    layout: _CsvLayout,
    files: Sequence[str] | None = None,
) -> None:
    """Raise unless ``files`` (default: all at ``path``) have the layout's header. Reads only the start of each file."""
    if filesystem.is_file(spark, path):
        return
    # Almost no record matches a single boolean column, so the corrupt record column holds the raw text.
    raw_df = _scan(
        clone_session(spark, _TASK_PER_FILE).read, path, "flag boolean", layout.options
    )
    text = csv_text.strip_bom("coalesce(record, string(flag))")
    records = project(raw_df, "file", record=text).filter(_is_non_blank_expr("record"))
    if files is not None:
        records = records.filter(records.file.isin(files))
    flagged_df = with_columns(
        records,
        is_header="monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)",
    )
    header_mismatch = (
        f"is_header AND NOT {_matches_header_expr(layout.names, 'record')}"
    )
    error_message = f"'The header of ' || file || {literal(f' differs from that of other files at {path}.')}"
    validated_df = flagged_df.filter(
        f"if({header_mismatch}, raise_error({error_message}), true)"
    ).select("file")
    try:
        # A write runs the limit on every partition, and each task stops once it reaches its local limit.
        validated_df.limit(1).write.format("noop").mode("append").save()
    except SparkRuntimeException as error:
        raise ValueError(
            error.getMessageParameters().get("errorMessage", str(error))
        ) from None


def _read_validated_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    layout: _CsvLayout,
    keep_malformed: bool = False,
) -> DataFrame:
    """Return each record's source ``file`` and its fields as positional columns ``_0``, ``_1`` and so on.

    Malformed records raise an error. With ``keep_malformed`` they get a ``fault`` and their raw ``text`` instead. The
    text is verbatim, except that a record with exactly ``_SPARES_FOR_TEXT`` extra fields loses those fields.
    """
    fields = [f"_{i}" for i in range(len(layout.names))]
    padding_fields = [
        f"spare_{i}" for i in range(_SPARES_FOR_TEXT if keep_malformed else 1)
    ]
    schema = ", ".join(f"{name} string" for name in fields + padding_fields)
    error_reason = f"""CASE WHEN NOT {csv_text.is_well_quoted("record")} THEN if(
            {csv_text.has_unclosed_quote("record")},
            'an unclosed quote',
            'an unclosed quote, text after a closing one or a stray line end')
        WHEN record IS NULL OR {csv_text.has_extra_fields("record", str(len(fields)))} THEN 'too many fields' END"""
    error_message = f"'Malformed CSV: ' || file || ' has ' || {error_reason} || ' in: ' || left(coalesce(record, _0, ''), 80)"
    is_data = f"{_is_non_blank_expr('record')} AND NOT {_matches_header_expr(layout.names, 'record')}"
    on_error = "true" if keep_malformed else f"raise_error({error_message})"
    # A condition on the input file blocks predicate pushdown, so no downstream filter can hide a malformed record.
    predicate = f"if({error_reason} IS NULL, {is_data} AND input_file_block_start() >= 0, {on_error})"
    records = _scan(reader, path, schema, layout.options | {"header": True}).filter(
        predicate
    )
    metadata_columns = ["file"]

    if keep_malformed:
        text = f"coalesce(record, array_join(array({', '.join(fields)}), ',', ''))"
        records = with_columns(
            with_columns(records, fault=error_reason),
            text=f"if(fault IS NULL, NULL, {text})",
        )
        metadata_columns += "fault", "text"

    if layout.options.get("lineSep") == "\n":
        # CRLF leaves a trailing CR on the last field. If a quoted field ends in CR, reparse the record to preserve it.
        reparse_expr = rf"""if(contains(record, '\r"'), from_csv(record, '{schema}', map('escape', '"')), NULL)"""
        values = {
            name: rf"if(again IS NULL, trim(TRAILING '\r' FROM {name}), again.{name})"
            for name in fields
        }
        records = project(
            with_columns(records, again=reparse_expr), *metadata_columns, **values
        )
    return records.select(*metadata_columns, *fields)


def _apply_column_names(records: DataFrame, names: Sequence[str]) -> DataFrame:
    return records.drop("file").toDF(
        *(name or f"_c{i}" for i, name in enumerate(names))
    )
