"""Read delivered claim files as rows of ``file_name``, ``claim_type``, ``received_at`` and ``csv_text``.

The source is either a Parquet table with that schema or a landing folder of CSV files. For CSV files, the claim type
('inpatient' or 'outpatient') is inferred from the file name; failing that, a file is inpatient if its header contains
the admission date column.
"""

import csv
import io
from itertools import islice, tee
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.sql import project, create_small_dataframe, union_all
from claimrisk.schemas import INPATIENT, OUTPATIENT, STAY_DATES
from claimrisk.session import enable_pickle_by_value, repartition_if_small
from claimrisk.sources.tables import (
    detect_file_format,
    stream_reader,
    to_stream_source_path,
)

enable_pickle_by_value()

_COLUMNS = {
    "file_name": "string",
    "claim_type": "string",
    "received_at": "timestamp_ntz",
    "csv_text": "string",
}
DELIVERY_DDL = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
_LANDING_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def read_deliveries(
    spark: SparkSession, path: str, records_needed: int | None = None
) -> DataFrame:
    """Return one row per delivered file, excluding zero-byte files (see ``find_zero_byte_files``).

    With ``records_needed``, each file in a landing folder is read only up to that many records. Spark's readers have
    no per-file limit, so in that case the tasks open the files through PyArrow's filesystem API.
    """
    if not is_landing_folder(spark, path):
        return repartition_if_small(
            spark.read.schema(DELIVERY_DDL).parquet(path).select(*_COLUMNS), "file_name"
        )
    files = spark.read.load(path, **_LANDING_READ_OPTIONS)
    if records_needed is None:
        return _as_deliveries(files)

    def read_file_heads(uris: pa.Array) -> pa.Array:
        return pa.array(
            [_read_file_head(uri, records_needed) for uri in uris.to_pylist()],
            pa.string(),
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it and reopen the file for each reference.
    file_head = F.arrow_udf(read_file_heads, "string").asNondeterministic()(
        "_metadata.file_path"
    )
    return _as_deliveries(files.withColumn("content", file_head))


def _read_file_head(uri: str, n_records: int) -> str:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(
        fs.open_input_stream(path, None), "utf-8-sig", "replace", newline=""
    ) as file:
        lines, buffered_lines = tee(file)
        reader = csv.reader(lines)
        next(islice(filter(None, reader), n_records, None), None)
        return "".join(islice(buffered_lines, reader.line_num))


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the rows of ``read_deliveries`` as a streaming DataFrame."""
    reader = stream_reader(spark, files_per_batch)
    if not is_landing_folder(spark, path):
        stream = (
            reader.schema(DELIVERY_DDL)
            .parquet(to_stream_source_path(spark, path))
            .select(*_COLUMNS)
        )
        return repartition_if_small(
            stream,
            "file_name",
            sized_like=spark.read.schema(DELIVERY_DDL).parquet(path),
        )
    return _as_deliveries(
        reader.load(to_stream_source_path(spark, path), **_LANDING_READ_OPTIONS)
    )


def find_zero_byte_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row for each zero-byte file in a landing folder. Spark lists these files but does not read them.

    This collects the file listing on the Python driver, so only jobs that report zero-byte files call it.
    """
    if not is_landing_folder(spark, path):
        return create_small_dataframe(spark, [], DELIVERY_DDL)
    files = spark.read.load(path, **_LANDING_READ_OPTIONS)
    paths_df = create_small_dataframe(
        spark, [(unquote(uri),) for uri in files.inputFiles()], "path string"
    )
    return _as_deliveries(union_all([files.limit(0), paths_df])).join(
        _as_deliveries(files), "file_name", "left_anti"
    )


def is_landing_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds raw CSV files rather than a table of file contents."""
    return detect_file_format(spark, path) == "csv"


def _as_deliveries(files: DataFrame) -> DataFrame:
    file_name = "substring_index(path, '/', -1)"
    text = "coalesce(string(content), '')"
    type_from_name = f"regexp_substr(lower({file_name}), '{INPATIENT}|{OUTPATIENT}')"
    type_from_header = (
        rf"if({text} RLIKE r'\A\W*+.*{STAY_DATES[0]}', '{INPATIENT}', '{OUTPATIENT}')"
    )
    return project(
        files,
        file_name=file_name,
        claim_type=f"coalesce({type_from_name}, {type_from_header})",
        received_at="cast(modificationTime AS timestamp_ntz)",
        csv_text=text,
    )
