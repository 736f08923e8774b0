"""Read Parquet or CSV tables and apply a schema by column name."""

import logging
import re
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimrisk.functions.sql import project, quoted
from claimrisk.functions.values import null_if_missing
from claimrisk.schemas import Schema
from claimrisk.sources import filesystem
from claimrisk.sources.csv_files import read_csv, stream_csv
from claimrisk.sources.outputs import DATA_SUBDIR, has_output
from claimrisk.sources.versions import TABLE, StoredTable
from claimrisk.sources.workspace import stage_first_rows

log = logging.getLogger(__name__)

# Default soft limit on micro-batch size when a stream processes a backlog.
BYTES_PER_BATCH = 256 * 2**30

_CSV_NAME = re.compile(r"([^.]*|.*\.(csv|txt|dat))(\.(gz|bz2|zst))?", re.IGNORECASE)


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Detect 'parquet' or 'csv' from the first data file under ``path``. Fails on other formats or a missing path."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No input at {path}.")
    first_file = next(filesystem.iter_data_files(spark, path), None)
    if first_file is None:
        return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"
    if (
        first_file.endswith(".parquet")
        or filesystem.read_first_bytes(spark, first_file, 4) == b"PAR1"
    ):
        return "parquet"
    if _CSV_NAME.fullmatch(first_file.rpartition("/")[2]):
        return "csv"
    raise ValueError(f"{first_file} is neither Parquet nor CSV.")


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Normalize missing values to null and cast the columns in ``schema`` to their declared types.

    Unparseable numbers become null. Integers are parsed via double because exports write 1 as '1.0'.

    Among duplicate column names (case-insensitive), the first one that matches ``schema`` keeps its name, falling back
    to the first occurrence. The others get a numeric suffix, e.g. ``Provider_2``.
    """
    df = _deduplicate_column_names(df, schema)
    column_exprs = {}
    for name, source_type in df.dtypes:
        expr = null_if_missing(quoted(name), source_type)
        target_type = schema.get(name, source_type)
        if source_type == "string" and target_type != "string":
            expr = null_if_missing(f"try_cast({expr} AS double)", "double")
        column_exprs[name] = (
            expr if source_type == target_type else f"try_cast({expr} AS {target_type})"
        )
    return project(df, **column_exprs)


def _deduplicate_column_names(df: DataFrame, schema: Schema) -> DataFrame:
    names, seen = list(df.columns), set()
    # A suffixed name must not collide with an expected column, such as a numbered code column.
    reserved_names = {name.lower() for name in [*names, *schema]}
    for index, name in sorted(
        enumerate(names), key=lambda column: column[1] not in schema
    ):
        if name.lower() in seen:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            names[index] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved_names
            )
            reserved_names.add(names[index].lower())
        seen.add(name.lower())
    return df if names == df.columns else df.toDF(*names)


def add_missing_columns(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the ``schema`` columns followed by any extra columns, adding missing ones as null with a warning.

    Matching is case-sensitive. A column that differs from an expected one only in case is dropped, because it would be
    ambiguous to Spark.
    """
    if df.columns[: len(schema)] == list(schema):
        return df
    missing = [name for name in schema if name not in df.columns]
    if missing:
        log.warning("%s lacks expected columns: %s", source, ", ".join(missing))
    expected = {
        name: f"cast(NULL AS {dtype})" if name in missing else quoted(name)
        for name, dtype in schema.items()
    }
    reserved_names = {name.lower() for name in schema}
    return project(
        df,
        **expected,
        **{
            name: quoted(name)
            for name in df.columns
            if name.lower() not in reserved_names
        },
    )


def read_table(
    spark: SparkSession, path: str, schema: Schema, row_limit: int | None = None
) -> DataFrame:
    """Read Parquet, CSV with a header, or the full table in a job's output folder; see ``cast_to_schema``.

    With ``row_limit``, only that many rows are read. They are staged so that later scans return the same rows.
    """
    is_output = has_output(spark, path)
    if is_output:
        path = f"{path}/{DATA_SUBDIR}"
    elif filesystem.exists(spark, f"{path}/{TABLE}/_*"):
        path = f"{path}/{TABLE}"
    stored_table = StoredTable.open(spark, path)
    if not stored_table and detect_file_format(spark, path) == "csv":
        # Job outputs already have one part file per task, so splitting the files has no benefit.
        return cast_to_schema(
            read_csv(spark, path, row_limit, quoted_line_breaks=is_output or None),
            schema,
        )
    df = stored_table.read() if stored_table else spark.read.parquet(path)
    return cast_to_schema(
        df if row_limit is None else stage_first_rows(df, row_limit), schema
    )


def stream_table(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet or CSV files. ``path`` must already contain at least one file."""
    reader = stream_reader(spark, files_per_batch)
    if detect_file_format(spark, path) == "parquet":
        return cast_to_schema(
            reader.schema(spark.read.parquet(path).schema).parquet(
                to_stream_source_path(spark, path)
            ),
            schema,
        )
    return cast_to_schema(
        stream_csv(spark, reader, to_stream_source_path(spark, path)), schema
    )


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that limits micro-batches by file count if given, otherwise by size in bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an equivalent glob, since the streaming file source rejects plain file paths."""
    return f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
