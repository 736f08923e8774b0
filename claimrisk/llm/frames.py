"""Shared helpers for the text operators: sharded NumPy UDFs, adding result columns, and removing text spans."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimrisk.functions.sql import quoted
from claimrisk.session import enable_pickle_by_value, temporary_defaults
from claimrisk.sources.workspace import Store, temporary_tables

enable_pickle_by_value()

# Approximate amount of text processed at a time. Bounds Python memory usage regardless of the Arrow batch size.
SHARD_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def iter_shards(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive row slices. A shard exceeds ``shard_bytes`` by at most its last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    shard_ids = (np.cumsum(sizes) - sizes) // shard_bytes
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def apply_sharded_udf(
    function: Callable[..., Mapping],
    schema: str,
    *columns: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``function`` to each shard in an Arrow UDF and return a struct column with the DDL ``schema``.

    ``columns`` are SQL expressions, the first of which must be the text. The function receives one array per expression
    and returns a mapping from each field name to its values, one per row.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for rows in iter_shards(arrays[0], shard_bytes):
            values = function(*(array[rows] for array in arrays))
            field_arrays = [
                pa.array(values[field.name], field.type) for field in arrow_type
            ]
            chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
            )
        return pa.concat_arrays(chunks)

    # The UDF is deterministic; the flag only stops the optimizer from re-evaluating it in a downstream filter.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        *map(F.expr, columns)
    )


def cast_to_string(column: str) -> str:
    """Return SQL that casts the column to string, which also gives an all-null column a concrete type."""
    return f"string({quoted(column)})"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column | str) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same name (case-insensitive)."""
    temp_column = unique_column_name(df, "_result")
    with_struct = df.withColumn(
        temp_column, F.expr(struct) if isinstance(struct, str) else struct
    )
    field_names = {
        name.lower() for name in with_struct.schema[temp_column].dataType.names
    }
    return with_struct.selectExpr(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        f"{temp_column}.*",
    )


def row_key(id_column: str, text_column: str) -> str:
    """Return SQL for a key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls first."""
    return f"named_struct('id', {quoted(id_column)}, 'text_hash', xxhash64({cast_to_string(text_column)}))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def remove_spans(text: str, spans: str) -> str:
    """Return SQL that removes ``spans`` from ``text``.

    Spans must be sorted, non-overlapping byte ranges, each a struct with ``start`` and ``stop``.
    """
    gap_start = f"coalesce(get({spans}, _i - 1).stop, 0)"
    gap_stop = f"coalesce(get({spans}, _i).start, length(_bytes))"
    gaps = f"transform(sequence(0, size({spans})), _i -> string(substring(_bytes, {gap_start} + 1, {gap_stop} - {gap_start})))"
    remaining_text = let("_bytes", f"binary({text})", f"concat_ws('', {gaps})")
    return f"if(size({spans}) > 0 AND {text} IS NOT NULL, {remaining_text}, {text})"


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independently of partitioning. Scans ``df`` twice."""
    row_hash = f"xxhash64({', '.join(map(quoted, df.columns))})"
    n_distinct = df.selectExpr(f"approx_count_distinct({row_hash}, 0.02)").first()[0]
    # Pre-filter by hash so that each task does not send its own ``max_rows`` rows to the final limit.
    fraction = min(1.0, (1.25 * max_rows + 100) / max(n_distinct, 1))
    max_hash = min(2**63 - 1, int(fraction * 2**64) - 2**63)
    return (
        df.where(f"{row_hash} <= {max_hash}")
        .distinct()
        .orderBy(F.expr(row_hash))
        .limit(max_rows)
    )


@contextmanager
def staged_steps(spark: SparkSession) -> Iterator[Store]:
    """Wrap ``temporary_tables`` for large pipelines, deleting each step's shuffle files once its table is written."""
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as store:
        yield store


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Store]:
    """Wrap ``temporary_tables`` for iterative algorithms, dropping each table as soon as the next one is written."""
    with ExitStack() as stack:

        def store(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_tables(spark))(df)

        yield store
