"""Helpers for writing DataFrame transformations with named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format text as a SQL string literal, or a number as a full-precision double literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"({float(value)!r}D)"


def literal_list(values: Iterable[str | float]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def to_double_array(columns: Iterable[str]) -> str:
    """The named columns as one ``array<double>``."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per named expression."""
    return df.selectExpr(*map(quoted, kept), *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per named expression, preserving the order of existing columns."""
    if {name.lower() for name in df.columns}.isdisjoint(
        name.lower() for name in expressions
    ):
        return df.selectExpr("*", *_alias_expressions(expressions))
    return project(df, **({name: quoted(name) for name in df.columns} | expressions))


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by ``keys`` and compute one column per named aggregate expression."""
    if not expressions:
        return project(df, *keys).distinct()
    return df.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(expressions))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply ``union_all``, prepending a ``source_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(source_column)}", "*")
        for name, df in dfs.items()
    )


def explode_features(
    df: DataFrame, kept: Sequence[str], features: Sequence[str], /, **arrays: str
) -> DataFrame:
    """Explode arrays aligned with ``features`` into one row per feature, with ``feature`` and 1-based ``feature_pos``."""
    columns = {
        "feature": f"array({literal_list(features)})",
        "feature_pos": f"sequence(1, {len(features)})",
        **arrays,
    }
    inline_expr = f"inline(arrays_zip({', '.join(columns.values())})) AS ({', '.join(map(quoted, columns))})"
    return df.selectExpr(*map(quoted, kept), inline_expr)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
