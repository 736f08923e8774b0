"""Helpers for creating small DataFrames and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.plans import sql
from claimrisk.schemas import Schema


def create_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with all columns of ``schema``, filling missing values with null."""
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], ddl
    )


def evaluate_expression(
    spark: SparkSession, expression: str, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each of ``values``, exposed as column ``x``."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(df.collect())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        rounded = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
        return [value is None for value in row], exact, rounded

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-11) if isinstance(value, float) else value
    )


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(job: str, data_dir: str) -> pd.DataFrame:
    """Run the job's reference SQL in DuckDB and return the result as a pandas DataFrame."""
    return create_duckdb_connection(data_dir).execute(sql.load_query(job)).df()


def assert_matches_reference_sql(
    result_df: DataFrame, job: str, data_dir: str
) -> list[Row]:
    """Assert that ``result_df`` matches the schema and rows of the job's reference SQL, and return its rows."""
    connection = create_duckdb_connection(data_dir)
    expected = connection.sql(sql.load_query(job))
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    expected_types = [
        spark_types.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    rows = result_df.collect()
    assert_same_rows(rows, expected.fetchall())
    return rows


def compute_roc_auc(labels, scores) -> float:
    """Compute ROC AUC: the fraction of (fraud, non-fraud) pairs where fraud scores higher, with ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(differences) + 1) / 2))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
