"""Test helpers for generating synthetic texts and small document DataFrames."""

import random
import re
import string

from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.functions.sql import create_small_dataframe
from tests.helpers import assert_same_rows, create_duckdb_connection

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "ÄÖ Ünï\xa0cödé \N{GRINNING FACE} 漢字\u2028x",
    "a\0b\x0bc\r\nd",
    "x" * 5000,
    "la " * 300,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which every fourth word is a stop word. Different seeds rarely share any other words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    words[::4] = rng.choices(["the", "of", "and", "to"], k=len(words[::4]))
    return " ".join(words)


def tokenize_words(text: str | None, char_class: str) -> list[str]:
    """Return the runs of characters matching ``char_class``, lowercasing only ASCII letters."""
    return re.findall(f"{char_class}+", (text or "").translate(_LOWER_CASE))


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns. IDs are sequential from 0 by default."""
    return create_small_dataframe(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def collect_sorted_rows(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append the named columns to ``df``, each set to the literal 'mine'."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the leading columns of ``actual_df`` match the column names and rows of ``query`` run in DuckDB."""
    expected = create_duckdb_connection(data_dir).sql(query)
    assert actual_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(actual_df.select(*expected.columns).collect(), expected.fetchall())
