"""Merge rules that select the current rows of a ``StoredTable``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, project, quoted
from claimrisk.operators.joins import KEY_HASH, skew_join, with_key_hash

LOAD_NO = "_load_no"


def latest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (LOAD_NO,)
) -> DataFrame:
    """Return the latest row per key by ``order``. Spark prunes each task's rows before the shuffle, even for hot keys."""
    recency_rank = F.row_number().over(
        Window.partitionBy(KEY_HASH, *keys).orderBy(*map(F.desc, order))
    )
    return (
        with_key_hash(rows, keys)
        .withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency", KEY_HASH)
    )


def latest_load(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows for each non-null key from the latest load that contains the key."""
    latest_loads = aggregate(rows, keys, **{LOAD_NO: f"max({LOAD_NO})"})
    return project(
        skew_join(rows, latest_loads, [*keys, LOAD_NO], "left_semi"), *rows.columns
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows across all loads."""
    return rows.drop(LOAD_NO).distinct()


class MergeRule:
    """A merge rule bound to its column lists, which can be serialised to a file name and parsed back."""

    _BY_NAME = {
        rule.__name__: rule for rule in (latest_row, latest_load, distinct_rows)
    }

    def __init__(self, rule: Callable[..., DataFrame], *column_lists: Sequence[str]):
        self._rule = rule
        self._column_lists = column_lists

    @classmethod
    def parse(cls, text: str) -> "MergeRule":
        """Parse a rule from its string representation."""
        name, *column_lists = text.split("--")
        return cls(
            cls._BY_NAME[name], *(columns.split("-") for columns in column_lists)
        )

    def __str__(self) -> str:
        return "--".join([self._rule.__name__, *map("-".join, self._column_lists)])

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self._rule(rows, *self._column_lists)


def fingerprint(*columns: str) -> str:
    """Return a SQL aggregate for an order-independent checksum of the rows, used to detect duplicate deliveries."""
    # xxhash64 skips nulls, so add a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return f"md5(concat_ws(' ', count(*), sum(cast(xxhash64({hash_inputs}) AS decimal(28)))))"
