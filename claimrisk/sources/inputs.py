"""The four raw input tables for one year: providers, inpatient claims, outpatient claims and beneficiaries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import project, union_with_source
from claimrisk.schemas import CLAIM_SCHEMAS, INPUT_SCHEMAS
from claimrisk.session import run_in_parallel
from claimrisk.sources import filesystem
from claimrisk.sources.tables import (
    add_missing_columns,
    detect_file_format,
    read_table,
    stream_table,
)


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path in ``data_dir``: try ``name.parquet``, then ``name.csv``, else use the folder ``name``."""
    candidates = (f"{data_dir}/{name}.parquet", f"{data_dir}/{name}.csv")
    return next(
        (path for path in candidates if filesystem.exists(spark, path)),
        f"{data_dir}/{name}",
    )


class Inputs:
    """Lazily loaded raw tables, keyed by name, with expected columns cast and missing values normalized to null.

    ``row_limit`` limits each table independently for trial runs, so claims may reference unknown providers or patients.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        row_limit: int | None = None,
    ):
        self.spark = spark
        self.paths = paths
        self._row_limit = row_limit
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def labelled(
        cls, spark: SparkSession, data_dir: str, row_limit: int | None = None
    ) -> "Inputs":
        """Return the inputs in ``data_dir`` for the year with provider fraud labels."""
        return cls(
            spark,
            {name: find_table(spark, data_dir, name) for name in INPUT_SCHEMAS},
            row_limit,
        )

    @classmethod
    def unlabelled(
        cls, spark: SparkSession, data_dir: str, row_limit: int | None = None
    ) -> "Inputs":
        """Return the inputs in ``data_dir`` for the scoring year."""
        return cls(
            spark,
            {
                name: find_table(spark, data_dir, f"scoring_{name}")
                for name in INPUT_SCHEMAS
            },
            row_limit,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, or all four by default."""
        names = names or tuple(INPUT_SCHEMAS)
        unopened_names = [name for name in names if name not in self._opened]
        if len(unopened_names) > 1:
            run_in_parallel(
                self.spark, [partial(self.__getitem__, name) for name in unopened_names]
            )
        return {name: self[name] for name in names}

    def claims(self, *claim_types: str) -> DataFrame:
        """Union the expected columns of the given claim tables (both by default), adding a ``claim_type`` column."""
        return _union_claims(self.tables(*(claim_types or CLAIM_SCHEMAS)))

    def year(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the providers, claims and beneficiaries needed to build a feature table."""
        tables = self.tables()
        return tables["providers"], self.claims(), tables["beneficiaries"]

    def claim_stream(
        self, *claim_types: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return ``claims`` as a streaming DataFrame; see ``stream_table``."""
        streams = {}
        for name in claim_types or CLAIM_SCHEMAS:
            path = self.paths[name]
            schema = CLAIM_SCHEMAS[name]
            streams[name] = add_missing_columns(
                stream_table(self.spark, path, schema, files_per_batch), schema, path
            )
        return _union_claims(streams)

    def has_csv(self, *names: str) -> bool:
        """Return whether any given table is unstaged CSV. Every scan reparses it, so it is worth staging for reuse."""
        return self._row_limit is None and any(
            detect_file_format(self.spark, self.paths[name]) == "csv" for name in names
        )

    def _open(self, name: str) -> DataFrame:
        path = self.paths[name]
        schema = INPUT_SCHEMAS[name]
        df = read_table(self.spark, path, schema, self._row_limit)
        if not set(schema) & set(df.columns):
            raise ValueError(
                f"The {name} input at {path} is empty or has none of the expected columns."
            )
        return add_missing_columns(df, schema, path)


def _union_claims(claims_by_type: Mapping[str, DataFrame]) -> DataFrame:
    projected_dfs = {
        name: (
            df
            if df.columns == list(CLAIM_SCHEMAS[name])
            else project(df, *CLAIM_SCHEMAS[name])
        )
        for name, df in claims_by_type.items()
    }
    return union_with_source(projected_dfs, "claim_type")
