"""Loaders for derived tables shared across jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimrisk.models import SEED
from claimrisk.models.storage import Model, load_model
from claimrisk.operators import features
from claimrisk.operators.splits import assign_split
from claimrisk.schemas import LABEL, SCORING_TABLE_SCHEMA
from claimrisk.session import run_in_parallel
from claimrisk.sources.deliveries import read_deliveries, find_zero_byte_files
from claimrisk.sources.inputs import Inputs, find_table
from claimrisk.sources.tables import read_table
from claimrisk.sources.workspace import checkpoint


def training_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Return ``Provider``, 0/1 ``label`` and features, read from ``table_path`` if given or built from raw claims.

    A stored table may have either 0/1 labels or string labels.
    """
    if not table_path:
        table = features.build_training_input_with_nulls(
            *Inputs.labelled(spark, data_dir).year()
        )
        return features.fill_nulls_with_zero(table).withColumnRenamed(LABEL, "label")
    stored_table = read_table(
        spark, table_path, SCORING_TABLE_SCHEMA | {LABEL: "string"}
    )
    label_expr = (
        f"if({LABEL} = 'Yes' OR try_cast({LABEL} AS double) = 1, 1, 0) AS label"
    )
    return stored_table.selectExpr(
        "Provider", label_expr, f"* EXCEPT (Provider, {LABEL})"
    )


def scoring_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Return the scoring year's ``Provider`` and features, read from ``table_path`` or built from raw claims."""
    if not table_path:
        return features.build_model_input(*Inputs.unlabelled(spark, data_dir).year())
    return read_table(spark, table_path, SCORING_TABLE_SCHEMA)


def load_training_table_and_model(
    spark: SparkSession, data_dir: str, table_path: str | None, model_dir: str | None
) -> tuple[DataFrame, Model]:
    """Load the ``training_table`` and the saved model in parallel. ``model_dir`` falls back to ``data_dir``."""
    loaders = [
        partial(training_table, spark, data_dir, table_path),
        partial(load_model, spark, model_dir or data_dir),
    ]
    return tuple(run_in_parallel(spark, loaders))


def load_scoring_table_and_model(
    spark: SparkSession, data_dir: str, table_path: str | None, model_dir: str | None
) -> tuple[DataFrame, Model]:
    """Load the ``scoring_table`` and the saved model in parallel. ``model_dir`` falls back to ``data_dir``."""
    loaders = [
        partial(scoring_table, spark, data_dir, table_path),
        partial(load_model, spark, model_dir or data_dir),
    ]
    return tuple(run_in_parallel(spark, loaders))


def load_split_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Checkpoint the ``training_table`` and add the ``split`` column shared by all models."""
    return assign_split(checkpoint(training_table(spark, data_dir, table_path)), SEED)


def load_delivered_files(
    spark: SparkSession,
    data_dir: str,
    with_zero_bytes: bool = False,
    records_needed: int | None = None,
) -> DataFrame:
    """Read the claim files in ``data_dir`` with ``read_deliveries``. Including zero-byte files adds overhead."""
    path = find_table(spark, data_dir, "claim_files")
    files = read_deliveries(spark, path, records_needed)
    return (
        files.unionByName(find_zero_byte_files(spark, path))
        if with_zero_bytes
        else files
    )
