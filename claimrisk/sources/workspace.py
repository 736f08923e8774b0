"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimrisk.sources import filesystem

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    The setting is optional only in local mode, where it defaults to a subfolder of the Spark warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None) or _folder_in_warehouse(spark)
        )
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    ).rstrip("/")


def _folder_in_warehouse(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/claimrisk-work"
    log.warning(
        "%s is not set, so outputs without a folder of their own go to %s",
        SHARED_FOLDER_SETTING,
        folder,
    )
    return folder


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path for the job in the shared folder."""
    return (
        output_folder.rstrip("/")
        if output_folder
        else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared folder. Data written there is deleted when the application exits."""
    return f"{filesystem.create_scratch_folder(spark, get_shared_folder(spark))}/data"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage, preserving partitioning. This is the cheapest way to reuse it."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, a staged table supports column pruning and gives Spark size statistics for join planning.
    """
    return _stage_at(new_scratch_path(frame.sparkSession), frame, reader)


def stage_first_rows(frame: DataFrame, row_limit: int) -> DataFrame:
    """Stage the first ``row_limit`` rows. A single task scans the splits in order and stops at the limit."""
    return stage(frame.coalesce(1).limit(row_limit))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda frame: _stage_at(f"{folder}/{uuid.uuid4().hex}", frame)


def _stage_at(
    path: str, frame: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    frame.write.parquet(path)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)
