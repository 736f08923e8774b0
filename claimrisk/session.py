"""Spark session helpers for configuration and parallelism. Explicit session settings always override defaults."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import claimrisk

MAX_PARALLEL_STEPS = 8

# Applied by the CLI. Library callers are responsible for configuring their own session.
RECOMMENDED_SETTINGS = {
    # Most jobs begin with the same feature build. Omitting stage IDs from generated class names lets those classes be
    # compiled and warmed up once per executor instead of once per job.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM never JIT-compiles methods larger than this. Stages that process 30 cleaned columns can exceed the limit,
    # and then run several times faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def enable_pickle_by_value() -> None:
    """Pickle this package's code by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(claimrisk)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with ``settings`` applied, so that they do not affect concurrent jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def repartition_if_small(
    df: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` before expensive per-row work if there may be too few partitions to use every core.

    A streaming DataFrame has no partition count, so pass a batch DataFrame as ``sized_like`` to estimate it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_partitions <= num_cores else df


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE cannot coalesce small but compute-heavy partitions."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def run_in_parallel[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently. Model fits and small writes chain short Spark jobs that leave cores idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
