"""Versioned storage with atomic commits for models and incrementally loaded tables.

Each write goes to a new subfolder and is committed by creating an empty marker of the same name in ``_committed``.
Nothing is overwritten or deleted, so the last committed state stays readable after any interruption. Concurrent writes
to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import with_columns
from claimrisk.operators.merges import LOAD_NO, MergeRule
from claimrisk.sources import filesystem

# Subfolder of a job's output folder that holds its incremental table.
TABLE = "table"
_MERGE_RULE = "_merge_rule"
_COMMIT_MARKERS = "_committed"
_COMPACTED = "_compacted"


class Version(NamedTuple):
    number: int
    name: str
    path: str


def list_committed_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the committed versions in ``folder``, oldest first."""
    versions = []
    for marker in filesystem.list_names(spark, f"{folder}/{_COMMIT_MARKERS}"):
        number, _, name = marker.split("-", 2)
        versions.append(Version(int(number), name, f"{folder}/{marker}"))
    return sorted(versions)


@contextmanager
def new_version(
    spark: SparkSession, folder: str, name: str, earlier: Sequence[Version]
) -> Iterator[Version]:
    """Yield the next version after ``earlier`` for writing, and commit it if the context exits without an error."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"A version name takes letters, digits, '_', '.' and '-' only, not {name!r}."
        )
    number = max((version.number for version in earlier), default=0) + 1
    marker = f"{number:06d}-{uuid.uuid4().hex[:8]}-{name}"
    yield Version(number, name, f"{folder}/{marker}")
    filesystem.create_marker(spark, f"{folder}/{_COMMIT_MARKERS}/{marker}")


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version under ``path``, or ``path`` itself if it has no versions."""
    versions = list_committed_versions(spark, path)
    return versions[-1].path if versions else path


class StoredTable:
    """A merge-on-read Parquet table whose write cost scales with the size of each load rather than the table.

    Loads are append-only. On read, ``merge`` resolves the rows of all loads, tagged with ``_load_no``, into the current
    rows; a single load must not require merging. Loads are compacted into one when their count exceeds ``max_loads``.
    A ``MergeRule`` is persisted with the table, so ``open`` only needs the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        max_loads: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self._merge = merge
        self._max_loads = max_loads
        self._versions = list_committed_versions(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTable | None":
        """Open the table in ``folder`` with its persisted merge rule, or return None if it has no loads."""
        if not filesystem.exists(spark, f"{folder}/{_COMMIT_MARKERS}"):
            return None
        rules = filesystem.list_names(spark, f"{folder}/{_MERGE_RULE}")
        return cls(spark, folder, MergeRule.parse(rules[0]) if rules else None)

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [
            version.name for version in self._versions if version.name != _COMPACTED
        ]

    def apply(self, name: str, df: DataFrame) -> None:
        """Append ``df`` as the load ``name``. Does nothing if that load is already committed."""
        if name in self.loads():
            return
        self._write(name, df)
        if self._merge and len(self._live_versions()) > self._max_loads:
            self._write(_COMPACTED, self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads."""
        versions = self._live_versions()
        df = self._scan(versions)
        return (self._merge(df) if self._merge and len(versions) > 1 else df).drop(
            LOAD_NO
        )

    def read_unmerged(self) -> DataFrame:
        """Return the current rows plus any superseded rows not yet compacted. Requires no shuffle."""
        return self._scan(self._live_versions()).drop(LOAD_NO)

    def _write(self, name: str, df: DataFrame) -> None:
        if isinstance(self._merge, MergeRule) and not filesystem.exists(
            self.spark, f"{self.folder}/{_MERGE_RULE}/*"
        ):
            filesystem.create_marker(
                self.spark, f"{self.folder}/{_MERGE_RULE}/{self._merge}"
            )
        with new_version(self.spark, self.folder, name, self._versions) as version:
            with_columns(df, **{LOAD_NO: str(version.number)}).write.parquet(
                version.path
            )
        self._versions.append(version)

    def _live_versions(self) -> list[Version]:
        last_compaction = max(
            (
                version.number
                for version in self._versions
                if version.name == _COMPACTED
            ),
            default=0,
        )
        return [
            version for version in self._versions if version.number >= last_compaction
        ]

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been loaded into {self.folder}.")
        return self.spark.read.parquet(*(version.path for version in versions))
