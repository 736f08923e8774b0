"""Output tables that are fully replaced on each write. External tools read the current table at ``<folder>/data``.

A new table is written to a staging folder and then swapped in with two moves. On an object store, even a single move
is a non-atomic, file-by-file copy. Each step is therefore recorded in a journal of empty marker files, and the next
reader or writer completes any interrupted swap. A table becomes current as soon as it is fully written.

Readers cannot distinguish an interrupted swap from one in progress, so a concurrent job may complete any step.
"""

import logging
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimrisk.functions.sql import with_columns, quoted
from claimrisk.functions.values import format_plain_decimal
from claimrisk.sources import filesystem

log = logging.getLogger(__name__)

DATA_SUBDIR = "data"
# Readers skip names that begin with an underscore.
REPLACED = "_replaced"
_INCOMING = "_incoming"
_JOURNAL = "_journal"
_OWN_MARKER = "_claimrisk"

# Swap steps, in order: new table staged, old table archived, new table moved into place.
_WRITTEN = "1-written"
_CLEARED = "2-cleared"
_DONE = "3-done"

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class _SwapJournalEntry(NamedTuple):
    """A journal entry for one swap step. Entries sort by swap ``number``, then by ``step`` within a swap."""

    number: int
    edition: str
    step: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}.{self.edition}"


def has_output(spark: SparkSession, folder: str) -> bool:
    """Recover any interrupted swap and return whether ``<folder>/data`` holds a fully written output table."""
    _recover_last_swap(spark, folder)
    return _has_ownership_marker(spark, folder)


def write_csv(frame: DataFrame, folder: str, edition: str | None = None) -> str:
    """Write CSV part files with a header to ``<folder>/data`` and return that path.

    The previous table is replaced only after the new one is fully written. It is archived under
    ``<folder>/_replaced``, leaving deletion to the storage retention policy. Nothing else in the folder is modified.

    ``edition`` is an idempotency key (letters, digits and hyphens). The write is skipped if that edition is current.
    """
    formatted_doubles = {
        name: format_plain_decimal(quoted(name))
        for name, dtype in frame.dtypes
        if dtype == "double"
    }
    writer = (
        with_columns(frame, **formatted_doubles)
        .write.format("csv")
        .options(**_CSV_DIALECT, lineSep="\n")
    )
    return _replace(frame.sparkSession, writer, folder, edition)


def write_parquet(frame: DataFrame, folder: str) -> str:
    """Write Parquet to ``<folder>/data`` and return that path; see ``write_csv`` for the replacement semantics."""
    return _replace(frame.sparkSession, frame.write.format("parquet"), folder)


def _has_ownership_marker(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{DATA_SUBDIR}/{_OWN_MARKER}")


def _replace(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    edition: str | None = None,
) -> str:
    path = f"{folder}/{DATA_SUBDIR}"
    last_swap = _recover_last_swap(spark, folder)
    if filesystem.exists(spark, path):
        if not _has_ownership_marker(spark, folder):
            raise FileExistsError(
                f"{path} was not written by this library; choose another output folder."
            )
        if edition and last_swap and last_swap.edition.partition("-")[2] == edition:
            return path
    new_edition = f"{uuid.uuid4().hex[:8]}-{edition or DATA_SUBDIR}"
    staging_path = f"{folder}/{_INCOMING}/{new_edition}"
    writer.save(staging_path)
    for marker in (_OWN_MARKER, f"_{new_edition}"):
        filesystem.create_marker(spark, f"{staging_path}/{marker}")
    # Re-read the journal: the write can take hours, and other jobs may have replaced the table in the meantime.
    last_swap = _recover_last_swap(spark, folder)
    _complete_swap(
        spark,
        folder,
        _write_journal_entry(
            spark,
            folder,
            _SwapJournalEntry(
                last_swap.number + 1 if last_swap else 1, new_edition, _WRITTEN
            ),
        ),
    )
    log.info("Wrote %s", path)
    return path


def _recover_last_swap(spark: SparkSession, folder: str) -> _SwapJournalEntry | None:
    """Return the latest swap in ``folder``, if any, completing it first if it was interrupted."""
    entries = (
        name.split(".") for name in filesystem.list_names(spark, f"{folder}/{_JOURNAL}")
    )
    last_swap = max(
        (
            _SwapJournalEntry(int(number), edition, step)
            for number, edition, step in entries
        ),
        default=None,
    )
    if last_swap and last_swap.step != _DONE:
        log.warning(
            "Finishing the replacement of %s/%s, which was cut short",
            folder,
            DATA_SUBDIR,
        )
        _complete_swap(spark, folder, last_swap)
    return last_swap


def _complete_swap(spark: SparkSession, folder: str, swap: _SwapJournalEntry) -> None:
    """Run the steps of ``swap`` not yet in the journal. Each is idempotent, even after a partial attempt."""
    path = f"{folder}/{DATA_SUBDIR}"
    staging_path = f"{folder}/{_INCOMING}/{swap.edition}"
    # A concurrent reader may have completed the swap. The current table is then the new one and must not be archived.
    if not filesystem.exists(
        spark, _journal_entry_path(folder, swap._replace(step=_CLEARED))
    ):
        if filesystem.exists(spark, path):
            archive_path = (
                f"{folder}/{REPLACED}/{swap.number - 1:06d}-{uuid.uuid4().hex[:8]}"
            )
            _move_if_exists(spark, path, archive_path)
            # If the swap completed after the journal check, the new table was just archived and must be restored.
            if filesystem.exists(spark, f"{archive_path}/_{swap.edition}"):
                staging_path = archive_path
        _write_journal_entry(spark, folder, swap._replace(step=_CLEARED))
    if filesystem.exists(spark, path):
        for name in sorted(
            set(filesystem.list_names(spark, staging_path))
            - set(filesystem.list_names(spark, path))
        ):
            _move_if_exists(spark, f"{staging_path}/{name}", f"{path}/{name}")
    else:
        _move_if_exists(spark, staging_path, path)
    if not _has_ownership_marker(spark, folder):
        raise OSError(
            f"The table that was written to {staging_path} is neither there nor at {path}."
        )
    _write_journal_entry(spark, folder, swap._replace(step=_DONE))


def _move_if_exists(spark: SparkSession, source: str, target: str) -> None:
    try:
        filesystem.move(spark, source, target)
    except (OSError, Py4JJavaError):
        if filesystem.exists(spark, source):
            raise


def _journal_entry_path(folder: str, entry: _SwapJournalEntry) -> str:
    return f"{folder}/{_JOURNAL}/{entry.name}.{entry.step}"


def _write_journal_entry(
    spark: SparkSession, folder: str, entry: _SwapJournalEntry
) -> _SwapJournalEntry:
    try:
        filesystem.create_marker(spark, _journal_entry_path(folder, entry))
    except Py4JJavaError:
        if not filesystem.exists(spark, _journal_entry_path(folder, entry)):
            raise
    return entry
