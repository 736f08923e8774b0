"""Validation checks that jobs run on raw inputs before processing them."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.values import ISO_DATE_FORMATS
from claimrisk.operators import quality
from claimrisk.session import run_in_parallel
from claimrisk.sources.inputs import Inputs

log = logging.getLogger(__name__)


def require_rows(inputs: Inputs, *names: str) -> None:
    """Raise if any of the named inputs (all four by default) is missing or empty. Reads one row from each."""
    tables = inputs.tables(*names)
    for name, is_empty in zip(
        tables,
        run_in_parallel(inputs.spark, [table.isEmpty for table in tables.values()]),
    ):
        if is_empty:
            raise ValueError(f"The {name} input at {inputs.paths[name]} is empty.")


def report_size(inputs: Inputs, name: str, row_count: int | None = None) -> None:
    """Log an input's row and column counts. If ``row_count`` is omitted, it is read from the table's file footers."""
    table = inputs[name]
    log.info(
        "Loaded %s: %d rows, %d columns",
        name,
        table.count() if row_count is None else row_count,
        len(table.columns),
    )


def report_unparseable_dates(
    table_name: str, column_name: str, failed_count: int
) -> None:
    """Log a warning if a date column contains unparseable values."""
    if failed_count:
        log.warning(
            "%s: %d unreadable dates in %s count as missing",
            table_name,
            failed_count,
            column_name,
        )


def warn_on_unparseable_dates(
    claim_tables: Mapping[str, DataFrame],
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> None:
    """Call ``report_unparseable_dates`` for each date column of the given raw claim tables."""
    for failure in quality.count_date_parse_failures(
        claim_tables, date_formats
    ).collect():
        report_unparseable_dates(
            failure.table_name, failure.column_name, failure.failed_count
        )
