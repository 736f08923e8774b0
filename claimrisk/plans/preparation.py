"""Load and clean one raw input at a time.

Each job reads its input from ``path`` if given, and otherwise looks it up by name in ``data_dir``. ``date_formats``
lists the Spark datetime patterns accepted for claim dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.recodes import known_label
from claimrisk.functions.sql import with_columns
from claimrisk.functions.values import ISO_DATE_FORMATS
from claimrisk.operators.prepare import prepare_prefixed_claims, recode_beneficiaries
from claimrisk.plans.input_checks import (
    report_size,
    require_rows,
    warn_on_unparseable_dates,
)
from claimrisk.schemas import INPATIENT, OUTPATIENT, OUTPATIENT_SCHEMA
from claimrisk.sources.inputs import Inputs, find_table
from claimrisk.sources.outputs import write_csv
from claimrisk.sources.tables import read_table
from claimrisk.sources.workspace import resolve_output_folder


def load_providers(
    spark: SparkSession,
    data_dir: str | None = None,
    row_limit: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load the providers and add ``label``: 1 for 'Yes', 0 for 'No' and null otherwise."""
    return with_columns(
        _load_validated_input(spark, "providers", data_dir, path, row_limit),
        label=known_label(),
    )


def prepare_inpatient(
    spark: SparkSession,
    data_dir: str | None = None,
    row_limit: int | None = None,
    path: str | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the IDs, amounts, length of stay, claim duration and code counts for each inpatient claim."""
    return _prepare_claim_table(
        _load_validated_input(spark, INPATIENT, data_dir, path, row_limit),
        INPATIENT,
        date_formats,
    )


def prepare_outpatient(
    spark: SparkSession,
    data_dir: str | None = None,
    row_limit: int | None = None,
    path: str | None = None,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the IDs, amounts, claim duration and code counts for each outpatient claim."""
    return _prepare_claim_table(
        _load_validated_input(spark, OUTPATIENT, data_dir, path, row_limit),
        OUTPATIENT,
        date_formats,
    )


def prepare_beneficiaries(
    spark: SparkSession,
    data_dir: str | None = None,
    row_limit: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load the beneficiaries, drop the demographic columns and recode the twelve disease flags to 0 or 1."""
    return recode_beneficiaries(
        _load_validated_input(spark, "beneficiaries", data_dir, path, row_limit)
    )


def export_claims_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the outpatient claims as CSV, and read the files back as a downstream consumer would."""
    folder = resolve_output_folder(spark, output_dir, "outpatient-export")
    write_csv(Inputs.labelled(spark, data_dir)[OUTPATIENT], folder)
    return read_table(spark, folder, OUTPATIENT_SCHEMA)


def _load_validated_input(
    spark: SparkSession,
    name: str,
    data_dir: str | None,
    path: str | None,
    row_limit: int | None,
) -> DataFrame:
    if not (path or data_dir):
        raise ValueError(
            f"Give the path of the {name} input, or the data folder that holds it."
        )
    inputs = Inputs(spark, {name: path or find_table(spark, data_dir, name)}, row_limit)
    require_rows(inputs, name)
    report_size(inputs, name)
    return inputs[name]


def _prepare_claim_table(
    claims: DataFrame, claim_type: str, date_formats: Sequence[str]
) -> DataFrame:
    warn_on_unparseable_dates({claim_type: claims}, date_formats)
    return prepare_prefixed_claims(claims, claim_type, date_formats)
