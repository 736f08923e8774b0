"""Row-level preparation of the raw inputs. All transformations are narrow, so none triggers a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.recodes import condition_flag, fraud_label, renal_flag
from claimrisk.functions.sql import with_columns, project, quoted
from claimrisk.functions.values import ISO_DATE_FORMATS, days_between, count_non_null
from claimrisk.schemas import (
    CLAIM_DATES,
    CONDITIONS,
    DEDUCTIBLE,
    DEMOGRAPHICS,
    DIAGNOSIS_CODE_COLUMNS,
    INPATIENT,
    INPATIENT_SCHEMA,
    OUTPATIENT,
    PROCEDURE_CODE_COLUMNS,
    REIMBURSED,
    RENAL,
    STAY_DATES,
)

CLAIM_IDS = ("Provider", "BeneID", "ClaimID")
CLAIM_AMOUNTS = (REIMBURSED, DEDUCTIBLE)
CLAIM_MEASURES = ("hospital_days", "claim_days", "disease_count", "treatment_count")
# Any difference of two valid dates fits in this many bits, sign included.
CLAIM_MEASURE_BITS = 19
PREPARED_COLUMNS = ("claim_type", *CLAIM_IDS, *CLAIM_AMOUNTS, *CLAIM_MEASURES)

# Prefixes and base names of the output columns in a table of a single claim type.
_PREFIXES = {INPATIENT: "IP_", OUTPATIENT: "OP_"}
_OUTPUT_COLUMN_NAMES = {
    "ClaimID": "ClaimID",
    REIMBURSED: REIMBURSED,
    DEDUCTIBLE: DEDUCTIBLE,
    "hospital_days": "Number_of_Days_in_Hospital",
    "claim_days": "Claim_Days",
    "disease_count": "Unique_Disease_Count",
    "treatment_count": "Unique_Treatment_Count",
}


def prepare_claims(
    claims_df: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Project raw claims tagged with ``claim_type`` to IDs, amounts, durations in days and code counts.

    Columns outside the raw claim schema are passed through after ``PREPARED_COLUMNS``.
    """
    measure_exprs = _measure_exprs(claims_df.columns, date_formats)
    measure_exprs["hospital_days"] = (
        f"if(claim_type = '{INPATIENT}', {measure_exprs['hospital_days']}, NULL)"
    )
    passthrough_exprs = {
        name: quoted(name)
        for name in claims_df.columns
        if name not in (*INPATIENT_SCHEMA, *PREPARED_COLUMNS)
    }
    return project(
        claims_df,
        "claim_type",
        *CLAIM_IDS,
        *CLAIM_AMOUNTS,
        **measure_exprs,
        **passthrough_exprs,
    )


def prepare_prefixed_claims(
    claims_df: DataFrame,
    claim_type: str,
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Prepare raw claims of one type, using the ``IP_`` or ``OP_`` output column names.

    Columns outside the raw claim schema are passed through at the end, unless their name collides with an output column.
    """
    column_exprs = {
        name: name for name in ("ClaimID", *CLAIM_AMOUNTS)
    } | _measure_exprs(claims_df.columns, date_formats)
    if claim_type != INPATIENT:
        del column_exprs["hospital_days"]
    prefixed_exprs = {
        _PREFIXES[claim_type] + _OUTPUT_COLUMN_NAMES[name]: expr
        for name, expr in column_exprs.items()
    }
    reserved_names = {name.lower() for name in (*INPATIENT_SCHEMA, *prefixed_exprs)}
    passthrough_exprs = {
        name: quoted(name)
        for name in claims_df.columns
        if name.lower() not in reserved_names
    }
    return project(
        claims_df, "Provider", "BeneID", **prefixed_exprs, **passthrough_exprs
    )


def _measure_exprs(
    columns: Sequence[str], date_formats: Sequence[str]
) -> dict[str, str]:
    return {
        "hospital_days": (
            days_between(*STAY_DATES, date_formats)
            if set(STAY_DATES) <= set(columns)
            else "bigint(NULL)"
        ),
        "claim_days": days_between(*CLAIM_DATES, date_formats),
        "disease_count": count_non_null(
            name for name in DIAGNOSIS_CODE_COLUMNS if name in columns
        ),
        "treatment_count": count_non_null(
            name for name in PROCEDURE_CODE_COLUMNS if name in columns
        ),
    }


def recode_beneficiaries(
    beneficiaries_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Drop the demographic columns and recode the disease flags that are present to 0 or 1.

    Unrecognised codes become null if ``strict``; otherwise the numeric ones are left unchanged.
    """
    recoders = {RENAL: renal_flag, **dict.fromkeys(CONDITIONS, condition_flag)}
    flag_exprs = {
        name: recode(name, strict)
        for name, recode in recoders.items()
        if name in beneficiaries_df.columns
    }
    return with_columns(beneficiaries_df, **flag_exprs).drop(*DEMOGRAPHICS)


def provider_labels(providers_df: DataFrame) -> DataFrame:
    """Return each ``Provider`` with its 0/1 fraud ``label``."""
    return project(providers_df, "Provider", label=fraud_label())
