"""Input schemas and provider feature definitions."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

# Column name to Spark SQL type, in column order.
Schema = dict[str, str]

LABEL = "PotentialFraud"
INPATIENT = "inpatient"
OUTPATIENT = "outpatient"
IDS = "ids"
PATIENTS = "patients"

REIMBURSED = "InscClaimAmtReimbursed"
DEDUCTIBLE = "DeductibleAmtPaid"
CLAIM_DATES = ("ClaimStartDt", "ClaimEndDt")
STAY_DATES = ("AdmissionDt", "DischargeDt")
DIAGNOSIS_CODE_COLUMNS = tuple(f"ClmDiagnosisCode_{i}" for i in range(1, 11))
PROCEDURE_CODE_COLUMNS = tuple(f"ClmProcedureCode_{i}" for i in range(1, 7))

RENAL = "RenalDiseaseIndicator"
DEMOGRAPHICS = ("DOB", "DOD", "Gender", "Race", "State", "County")

# Beneficiary columns, spelled as in the source data, mapped to the provider features derived from them.
COVERAGE_MONTHS = {
    "NoOfMonths_PartACov": "Avg_PartA_Months",
    "NoOfMonths_PartBCov": "Avg_PartB_Months_Mode",
}
CONDITIONS = {
    "ChronicCond_Alzheimer": "Alzheimer_Count",
    "ChronicCond_Heartfailure": "HeartFailure_Count",
    "ChronicCond_KidneyDisease": "KidneyDisease_Count",
    "ChronicCond_Cancer": "Cancer_Count",
    "ChronicCond_ObstrPulmonary": "Pulmonary_Count",
    "ChronicCond_Depression": "Depression_Count",
    "ChronicCond_Diabetes": "Diabetes_Count",
    "ChronicCond_IschemicHeart": "IschemicHeart_Count",
    "ChronicCond_Osteoporasis": "Osteoporosis_Count",
    "ChronicCond_rheumatoidarthritis": "RheumatoidArthritis_Count",
    "ChronicCond_stroke": "Stroke_Count",
}
ANNUAL_AMOUNTS = {
    "IPAnnualReimbursementAmt": "Avg_IP_Reimbursement",
    "IPAnnualDeductibleAmt": "Avg_IP_Deductible",
    "OPAnnualReimbursementAmt": "Avg_OP_Reimbursement",
    "OPAnnualDeductibleAmt": "Avg_OP_Deductible",
}

PROVIDER_SCHEMA: Schema = {"Provider": "string"}

INPATIENT_SCHEMA: Schema = {
    **dict.fromkeys(
        ("ClaimID", "BeneID", "Provider", *CLAIM_DATES, *STAY_DATES), "string"
    ),
    **dict.fromkeys((REIMBURSED, DEDUCTIBLE), "double"),
    **dict.fromkeys(
        ("AttendingPhysician", "OperatingPhysician", "OtherPhysician"), "string"
    ),
    **dict.fromkeys(
        (
            "ClmAdmitDiagnosisCode",
            "DiagnosisGroupCode",
            *DIAGNOSIS_CODE_COLUMNS,
            *PROCEDURE_CODE_COLUMNS,
        ),
        "string",
    ),
}

OUTPATIENT_SCHEMA: Schema = {
    name: dtype
    for name, dtype in INPATIENT_SCHEMA.items()
    if name not in (*STAY_DATES, "DiagnosisGroupCode")
}

CLAIM_SCHEMAS = {INPATIENT: INPATIENT_SCHEMA, OUTPATIENT: OUTPATIENT_SCHEMA}

BENEFICIARY_SCHEMA: Schema = {
    **dict.fromkeys(
        ("BeneID", "DOB", "DOD", "Gender", "Race", RENAL, "State", "County"), "string"
    ),
    **dict.fromkeys((*COVERAGE_MONTHS, *CONDITIONS), "int"),
    **dict.fromkeys(ANNUAL_AMOUNTS, "double"),
}

INPUT_SCHEMAS = {
    "providers": PROVIDER_SCHEMA,
    **CLAIM_SCHEMAS,
    "beneficiaries": BENEFICIARY_SCHEMA,
}


class Statistic(Enum):
    TOTAL = auto()
    MEAN = auto()
    MODE = auto()


@dataclass(frozen=True)
class Feature:
    """A per-provider aggregate of one measure from one source.

    The sources are the provider's ``INPATIENT`` rows, its ``OUTPATIENT`` rows, the distinct claim and patient ``IDS``
    in those rows, and the beneficiary rows of its distinct ``PATIENTS``.
    """

    name: str
    source: str
    statistic: Statistic
    measure: str


# The model inputs, in model order. Nine of the "Avg_" features are modes; saved models depend on these names.
INPATIENT_FEATURES = (
    Feature("IP_Claim_Count", IDS, Statistic.TOTAL, "inpatient_claims"),
    Feature("IP_Benf_Count", IDS, Statistic.TOTAL, "inpatient_patients"),
    Feature("Avg_IP_InscClaimAmtReimbursed", INPATIENT, Statistic.MEAN, REIMBURSED),
    Feature("Avg_IP_DeductibleAmtPaid", INPATIENT, Statistic.MEAN, DEDUCTIBLE),
    Feature(
        "Avg_IP_Number_of_Days_in_Hospital", INPATIENT, Statistic.MODE, "hospital_days"
    ),
    Feature("Avg_IP_Claim_Days", INPATIENT, Statistic.MODE, "claim_days"),
    Feature("Avg_IP_Unique_Disease_Count", INPATIENT, Statistic.MODE, "disease_count"),
    Feature(
        "Avg_IP_Unique_Treatment_Count", INPATIENT, Statistic.MODE, "treatment_count"
    ),
)
OUTPATIENT_FEATURES = (
    Feature("OP_Claim_Count", IDS, Statistic.TOTAL, "outpatient_claims"),
    Feature("OP_Benf_Count", IDS, Statistic.TOTAL, "outpatient_patients"),
    Feature("Avg_OP_InscClaimAmtReimbursed", OUTPATIENT, Statistic.MEAN, REIMBURSED),
    Feature("Avg_OP_DeductibleAmtPaid", OUTPATIENT, Statistic.MEAN, DEDUCTIBLE),
    Feature("Avg_OP_Claim_Days", OUTPATIENT, Statistic.MODE, "claim_days"),
    Feature("Avg_OP_Unique_Disease_Count", OUTPATIENT, Statistic.MODE, "disease_count"),
    Feature(
        "Avg_OP_Unique_Treatment_Count", OUTPATIENT, Statistic.MODE, "treatment_count"
    ),
)
BENEFICIARY_FEATURES = (
    Feature("Total_Beneficiaries", PATIENTS, Statistic.TOTAL, "patients"),
    Feature("RenalDisease_Count", PATIENTS, Statistic.TOTAL, RENAL),
    *(
        Feature(name, PATIENTS, Statistic.TOTAL, column)
        for column, name in CONDITIONS.items()
    ),
    *(
        Feature(name, PATIENTS, Statistic.MODE, column)
        for column, name in COVERAGE_MONTHS.items()
    ),
    *(
        Feature(name, PATIENTS, Statistic.MEAN, column)
        for column, name in ANNUAL_AMOUNTS.items()
    ),
)
FEATURES = (*INPATIENT_FEATURES, *OUTPATIENT_FEATURES, *BENEFICIARY_FEATURES)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)

SCORING_TABLE_SCHEMA: Schema = {
    **PROVIDER_SCHEMA,
    **{
        feature.name: "double" if feature.statistic is Statistic.MEAN else "bigint"
        for feature in FEATURES
    },
}


def group_by_source(features: Iterable[Feature]) -> dict[str, list[Feature]]:
    """Group ``features`` by source, preserving input order."""
    groups: dict[str, list[Feature]] = {}
    for feature in features:
        groups.setdefault(feature.source, []).append(feature)
    return groups
