"""Test jobs against hand-computed results for a small synthetic year, used as both training and scoring data."""

import math
from datetime import date

import pytest

from claimrisk.cli import discover_jobs
from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models.storage import save_model
from claimrisk.models.trees import Node, TreeEnsemble
from claimrisk.operators import billing_patterns, feature_statistics
from claimrisk.schemas import FEATURE_NAMES, INPUT_SCHEMAS, LABEL, REIMBURSED
from tests.awkward_data import write_table
from tests.helpers import assert_same_rows, collect_sorted_tuples

_CLAIM_COLUMNS = (
    "ClaimID",
    "Provider",
    "BeneID",
    "ClaimStartDt",
    REIMBURSED,
    "ClmDiagnosisCode_1",
    "AttendingPhysician",
)
TABLES = {
    "providers": [
        ("Provider", "PotentialFraud"),
        ("A", "Yes"),
        ("B", "No"),
        ("C", "No"),
    ],
    "beneficiaries": [
        ("BeneID", "DOD"),
        ("ann", "2023-02-01"),
        ("ann", "2023-03-31"),
        ("bob", None),
    ],
    "inpatient": [
        (*_CLAIM_COLUMNS, "AdmissionDt", "DischargeDt", "DiagnosisGroupCode"),
        (
            "i1",
            "A",
            "bob",
            "2023-01-01",
            10.0,
            None,
            None,
            "2023-01-01",
            "2023-01-11",
            "g",
        ),
        (
            "i2",
            "B",
            "bob",
            "2023-01-08",
            20.0,
            None,
            None,
            "2023-01-08",
            "2023-01-12",
            "g",
        ),
        (
            "i3",
            "B",
            "bob",
            "2023-01-12",
            60.0,
            None,
            None,
            "2023-01-12",
            "2023-01-14",
            "g",
        ),
    ],
    "outpatient": [
        _CLAIM_COLUMNS,
        ("o1", "A", "ann", "2023-02-05", 10.0, "x", "doc"),
        ("o2", "A", "ann", "2023-03-05", 10.0, "x", "doc"),
        ("o3", "A", "ann", "2023-04-05", 50.0, "y", "doc"),
        ("o4", "B", "bob", "2023-01-05", 5.0, "x", "doc"),
        ("o5", "B", "bob", "2023-01-05", None, "x", None),
    ],
}


def split(feature, threshold, left_value, right_value):
    return Node(
        2,
        None,
        FEATURE_NAMES.index(feature),
        threshold,
        Node(1, left_value),
        Node(1, right_value),
    )


# Margins: 2 for A (three outpatient claims), 1 for B (two inpatient claims) and -2 for C.
MODEL = TreeEnsemble(
    FEATURE_NAMES,
    (split("OP_Claim_Count", 2.0, -1.0, 3.0), split("IP_Claim_Count", 1.0, -1.0, 2.0)),
)
HIGH, MIDDLE, LOW = (1 / (1 + math.exp(-margin)) for margin in (2, 1, -2))
FIRST_QUARTER = date(2023, 3, 31)
SECOND_QUARTER = date(2023, 6, 30)

EXPECTED = {
    "duplicate_billing": [("outpatient", "bob", date(2023, 1, 5), "x", 2, 1, "o4")],
    "overlapping_stays": [("bob", "i1", "i2", "A", "B", 3)],
    "visits_during_stays": [
        ("o4", "B", "bob", date(2023, 1, 5), 5.0),
        ("o5", "B", "bob", date(2023, 1, 5), None),
    ],
    "claims_after_death": [("outpatient", "o3", "A", "ann", FIRST_QUARTER, 5, 50.0)],
    "billing_against_peers": [("A", 1, 10.0, 40.0, 0.25), ("B", 2, 80.0, 20.0, 4.0)],
    "billing_spikes": [("A", date(2023, 4, 1), 1, 50.0, 10.0)],
    "hospital_stay_statistics": [
        (0, "g", 2, 3.0, 2, 2, 4, 4),
        (1, "g", 1, 10.0, 10, 10, 10, 10),
    ],
    "diagnoses_by_label": [
        ("outpatient", "x", 2, 2, 2 / 3),
        ("outpatient", "y", 1, 0, None),
    ],
    "quarterly_score_history": [
        ("A", FIRST_QUARTER, LOW, 0, False),
        ("A", SECOND_QUARTER, HIGH, 1, True),
        ("B", FIRST_QUARTER, MIDDLE, 1, True),
        ("B", SECOND_QUARTER, MIDDLE, 1, False),
        ("C", FIRST_QUARTER, LOW, 0, False),
        ("C", SECOND_QUARTER, LOW, 0, False),
    ],
    "investigation_worklist": [
        ("A", 1, 0.881, 80.0, "OP_Claim_Count", None, None),
        ("B", 2, 0.731, 85.0, "IP_Claim_Count", None, None),
    ],
    "flagged_physicians": [("doc", 2, 2, 75.0, 75.0)],
}


def write_year_dataset(spark, data_dir, tables, model):
    for name, (columns, *rows) in tables.items():
        schema = INPUT_SCHEMAS[name] | ({LABEL: "string"} if LABEL in columns else {})
        for prefix in ("", "scoring_"):
            write_table(
                data_dir / f"{prefix}{name}.parquet",
                schema,
                [dict(zip(columns, row)) for row in rows],
            )
    save_model(spark, model, str(data_dir))
    return str(data_dir)


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    return write_year_dataset(spark, tmp_path_factory.mktemp("by-hand"), TABLES, MODEL)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_result(spark, year, job):
    assert_same_rows(discover_jobs()[job](spark, year).collect(), EXPECTED[job])


def test_equal_amounts_share_rank_and_null_amount_is_unranked(spark, year):
    ranks = dict(
        discover_jobs()["flagged_provider_claims"](spark, year)
        .select("ClaimID", "amount_rank")
        .collect()
    )
    assert ranks == {
        "o3": 1,
        "i1": 2,
        "o1": 2,
        "o2": 2,
        "i3": 1,
        "i2": 2,
        "o4": 3,
        "o5": None,
    }


def test_single_step_risk_propagation(spark, year):
    # Ann visits only A, so her risk is 1. Bob visits A and B, so his is 0.5.
    risks = discover_jobs()["propagate_fraud_risk"](spark, year, steps=1).collect()
    assert_same_rows(
        risks, [("A", 1, 0.15 + 0.85 * 0.75), ("B", 0, 0.85 * 0.5), ("C", 0, 0.0)]
    )


def test_detects_flag_caused_by_unknown_disease_code(spark, tmp_path):
    tables = TABLES | {
        "beneficiaries": [("BeneID", "ChronicCond_Cancer"), ("ann", 9), ("bob", 2)]
    }
    data_dir = write_year_dataset(
        spark,
        tmp_path,
        tables,
        TreeEnsemble(FEATURE_NAMES, (split("Cancer_Count", 5.0, -2.0, 2.0),)),
    )
    assert_same_rows(
        discover_jobs()["recode_sensitive_scores"](spark, data_dir).collect(),
        [("A", HIGH, LOW, True)],
    )


def test_drift_for_upward_shifted_feature(spark):
    baseline_df, shifted_df = (
        create_small_dataframe(spark, [(value,) for value in values], "a double")
        for values in ([1.0, 2.0], [2.0, 3.0])
    )
    # Edges 1 and 2 define three bins. After smoothing by 0.5 per bin, proportions shift from (3, 3, 1)/7 to (1, 3, 3)/7.
    assert_same_rows(
        feature_statistics.compute_drift(baseline_df, shifted_df, ["a"]).collect(),
        [("a", 1.5, 2.5, 4 / 7 * math.log(3), 1)],
    )


def test_peer_comparison_keeps_precision_with_large_amount(spark):
    claims_df = create_small_dataframe(
        spark,
        [("A", "g", 1e18), ("B", "g", 50.0)],
        f"Provider string, DiagnosisGroupCode string, {REIMBURSED} double",
    )
    comparison_df = billing_patterns.billing_against_peers(claims_df)
    assert collect_sorted_tuples(
        comparison_df.select("Provider", "peer_reimbursed")
    ) == [("A", 50), ("B", 1e18)]


def test_correlations_are_null_for_single_provider(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert collect_sorted_tuples(
        feature_statistics.compute_correlations(df, ["a", "b"])
    ) == [("a", "b", None)]
