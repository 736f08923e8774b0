"""Test feature build shuffles: per-column value counts for modes, and skew handling for hot beneficiary keys."""

import pytest

from claimrisk.operators import tallies
from claimrisk.operators.features import build_provider_features
from claimrisk.operators.joins import find_hot_keys
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.schemas import (
    BENEFICIARY_FEATURES,
    BENEFICIARY_SCHEMA,
    INPATIENT_FEATURES,
    INPATIENT_SCHEMA,
    PATIENTS,
)
from claimrisk.sources.workspace import stage
from tests.helpers import get_executed_plan, create_df


def test_mode_value_counts_scale_with_distinct_values_not_combinations(spark):
    measures = [
        "id % 7 - 3 AS hospital_days",
        "id % 5 AS claim_days",
        "id % 11 AS disease_count",
    ]
    claims_df = spark.range(7 * 5 * 11).selectExpr(
        "'P' AS Provider", *measures, "bigint(NULL) AS treatment_count"
    )
    value_counts_df = tallies.add_up(tallies.votes(claims_df, INPATIENT_FEATURES))
    assert value_counts_df.count() == 7 + 5 + 11
    (modes_df,) = tallies.finalize_aggregates(
        {tallies.VOTES: value_counts_df}, INPATIENT_FEATURES[4:]
    )
    assert modes_df.collect() == [("P", -3, 0, 0, None)]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    assert find_hot_keys(df, "key") == ["hot"]
    assert find_hot_keys(df.filter("key IS NULL"), "key") == []


def test_hot_beneficiary_is_preaggregated_before_join_and_weighted_by_row_count(spark):
    rows = [("hot", float(n), 3 + n % 2) for n in range(1000)] + [("twice", 7.0, 4)] * 2
    columns = ["BeneID", "IPAnnualDeductibleAmt", "NoOfMonths_PartACov"]
    recoded_df = recode_beneficiaries(
        create_df(spark, BENEFICIARY_SCHEMA, [dict(zip(columns, row)) for row in rows])
    )
    assert tallies.build_beneficiary_partials(recoded_df)[PATIENTS].count() == 3

    bene_ids = ("hot", "twice", "unknown", None)
    claim_rows = [
        {"claim_type": "inpatient", "Provider": "P", "BeneID": bene_id}
        for bene_id in bene_ids
    ]
    claims_df = create_df(
        spark, {"claim_type": "string"} | INPATIENT_SCHEMA, claim_rows
    )
    (row,) = build_provider_features(
        claims_df, BENEFICIARY_FEATURES, recoded_df
    ).collect()
    assert (row.Total_Beneficiaries, row.Avg_PartA_Months) == (1003, 4)
    assert row.Avg_IP_Deductible == pytest.approx((499_500 + 14) / 1002)


def test_beneficiaries_are_not_broadcast_even_when_file_is_small(spark):
    beneficiary_rows = [
        {"BeneID": f"B{n}", "NoOfMonths_PartACov": 12 if n else 3} for n in range(50)
    ]
    recoded_df = recode_beneficiaries(
        stage(create_df(spark, BENEFICIARY_SCHEMA, beneficiary_rows))
    )
    claim_rows = [
        {"claim_type": "inpatient", "Provider": "P", "BeneID": f"B{n}"}
        for n in range(3)
    ]
    claims_df = create_df(
        spark, {"claim_type": "string"} | INPATIENT_SCHEMA, claim_rows
    )
    features_df = build_provider_features(claims_df, BENEFICIARY_FEATURES, recoded_df)
    assert "Broadcast" not in get_executed_plan(features_df)
    assert [
        (row.Total_Beneficiaries, row.Avg_PartA_Months) for row in features_df.collect()
    ] == [(3, 12)]
