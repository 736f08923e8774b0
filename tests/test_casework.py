"""Test flag investigation and saved-model analysis jobs against brute-force reference implementations."""

import numpy as np
import pytest

from claimrisk.functions.sql import with_columns, project, create_small_dataframe
from claimrisk.models.storage import load_model
from claimrisk.models.trees import score
from claimrisk.operators import neighbours, ordering
from claimrisk.operators.features import build_model_input
from claimrisk.operators.influence import compute_leave_one_out_features
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.plans import casework, explanation, feature_tables, scoring, updates
from claimrisk.plans.datasets import scoring_table, training_table
from claimrisk.schemas import (
    BENEFICIARY_SCHEMA,
    FEATURE_NAMES,
    INPATIENT_SCHEMA,
    REIMBURSED,
)
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.workspace import stage
from tests.helpers import (
    assert_same_rows,
    create_df,
    compute_roc_auc,
    collect_sorted_tuples,
    run_reference_sql,
)

FEATURE_COLS = list(FEATURE_NAMES)


def test_claim_influence_matches_full_rebuild_without_claim(spark, awkward_dir):
    actual_df = stage(casework.claim_influence(spark, awkward_dir))
    _, claims_df, beneficiaries_df = Inputs.unlabelled(spark, awkward_dir).year()
    flagged_df = scoring.score_providers(spark, awkward_dir).where("predictions = 1")
    counts_df = (
        claims_df.join(flagged_df, "Provider")
        .dropna(subset="ClaimID")
        .groupBy(*actual_df.columns[:3])
        .count()
    )
    assert (
        collect_sorted_tuples(actual_df.select(*actual_df.columns[:4]))
        == collect_sorted_tuples(counts_df)
        != []
    )

    # For each claim, create a synthetic provider that has all of the real provider's other claims.
    cases_df = project(
        actual_df,
        "Provider",
        "margin_without",
        left_out="struct(claim_type, ClaimID)",
        name="to_json(struct(*))",
    )
    remaining_df = with_columns(
        claims_df.join(cases_df, "Provider").where(
            "struct(claim_type, ClaimID) != left_out"
        ),
        Provider="name",
    )
    rebuilt_df = build_model_input(
        project(cases_df, "margin_without", Provider="name"),
        remaining_df.select(*claims_df.columns),
        beneficiaries_df,
    )
    assert (
        score(rebuilt_df, load_model(spark, awkward_dir))
        .where("margin != margin_without")
        .isEmpty()
    )


@pytest.mark.parametrize("amount", [1e18, 1000.1, 0.1, -1e300])
def test_leave_one_out_means_are_independent_of_excluded_amount(spark, amount):
    claims = [
        {
            "claim_type": "outpatient",
            "Provider": "P",
            "ClaimID": f"C{n}",
            "BeneID": f"B{n}",
            REIMBURSED: reimbursed,
        }
        for n, reimbursed in enumerate([amount, 50.0, 50.0])
    ]
    beneficiaries = [
        {"BeneID": claim["BeneID"], "IPAnnualDeductibleAmt": claim[REIMBURSED]}
        for claim in claims
    ]
    recoded_df = recode_beneficiaries(
        create_df(spark, BENEFICIARY_SCHEMA, beneficiaries)
    )
    leave_one_out_df = compute_leave_one_out_features(
        create_df(spark, {"claim_type": "string"} | INPATIENT_SCHEMA, claims),
        recoded_df,
    )
    (row,) = leave_one_out_df.where("ClaimID = 'C0'").collect()
    assert (row.Avg_OP_InscClaimAmtReimbursed, row.Avg_IP_Deductible) == (50, 50)


def test_leave_one_out_features_match_rebuild_for_multi_row_claims(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_ROWS_PER_SLICE", 4)
    rng = np.random.default_rng(5)

    def generate_rows(count, **choices):
        return [
            {
                column: options[rng.integers(len(options))]
                for column, options in choices.items()
            }
            for _ in range(count)
        ]

    beneficiary_ids = [None, *(f"B{n}" for n in range(12))]
    claims = generate_rows(
        240,
        claim_type=["inpatient", "outpatient"],
        Provider=[None, *(f"P{n}" for n in range(24))],
        ClaimID=[None, *"ABCD"],
        BeneID=beneficiary_ids,
        ClaimStartDt=["2009-01-03"],
        ClaimEndDt=[None, *(f"2009-01-0{day}" for day in range(1, 5))],
        ClmDiagnosisCode_1=[None, "1"],
        InscClaimAmtReimbursed=[None, 0.1, 20.0, 300.5],
    )
    beneficiaries = generate_rows(
        18,
        BeneID=beneficiary_ids,
        NoOfMonths_PartACov=[None, 3, 6, 12],
        IPAnnualDeductibleAmt=[None, 0.7, 40.0],
    )
    claims_df = stage(
        create_df(spark, {"claim_type": "string"} | INPATIENT_SCHEMA, claims)
    )
    beneficiaries_df = stage(create_df(spark, BENEFICIARY_SCHEMA, beneficiaries))
    actual_df = stage(
        compute_leave_one_out_features(
            claims_df, recode_beneficiaries(beneficiaries_df)
        )
    )
    key_cols = actual_df.columns[:3]
    assert collect_sorted_tuples(
        actual_df.select(*key_cols, "row_count")
    ) == collect_sorted_tuples(
        claims_df.dropna(subset=key_cols).groupBy(key_cols).count()
    )

    case_id_expr = "Provider || claim_type || ClaimID"
    cases_df = project(
        actual_df, "Provider", left_out="struct(claim_type, ClaimID)", name=case_id_expr
    )
    remaining_df = with_columns(
        claims_df.join(cases_df, "Provider").where(
            "struct(claim_type, ClaimID) != left_out"
        ),
        Provider="name",
    )
    rebuilt_df = build_model_input(
        project(cases_df, Provider="name"),
        stage(remaining_df.select(*claims_df.columns)),
        beneficiaries_df,
    )
    assert_same_rows(
        with_columns(actual_df, Provider=case_id_expr)
        .select("Provider", *FEATURE_COLS)
        .collect(),
        rebuilt_df.collect(),
    )


def test_refresh_replaces_existing_table_in_output_dir(spark, small_dir, tmp_path):
    initial_df = feature_tables.build_scoring_table(spark, small_dir, str(tmp_path))
    for _ in range(2):
        refreshed_df = updates.refresh_scoring_table(
            spark, small_dir, str(tmp_path)
        ).drop("refreshed")
        assert (
            collect_sorted_tuples(scoring_table(spark, "nowhere", str(tmp_path)))
            == collect_sorted_tuples(refreshed_df)
            != collect_sorted_tuples(initial_df)
        )
    assert len(list((tmp_path / "_replaced").iterdir())) == 1


def test_flag_changes_match_tables_before_and_after_delivery(
    spark, small_dir, tmp_path
):
    actual = (
        casework.delivery_flag_changes(spark, small_dir).orderBy("Provider").collect()
    )
    model = load_model(spark, small_dir)
    features_before, features_after = (
        run_reference_sql(job, small_dir)
        .sort_values("Provider")[FEATURE_COLS]
        .to_numpy(float)
        .T
        for job in ("build_scoring_table", "refresh_scoring_table")
    )
    statuses = {
        (0, 0): "unflagged",
        (1, 0): "cleared",
        (0, 1): "newly_flagged",
        (1, 1): "still_flagged",
    }
    for row, old_prob, new_prob in zip(
        actual,
        model.probabilities(features_before),
        model.probabilities(features_after),
        strict=True,
    ):
        assert row[1:4] == (
            pytest.approx(old_prob),
            pytest.approx(new_prob),
            statuses[old_prob > 0.5, new_prob > 0.5],
        )
        assert (
            (row.main_change is None)
            == (row.contribution_change is None)
            == (old_prob == new_prob)
        )
    assert any(row.main_change for row in actual)

    feature_tables.build_scoring_table(spark, small_dir, f"{tmp_path}/before")
    updates.refresh_scoring_table(spark, small_dir, f"{tmp_path}/after")
    assert_same_rows(
        casework.delivery_flag_changes(
            spark, small_dir, f"{tmp_path}/before", f"{tmp_path}/after"
        ).collect(),
        actual,
    )
    assert scoring.score_providers(
        spark, small_dir, f"{tmp_path}/after"
    ).count() == len(actual)


def test_similar_cases_approximate_nearest_neighbours(
    spark, sample_dir, training_path, scoring_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_CENTRE", 10)
    actual = casework.similar_known_cases(
        spark, sample_dir, training_path, scoring_path
    ).collect()
    known_pdf = (
        training_table(spark, sample_dir, training_path)
        .toPandas()
        .set_index("Provider")
    )
    queries_pdf = (
        scoring_table(spark, sample_dir, scoring_path).toPandas().set_index("Provider")
    )
    feature_ranges = (
        known_pdf[FEATURE_COLS].max() - known_pdf[FEATURE_COLS].min()
    ).replace(0, 1)
    is_close = []
    for row in actual:
        distances = np.sqrt(
            (
                (
                    (
                        known_pdf[FEATURE_COLS]
                        - queries_pdf.loc[row.Provider, FEATURE_COLS]
                    )
                    / feature_ranges
                )
                ** 2
            ).sum(axis=1)
        )
        assert (row.distance, row.known_label) == (
            pytest.approx(distances[row.known_provider]),
            known_pdf.label[row.known_provider],
        )
        is_close.append(row.distance <= 1.1 * np.sort(distances)[row.case_rank - 1])
    assert (
        len(actual)
        == 5 * run_reference_sql("score_providers", sample_dir).predictions.sum()
    )
    assert np.mean(is_close) >= 0.95


def test_exact_search_returns_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_CENTRE", 4)
    points = np.random.default_rng(2).integers(0, 9, (450, 4)).tolist()
    rows = [(f"P{index:03d}", *point) for index, point in enumerate(points)]
    ddl = "Provider string, a int, b int, c int, d int"
    queries_df = create_small_dataframe(spark, rows[:50], ddl)
    known_df = create_small_dataframe(spark, rows[50:], ddl)
    actual_df = neighbours.find_nearest_providers(
        queries_df, known_df, list("abcd"), count=3, probes=1, exact=True
    )
    assert collect_sorted_tuples(
        actual_df.select("Provider", "case_rank", "known_provider")
    ) == [
        (query[0], rank, provider)
        for query in rows[:50]
        for rank, (_, provider) in enumerate(
            sorted((squared_distance(query, row), row[0]) for row in rows[50:])[:3], 1
        )
    ]


def squared_distance(left_row, right_row):
    return sum((x - y) ** 2 for x, y in zip(left_row[1:], right_row[1:]))


def test_calibration_pools_adjacent_violators_and_reuses_saved_curve_without_labels(
    spark, sample_dir, training_path, scoring_path, tmp_path
):
    result_df = scoring.score_calibration(
        spark, sample_dir, scoring_path, None, training_path, str(tmp_path)
    )
    result_pdf = result_df.toPandas()
    groups = (
        result_pdf[result_pdf.population == "labelled"]
        .groupby("probability")
        .label.agg(["sum", "size"])
    )
    pools = []
    for pool in np.column_stack([groups, np.ones(len(groups))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    fitted = [
        fraud_count / size
        for fraud_count, size, n_groups in pools
        for _ in range(int(n_groups))
    ]
    np.testing.assert_allclose(
        result_pdf.calibrated_probability,
        np.interp(result_pdf.probability, groups.index, fitted),
        atol=1e-9,
    )

    rescored_df = scoring.score_calibration(
        spark, "nowhere", scoring_path, sample_dir, curve_path=str(tmp_path)
    )
    assert collect_sorted_tuples(rescored_df) == collect_sorted_tuples(
        result_df.where("population = 'scoring'")
    )


def test_permutation_importance_approximates_mean_auc_drop(
    spark, sample_dir, training_path
):
    actual = (
        explanation.permutation_importance(spark, sample_dir, training_path)
        .orderBy("importance_rank")
        .collect()
    )
    training_pdf = training_table(spark, sample_dir, training_path).toPandas()
    model = load_model(spark, sample_dir)
    rng = np.random.default_rng(1)

    def compute_auc(features_pdf):
        return compute_roc_auc(
            training_pdf.label,
            model.margins(features_pdf[FEATURE_COLS].to_numpy(float).T),
        )

    assert len(actual) == len(FEATURE_COLS) and [
        row.auc_drop for row in actual
    ] == sorted((row.auc_drop for row in actual), reverse=True)
    for row in actual:
        mean_auc = np.mean(
            [
                compute_auc(
                    training_pdf.assign(
                        **{row.feature: rng.permutation(training_pdf[row.feature])}
                    )
                )
                for _ in range(8)
            ]
        )
        assert (
            row.baseline_auc == pytest.approx(compute_auc(training_pdf))
            and len(row.shuffled_aucs) == 5
        )
        assert row.auc_drop == pytest.approx(
            row.baseline_auc - mean_auc, abs=0.3 / np.sqrt(training_pdf.label.sum())
        )
    assert actual[0].auc_drop > 0.005
