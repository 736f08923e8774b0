"""Test that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pytest

from claimrisk.operators.claim_statistics import estimated_volumes
from claimrisk.plans import exploration, sql
from tests.helpers import assert_same_rows, create_duckdb_connection


def test_amount_quantiles_are_within_rank_error_bound(spark, sample_dir):
    query = "SELECT claim_type, label, reimbursed FROM $claims JOIN $labels USING (Provider) WHERE reimbursed NOT NULL"
    groups = (
        create_duckdb_connection(sample_dir)
        .execute(sql.inline_subqueries(query))
        .df()
        .groupby(["claim_type", "label"])
    )
    quantiles = exploration.approx_amount_quantiles(spark, sample_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for row in quantiles:
        amounts = groups.get_group((row.claim_type, row.label)).reimbursed.to_numpy()
        assert row.row_count == len(amounts) and row.amount in amounts
        assert (
            np.sum(amounts < row.amount)
            <= (row.per_mille + 1) / 1000 * len(amounts) + 1
        )
        assert (
            np.sum(amounts <= row.amount)
            >= (row.per_mille - 1) / 1000 * len(amounts) - 1
        )


def test_small_providers_are_counted_exactly(spark, awkward_dir):
    query = """SELECT Provider, count(*), count(DISTINCT ClaimID), count(DISTINCT BeneID)
        FROM $claims WHERE Provider IS NOT NULL GROUP BY Provider"""
    exact_counts = (
        create_duckdb_connection(awkward_dir)
        .sql(sql.inline_subqueries(query))
        .fetchall()
    )
    assert_same_rows(
        exploration.approx_provider_counts(spark, awkward_dir).collect(), exact_counts
    )


def test_large_provider_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    claims_df = spark.range(300_000).selectExpr(
        "'P1' AS Provider", "concat('C', id) AS ClaimID", "string(NULL) AS BeneID"
    )
    baseline = estimated_volumes(claims_df).first()
    duplicated = estimated_volumes(claims_df.union(claims_df).repartition(3)).first()
    assert (
        baseline.approx_claims
        == duplicated.approx_claims
        == pytest.approx(300_000, rel=0.05)
    )
    assert (baseline.row_count, duplicated.row_count, baseline.approx_patients) == (
        300_000,
        600_000,
        0,
    )
