"""Test isolation forest outlier detection."""

import math

import numpy as np
import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models.isolation import (
    OUTLIER,
    expected_path_length,
    fit_isolation_forest,
    flag_outliers,
)
from claimrisk.plans import outliers
from claimrisk.plans.datasets import training_table
from tests.helpers import assert_matches_reference_sql, collect_sorted_tuples


def simulate_isolation_forest_scores(points, query_points, n_trees=400):
    """Estimate each query point's anomaly score by simulating random splits, without building trees."""
    rng = np.random.default_rng(7)
    path_lengths = np.zeros(len(query_points))
    for _ in range(n_trees):
        root_sample = rng.choice(points, 256, replace=False)
        for index, point in enumerate(query_points):
            sample, depth = root_sample, 0
            while depth < 8 and np.ptp(sample, axis=0).any():
                column = rng.choice(np.flatnonzero(np.ptp(sample, axis=0)))
                threshold = rng.uniform(
                    sample[:, column].min(), sample[:, column].max()
                )
                sample = sample[
                    (sample[:, column] <= threshold) == (point[column] <= threshold)
                ]
                depth = depth + 1
            path_lengths[index] += depth + expected_path_length(len(sample))
    return 2 ** (-path_lengths / n_trees / expected_path_length(256))


def test_scores_match_simulation_with_duplicate_rows(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [[[40.0, -40.0]], np.ones((1000, 2)), rng.normal(size=(2000, 2))]
    )
    df = create_small_dataframe(spark, points.tolist(), "x double, y double")
    forest = fit_isolation_forest(df, ["x", "y"])
    assert {tree.cover for tree in forest.trees} == {256}
    assert forest == fit_isolation_forest(df.repartition(5), ["x", "y"])

    rows_by_point = {(row.x, row.y): row for row in flag_outliers(df, forest).collect()}
    query_points = points[::120]
    errors = np.abs(
        [rows_by_point[tuple(point)].anomaly_score for point in query_points]
        - simulate_isolation_forest_scores(points, query_points)
    )
    assert errors.max() < 0.05 and errors.mean() < 0.015
    assert rows_by_point[40.0, -40.0].verdict == OUTLIER


@pytest.mark.parametrize("values", [[1.0], [None, 0.0, 0.0]])
def test_indistinguishable_rows_are_not_outliers(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    scored_rows = flag_outliers(df, fit_isolation_forest(df, ["x"], trees=4)).collect()
    assert [(row.anomaly_score, row.verdict) for row in scored_rows] == [
        (0.5, 1)
    ] * len(values)


def test_removes_most_anomalous_half_percent_of_providers(
    spark, sample_dir, training_path, tmp_path, report
):
    scored_df = outliers.remove_outliers(
        spark, sample_dir, training_path, str(tmp_path)
    )
    verdicts = [row.verdict for row in scored_df.orderBy("anomaly_score").collect()]
    n_outliers = math.ceil((len(verdicts) - 1) / 200)
    assert verdicts == [1] * (len(verdicts) - n_outliers) + [-1] * n_outliers
    inliers_df = training_table(spark, sample_dir, training_path).join(
        scored_df.where("verdict = 1"), "Provider", "left_semi"
    )
    assert collect_sorted_tuples(
        training_table(spark, sample_dir, str(tmp_path))
    ) == collect_sorted_tuples(inliers_df)
    assert (
        f"before outlier removal: {len(verdicts)}; after: {len(verdicts) - n_outliers}"
        in report.text
    )


def test_claim_scoring_preserves_rows_and_is_deterministic(spark, awkward_dir):
    scored_df = outliers.claim_anomaly_scores(spark, awkward_dir)
    assert_matches_reference_sql(
        scored_df.drop("anomaly_score", "verdict"), "prepare_inpatient", awkward_dir
    )
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        outliers.claim_anomaly_scores(spark, awkward_dir)
    )
    scored_pdf = scored_df.toPandas()
    assert list(scored_pdf.verdict == OUTLIER) == list(
        scored_pdf.anomaly_score > np.percentile(scored_pdf.anomaly_score, 99.5)
    )
