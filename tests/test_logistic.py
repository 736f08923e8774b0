"""Test the logistic regression jobs against reference solutions computed with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from claimrisk.models.logistic import coefficients, fit_logistic
from claimrisk.models.scaling import RangeScaler
from claimrisk.models.storage import load_model
from claimrisk.models.trees import score
from claimrisk.plans import explanation, training
from claimrisk.plans.datasets import training_table
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.sources.tables import read_table

FEATURE_COLS = list(FEATURE_NAMES)


@pytest.fixture(scope="module")
def table(spark, sample_dir, training_path):
    return (
        training_table(spark, sample_dir, training_path)
        .toPandas()
        .set_index("Provider")
        .sort_index()
    )


def build_design_matrix(pdf, train_pdf):
    """Min-max scale features using the ranges in ``train_pdf`` and append a column of ones for the intercept."""
    mins = train_pdf[FEATURE_COLS].min()
    maxs = train_pdf[FEATURE_COLS].max()
    return (
        ((pdf[FEATURE_COLS] - mins) / (maxs - mins).replace(0, 1))
        .assign(intercept=1.0)
        .to_numpy()
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def fit_ridge_logistic_regression(inputs, labels):
    penalty = np.diag([1.0] * len(FEATURE_COLS) + [0.0])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probabilities = sigmoid(inputs @ weights)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def test_scaler_does_not_clip_and_uses_unit_range_for_constant_features(spark):
    scaler = RangeScaler(inputCols=["a", "b"]).fit(
        spark.sql("VALUES (2, 7), (4, 7), (6, 7) AS training (a, b)")
    )
    assert scaler.transform(
        spark.sql("VALUES (4, 7), (8, 9) AS test (a, b)")
    ).collect() == [(0.5, 0), (1.5, 2)]


def test_coefficients_are_optimal_and_ranked(spark, sample_dir, training_path, table):
    actual = (
        training.logistic_coefficients(spark, sample_dir, training_path)
        .toPandas()
        .set_index("Feature")
    )
    expected_weights = fit_ridge_logistic_regression(
        build_design_matrix(table, table), table.label.to_numpy()
    )
    np.testing.assert_allclose(
        actual.Coefficient[FEATURE_COLS], expected_weights[:-1], atol=0.002
    )
    assert actual.sort_values(
        "importance_rank"
    ).abs_Coefficients.is_monotonic_decreasing


def test_l1_fit_minimises_objective_and_selects_expected_features(
    spark, sample_dir, training_path, table
):
    inputs = build_design_matrix(table, table)
    labels = table.label.to_numpy()
    sample_weights = 1.8 * np.where(labels == 1, 0.65, 0.35)

    def objective(weights):
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights))
            + np.abs(weights[:-1]).sum()
        )

    step_size = 4 / np.linalg.norm(inputs.T * sample_weights @ inputs, 2)
    solution = previous = np.zeros(inputs.shape[1])
    for iteration in range(20_000):
        lookahead = solution + iteration / (iteration + 3) * (solution - previous)
        updated = lookahead - step_size * inputs.T @ (
            sample_weights * (sigmoid(inputs @ lookahead) - labels)
        )
        updated[:-1] -= np.clip(updated[:-1], -step_size, step_size)
        solution, previous = updated, solution

    actual = (
        training.sparse_logistic_coefficients(spark, sample_dir, training_path)
        .toPandas()
        .set_index("term")
    )
    assert (
        objective(actual.coefficient[[*FEATURE_COLS, "intercept"]].to_numpy())
        <= objective(solution) * 1.0001
    )
    assert list(actual.selected[FEATURE_COLS]) == list(solution[:-1] != 0)


def test_linear_contributions_sum_to_log_odds(spark, sample_dir, training_path, table):
    actual = explanation.linear_contributions(
        spark, sample_dir, training_path
    ).toPandas()
    inputs = build_design_matrix(table, table)
    log_odds = (
        actual.groupby("Provider").contribution.sum()
        + actual.base_value.unique().item()
    )
    np.testing.assert_allclose(
        log_odds,
        inputs @ fit_ridge_logistic_regression(inputs, table.label.to_numpy()),
        atol=0.005,
    )
    np.testing.assert_allclose(
        actual.groupby("feature").contribution.mean(), 0, atol=1e-12
    )
    np.testing.assert_allclose(
        actual.pivot(index="Provider", columns="feature").scaled_value[FEATURE_COLS],
        inputs[:, :-1],
    )


def test_logistic_job_fits_on_training_inliers_only(
    spark, sample_dir, training_path, table, tmp_path, report
):
    result_df = training.train_logistic_model(
        spark, sample_dir, training_path, str(tmp_path)
    )
    actual = result_df.toPandas().set_index("Provider").sort_index()
    assert list(actual.split[actual.outlier]) == ["train"] * math.ceil(
        ((actual.split == "train").sum() - 1) / 200
    )
    inliers = table[(actual.split == "train") & ~actual.outlier]
    expected_weights = fit_ridge_logistic_regression(
        build_design_matrix(inliers, inliers), inliers.label.to_numpy()
    )
    np.testing.assert_allclose(
        actual.probability,
        sigmoid(build_design_matrix(table, inliers) @ expected_weights),
        atol=0.001,
    )

    rescored_df = score(
        training_table(spark, sample_dir, training_path),
        load_model(spark, f"{tmp_path}/model"),
    )
    assert (
        dict(rescored_df.select("Provider", "probability").collect())
        == actual.probability.to_dict()
    )
    assert read_table(spark, f"{tmp_path}/coefficients", {}).count() == len(
        FEATURE_COLS
    )
    assert "iterations" in report.text and "overfit_gap" in report.text


def test_fit_requires_both_classes_and_gives_constant_features_zero_weight(spark):
    df = spark.range(20).selectExpr(
        "string(id) AS Provider", "int(id > 12) AS label", "id AS a", "0.1D AS constant"
    )
    assert coefficients(fit_logistic(df, features=["a", "constant"]))["constant"] == 0
    with pytest.raises(ValueError, match="both labels"):
        fit_logistic(df.where("label = 0"), features=["a"])


def test_scoring_works_in_session_with_observed_metrics(spark):
    # Use a separate session: observe() registers a listener that MLlib's built-in models cannot serialise.
    df = (
        spark.newSession()
        .range(20)
        .selectExpr("string(id) AS Provider", "int(id > 12) AS label", "id AS a")
    )
    df.observe(Observation(), F.count("a")).collect()
    assert len(score(df, fit_logistic(df, features=["a"])).collect()) == 20
