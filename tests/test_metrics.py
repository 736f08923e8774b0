"""Test evaluation metrics against hand-computed examples."""

import re

import numpy as np
import pytest

from claimrisk.functions.sql import with_columns, create_small_dataframe
from claimrisk.operators import metrics
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    compute_roc_auc,
    collect_sorted_tuples,
)

SCORE_LABEL_PAIRS = [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0)]


def create_scored_df(spark, rows):
    df = create_small_dataframe(spark, rows, "probability double, label int")
    return with_columns(
        df, prediction="int(probability > 0.5)", margin="probability", amount="10D"
    )


def counts(spark, rows):
    return metrics.threshold_counts(create_scored_df(spark, rows), "probability")


def test_curves_and_auc_with_tied_scores(spark):
    counts_df = counts(spark, SCORE_LABEL_PAIRS)
    expected_roc = [
        (0.0, 0.0),
        (1 / 3, 1 / 3),
        (1 / 3, 2 / 3),
        (2 / 3, 1.0),
        (1.0, 1.0),
    ]
    expected_pr = [
        (0.0, 1.0),
        (1 / 3, 1 / 2),
        (2 / 3, 2 / 3),
        (1.0, 3 / 5),
        (1.0, 1 / 2),
    ]
    assert_same_rows(
        metrics.roc_curve(counts_df).select("fpr", "tpr").collect(), expected_roc
    )
    assert_same_rows(
        metrics.pr_curve(counts_df).select("recall", "precision").collect(), expected_pr
    )
    assert_same_rows(metrics.compute_auc(counts_df).collect(), [(6, 3, 2 / 3, 59 / 90)])


def test_roc_curve_drops_collinear_intermediate_points(spark):
    counts_df = counts(
        spark, [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 1), (0.3, 0), (0.2, 0), (0.1, 0)]
    )
    assert collect_sorted_tuples(metrics.roc_curve(counts_df).select("fp", "tp")) == [
        (0, 0),
        (0, 1),
        (0, 4),
        (3, 4),
    ]
    assert metrics.roc_curve(counts_df, drop_intermediate=False).count() == 8


def test_roc_curve_points_are_not_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    curve_df = metrics.roc_curve(
        counts(spark, [(n / 1000, int(n >= 900)) for n in range(1000)])
    )
    assert set(re.findall(r"(\w+Join) .*LeftAnti", get_executed_plan(curve_df))) == {
        "SortMergeJoin"
    }
    assert collect_sorted_tuples(curve_df.select("fp", "tp")) == [
        (0, 0),
        (0, 1),
        (0, 100),
        (900, 100),
    ]


def test_single_class_gives_null_auc_and_zero_filled_metrics(spark):
    rows = [(0.2, 0), (0.3, 0)]
    assert collect_sorted_tuples(metrics.compute_auc(counts(spark, rows))) == [
        (2, 0, None, None)
    ]
    assert collect_sorted_tuples(
        metrics.estimate_auc(create_scored_df(spark, rows))
    ) == [(2, 0, None, None)]
    assert collect_sorted_tuples(
        metrics.confusion_matrix(create_scored_df(spark, rows))
    ) == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    assert collect_sorted_tuples(
        metrics.classification_report(create_scored_df(spark, rows))
    ) == [
        ("0", 1, 1, 1, 2),
        ("1", 0, 0, 0, 0),
        ("macro avg", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 1, 1, 1, 2),
    ]


def test_probability_equal_to_threshold_is_not_flagged(spark):
    sweep_df = metrics.threshold_sweep(
        create_scored_df(spark, [(percent / 100, 1) for percent in range(101)]),
        "amount",
    )
    expected = [
        (threshold, 100 - threshold, 10.0 * (100 - threshold))
        for threshold in range(1, 100)
    ]
    assert (
        collect_sorted_tuples(sweep_df.select("cut_percent", "tp", "caught_amount"))
        == expected
    )


def test_holdout_summary(spark):
    scored_df = with_columns(
        create_scored_df(spark, SCORE_LABEL_PAIRS), split="'test'"
    ).union(with_columns(create_scored_df(spark, [(0.8, 1)]), split="'train'"))
    expected = (6, 3, 2, 1, 1, 2, 1.0, 2 / 3, 33.333, 2 / 3, 59 / 90)
    assert_same_rows(metrics.holdout_summary(scored_df).collect(), [expected])


def test_estimated_auc_is_within_tolerance_when_margins_fall_in_one_bin(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 300)
    margins = (rng.random(300) + labels / 2) * 1e-5
    estimate = metrics.estimate_auc(
        create_scored_df(spark, list(zip(margins, labels)))
    ).first()
    assert estimate.roc_auc == pytest.approx(
        compute_roc_auc(labels, margins), abs=0.005
    )
