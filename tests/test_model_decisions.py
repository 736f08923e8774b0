"""Test model promotion decisions: backtesting a year of reviews and comparing a challenger with the saved model."""

import random
import re
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models.storage import load_model, save_model
from claimrisk.models.trees import Node, TreeEnsemble, score
from claimrisk.operators import metrics
from claimrisk.plans import model_selection
from claimrisk.plans.datasets import training_table
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.sources.tables import read_table

JANUARY, FEBRUARY, MARCH, APRIL = REVIEWS = [
    date(2023, 1, 31),
    date(2023, 2, 28),
    date(2023, 3, 31),
    date(2023, 4, 30),
]
FLAG_DDL = "Provider string, as_of date, Fraud_Probability double"


def reference_auc_comparison(labels, scores_a, scores_b):
    """Return both ROC AUCs and the DeLong standard error of their difference, using all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.array([scores_a, scores_b])
    concordance = (
        np.sign(scores[:, labels == 1, None] - scores[:, None, labels == 0]) + 1
    ) / 2
    covariance = (
        np.cov(concordance.mean(axis=2)) / concordance.shape[1]
        + np.cov(concordance.mean(axis=1)) / concordance.shape[2]
    )
    return *concordance.mean(axis=(1, 2)), np.sqrt([1, -1] @ covariance @ [1, -1])


def test_paired_aucs_and_standard_error_match_reference(spark):
    rng = np.random.default_rng(6)
    labels = (rng.random(400) < 0.2).astype(int)
    scores_a = np.round(labels + rng.normal(size=400), 1)
    scores_b = np.where(
        rng.random(400) < 0.4, 0, np.round(scores_a + labels + rng.normal(size=400))
    )
    rows = list(zip(labels.tolist(), scores_a.tolist(), scores_b.tolist()))

    def run_comparison(input_rows):
        return metrics.compare_roc_auc(
            create_small_dataframe(spark, input_rows, "label int, a double, b double"),
            "a",
            "b",
        ).first()

    assert run_comparison(rows) == pytest.approx(
        reference_auc_comparison(labels, scores_a, scores_b)
    )
    assert (
        run_comparison([(1, 2.0, 2.0), (0, 1.0, 3.0), (0, 0.0, 0.0)])
        == run_comparison([])
        == (None, None, None)
    )


@pytest.mark.parametrize("saved_is_useless", [True, False])
def test_challenger_is_promoted_only_if_significantly_better(
    spark, sample_dir, training_path, tmp_path, monkeypatch, saved_is_useless
):
    monkeypatch.setattr(
        model_selection, "WEIGHTED", replace(model_selection.WEIGHTED, trees=4)
    )
    saved_model = (
        TreeEnsemble(FEATURE_NAMES, (Node(1, 0.5),))
        if saved_is_useless
        else load_model(spark, sample_dir)
    )
    model_dir = f"{tmp_path}/saved"
    output_dir = f"{tmp_path}/out"
    save_model(spark, saved_model, model_dir)
    actual = model_selection.challenge_saved_model(
        spark, "nowhere", training_path, model_dir, output_dir
    ).toPandas()

    holdout, (decision,) = (
        actual[actual.split == "test"],
        read_table(spark, f"{output_dir}/decision", {}).collect(),
    )
    assert decision[:3] == pytest.approx(
        reference_auc_comparison(
            holdout.label, holdout.saved_margin, holdout.challenger_margin
        )
    )
    assert decision.promoted == saved_is_useless
    assert set(actual.iloc[:, -4:].itertuples(index=False)) == {tuple(decision)}

    rescored_df = score(
        training_table(spark, "nowhere", training_path), load_model(spark, output_dir)
    )
    expected_margins = (
        actual.challenger_margin if decision.promoted else actual.saved_margin
    )
    assert dict(rescored_df.select("Provider", "margin").collect()) == dict(
        zip(actual.Provider, expected_margins)
    )
