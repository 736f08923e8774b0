"""Test tree model training, comparison and selection, evaluated on held-out providers."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from claimrisk.models.boosting import (
    REGULARIZED,
    WEIGHTED,
    convert_boosted_model,
    fit_boosting,
)
from claimrisk.models.examples import build_assembler
from claimrisk.models.forest import convert_forest
from claimrisk.models.storage import load_model
from claimrisk.models.trees import score, tree_to_rows
from claimrisk.plans import explanation, model_selection, scoring, training
from claimrisk.plans.datasets import training_table
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.sources.tables import read_table
from tests.helpers import compute_roc_auc, collect_sorted_tuples, run_reference_sql


def create_training_df(spark):
    label_expr = "int(id > 300 OR pmod(hash(id), 10) = 0) AS label"
    return spark.range(400).selectExpr(
        "string(id) AS Provider", label_expr, "id AS a", "id % 7 AS b"
    )


def held_out(predictions_df):
    return predictions_df.where("split = 'test'").toPandas()


def depth_of(node):
    return 0 if node.is_leaf else 1 + max(depth_of(node.left), depth_of(node.right))


@pytest.mark.parametrize("convert", [convert_boosted_model, convert_forest])
def test_converted_trees_match_mllib_predictions(spark, convert):
    df = build_assembler(["a", "b"]).transform(create_training_df(spark))
    mllib_model = (
        RandomForestClassifier()
        if convert is convert_forest
        else GBTClassifier(maxIter=4, maxDepth=3)
    ).fit(df)
    scored_df = score(df.drop("features"), convert(spark, mllib_model, ["a", "b"]))
    expected = [row.probability[1] for row in mllib_model.transform(df).collect()]
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_fit_is_deterministic_and_higher_min_split_gain_reduces_depth(spark):
    def fit(df, min_gain):
        return fit_boosting(
            df, replace(REGULARIZED, trees=2, min_split_gain=min_gain), ["a", "b"]
        )

    df = create_training_df(spark)
    low_gain_model = fit(df, 0.05)
    high_gain_model = fit(df, 10.0)
    assert low_gain_model == fit(df.repartition(7), 0.05)
    assert 0 < depth_of(high_gain_model.trees[0]) < depth_of(low_gain_model.trees[0])


def test_fit_on_large_dataset_is_independent_of_parallelism(spark):
    df = spark.range(80_000).selectExpr(
        "string(id) AS Provider", "int(hash(id) > hash(-id)) AS label", "hash(id) AS a"
    )
    models = []
    for cores in (2, 4):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            models.append(
                fit_boosting(
                    df.repartition(cores), replace(REGULARIZED, trees=2), ["a"]
                )
            )
    assert models[0] == models[1]


def test_train_and_test_splits_are_saved(spark, sample_dir, training_path, tmp_path):
    split_df = training.split_training_table(
        spark, sample_dir, training_path, str(tmp_path)
    )
    expected_counts_df = training.class_counts(spark, sample_dir).where(
        "split != 'all'"
    )
    assert collect_sorted_tuples(
        split_df.groupBy("split", "label").count()
    ) == collect_sorted_tuples(expected_counts_df.drop("class_weight", "total_weight"))
    for name in ("train", "test"):
        stored_df = training_table(spark, sample_dir, f"{tmp_path}/{name}")
        assert stored_df.columns == ["Provider", "label", *FEATURE_NAMES]
        assert collect_sorted_tuples(
            stored_df.select("Provider", "label")
        ) == collect_sorted_tuples(split_df.where(split_df.split == name).drop("split"))


def test_weighted_boosting_upweights_fraud_and_saved_model_reproduces_scores(
    spark, sample_dir, training_path, tmp_path
):
    predictions_df = training.train_weighted_boosting(
        spark, sample_dir, training_path, str(tmp_path)
    )
    test_pdf = held_out(predictions_df)
    summary = read_table(spark, f"{tmp_path}/summary", {}).first()
    assert (
        summary.roc_auc
        == pytest.approx(compute_roc_auc(test_pdf.label, test_pdf.probability))
        and summary.roc_auc > 0.8
    )
    assert test_pdf.probability.mean() > test_pdf.label.mean()

    model = load_model(spark, f"{tmp_path}/model")
    assert (len(model.trees), max(map(depth_of, model.trees)), model.features) == (
        70,
        5,
        FEATURE_NAMES,
    )
    assert (
        min(
            cover
            for tree in model.trees
            for *_, cover in tree_to_rows(tree, model.features)
        )
        >= 20
    )
    rescored_df = score(training_table(spark, sample_dir, training_path), model)
    assert collect_sorted_tuples(
        rescored_df.select("Provider", "probability")
    ) == collect_sorted_tuples(predictions_df.select("Provider", "probability"))


def test_regularized_boosting_mean_probability_approximates_fraud_rate(
    spark, sample_dir, training_path
):
    test_pdf = held_out(
        training.train_regularized_boosting(spark, sample_dir, training_path)
    )
    assert (
        compute_roc_auc(test_pdf.label, test_pdf.probability) > 0.7
        and abs(test_pdf.probability.mean() - test_pdf.label.mean()) <= 0.05
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, training_path, tmp_path_factory):
    """Train the logistic and random forest models and return each one's output directory and predictions."""
    jobs = {
        "logistic": training.train_logistic_model,
        "forest": training.train_random_forest,
    }
    output_dirs = {kind: str(tmp_path_factory.mktemp(kind)) for kind in jobs}
    return {
        kind: (
            output_dirs[kind],
            job(spark, sample_dir, training_path, output_dirs[kind]),
        )
        for kind, job in jobs.items()
    }


def test_random_forest_detects_fraud_in_test_set(trained):
    test_pdf = held_out(trained["forest"][1])
    assert compute_roc_auc(test_pdf.label, test_pdf.probability) > 0.8


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_saved_model_supports_scoring_and_explanation(
    spark, sample_dir, training_path, trained, kind
):
    output_dir, predictions_df = trained[kind]
    expected = dict(predictions_df.select("Provider", "probability").collect())
    scored_df = scoring.score_providers(
        spark, sample_dir, training_path, f"{output_dir}/model"
    )
    assert dict(scored_df.drop("predictions").collect()) == pytest.approx(
        expected, abs=0.000501
    )
    explained_pdf = explanation.model_agnostic_contributions(
        spark, sample_dir, training_path, output_dir, 5
    ).toPandas()
    totals = (
        explained_pdf.groupby("Provider").contribution.sum()
        + explained_pdf.base_value[0]
    )
    assert totals.to_dict() == pytest.approx(expected, abs=1e-9)


def test_saved_forest_base_value_and_contributions_sum_to_probability(
    spark, sample_dir, training_path, trained
):
    output_dir, predictions_df = trained["forest"]
    explained_pdf = (
        training.explain_saved_forest(spark, sample_dir, training_path, output_dir)
        .toPandas()
        .set_index("Provider")
    )
    assert explained_pdf.probability.to_dict() == dict(
        predictions_df.select("Provider", "probability").collect()
    )
    np.testing.assert_allclose(
        explained_pdf.base_value + explained_pdf.contributions.map(sum),
        explained_pdf.probability,
        atol=1e-9,
    )


def test_consensus_uses_saved_models_without_retraining(
    spark, sample_dir, scoring_path, trained
):
    model_dirs = [trained["logistic"][0], trained["forest"][0], sample_dir]
    consensus_pdf = (
        training.model_consensus(spark, "nowhere", None, scoring_path, *model_dirs)
        .toPandas()
        .set_index("Provider")
    )
    probabilities = consensus_pdf.iloc[:, :3]
    flags = (
        run_reference_sql("score_providers", sample_dir)
        .set_index("Provider")
        .predictions
    )
    assert (consensus_pdf.votes == (probabilities > 0.5).sum(axis=1)).all() and (
        consensus_pdf.disputed == consensus_pdf.votes.isin([1, 2])
    ).all()
    assert (
        min(
            compute_roc_auc(flags[consensus_pdf.index], probabilities[name])
            for name in probabilities
        )
        > 0.75
    )


def test_all_compared_models_detect_fraud_in_test_set(spark, sample_dir, training_path):
    metrics = training.compare_models(spark, sample_dir, training_path).collect()
    assert sorted(row.model_name for row in metrics) == [
        "logistic",
        "regularized_boosting",
        "weighted_boosting",
    ]
    for row in metrics:
        assert (row.tn + row.fp + row.fn + row.tp, row.fn + row.tp) == (
            metrics[0].test_rows,
            metrics[0].test_frauds,
        )
        assert row.test_accuracy == pytest.approx((row.tn + row.tp) / row.test_rows)
        assert row.roc_auc > 0.7


def test_cross_validation_scores_each_provider_out_of_fold(
    spark, sample_dir, training_path
):
    train_provider_sets = []

    def fit_spy(df, settings, features):
        train_provider_sets.append(
            {row.Provider for row in df.select("Provider").collect()}
        )
        return fit_boosting(df, replace(settings, trees=8), features)

    with mock.patch("claimrisk.models.selection.fit_boosting", fit_spy):
        scored_pdf = model_selection.cross_validate_boosting(
            spark, sample_dir, training_path
        ).toPandas()
    assert (
        scored_pdf.Provider.is_unique
        and compute_roc_auc(scored_pdf.label, scored_pdf.probability) > 0.75
    )
    assert all(
        set(scored_pdf.Provider[scored_pdf.fold != fold]) in train_provider_sets
        for fold in range(1, 6)
    )


def test_tuning_saves_best_candidate(spark, sample_dir, training_path, tmp_path):
    candidates = [
        replace(WEIGHTED, trees=trees, depth=depth)
        for trees, depth in ((1, 1), (3, 3), (12, 3))
    ]
    results = model_selection.tune_boosting(
        spark, sample_dir, training_path, str(tmp_path), candidates
    ).collect()
    (chosen,) = [row for row in results if row.chosen]
    assert (
        chosen.validation_pr_auc == max(row.validation_pr_auc for row in results)
        and chosen.test_roc_auc > 0.7
    )
    assert len(load_model(spark, f"{tmp_path}/model").trees) == chosen.trees


def test_retraining_resumes_after_failure(spark, sample_dir, tmp_path):
    with mock.patch.object(
        model_selection, "fit_boosting", side_effect=RuntimeError("stopped")
    ):
        with pytest.raises(RuntimeError, match="stopped"):
            model_selection.retrain_and_score(spark, sample_dir, str(tmp_path))

    # Both feature tables were saved before the failure, so the raw claims are no longer needed.
    scored_pdf = model_selection.retrain_and_score(
        spark, str(tmp_path / "gone"), str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(
        scored_pdf.base_value + scored_pdf.contributions.map(sum),
        scored_pdf.margin,
        atol=1e-9,
    )
    reference_predictions = (
        run_reference_sql("score_providers", sample_dir)
        .set_index("Provider")
        .predictions
    )
    assert (
        compute_roc_auc(reference_predictions[scored_pdf.Provider], scored_pdf.margin)
        > 0.75
    )
