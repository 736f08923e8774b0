"""Test model scores and Shapley values against reference implementations."""

import itertools
import math
import random
from functools import partial

import numpy as np
import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models import shapley
from claimrisk.models.storage import load_model, save_model
from claimrisk.models.trees import Node, TreeEnsemble, score
from claimrisk.plans import explanation, scoring
from tests.helpers import assert_matches_reference_sql

FEATURES = ("a", "b", "c", "d", "e", "unused")


def make_random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.15:
        return Node(rng.randint(1, 50), rng.uniform(-1, 1))
    left = make_random_tree(rng, depth - 1)
    right = make_random_tree(rng, depth - 1)
    return Node(
        left.cover + right.cover,
        None,
        rng.randrange(5),
        float(rng.randrange(4)),
        left,
        right,
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(8)
    return TreeEnsemble(
        FEATURES,
        tuple(make_random_tree(rng, depth) for depth in (0, 1, 3, 5, 5, 7, 10)),
    )


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(9)
    rows = [[float(rng.randrange(5)) for _ in FEATURES] for _ in range(12)]
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in FEATURES)
    )


def expected_leaf(node, point, known):
    if node.is_leaf:
        return node.value
    if node.feature in known:
        return expected_leaf(
            node.left if point[node.feature] <= node.threshold else node.right,
            point,
            known,
        )
    return (
        sum(
            child.cover * expected_leaf(child, point, known)
            for child in (node.left, node.right)
        )
        / node.cover
    )


def reference_shapley_values(value_fn, n_players=len(FEATURES)):
    players = range(n_players)
    coalitions = [
        frozenset(subset)
        for size in range(len(players) + 1)
        for subset in itertools.combinations(players, size)
    ]
    values = {coalition: value_fn(coalition) for coalition in coalitions}
    return [
        sum(
            (values[subset | {player}] - values[subset])
            / (len(players) * math.comb(len(players) - 1, len(subset)))
            for subset in coalitions
            if player not in subset
        )
        for player in players
    ]


def test_tree_shap_matches_hand_computed_values(spark):
    tree = Node(
        100,
        None,
        0,
        0.5,
        Node(60, None, 1, 0.5, Node(40, -2.0), Node(20, 1.0)),
        Node(40, 3.0),
    )
    df = create_small_dataframe(spark, [(0, 1), (1, 0)], "x0 int, x1 int")
    first, second = shapley.explain_trees(
        df, TreeEnsemble(("x0", "x1"), (tree,))
    ).collect()
    assert [
        first.base_value,
        *first.contributions,
        *second.contributions,
    ] == pytest.approx([0.6, -1.2, 1.6, 2.7, -0.3])


def test_margins_and_contributions_match_reference(model, points):
    for row in shapley.explain_trees(score(points, model), model).collect():

        def value_fn(known, point=row):
            return sum(expected_leaf(tree, point, known) for tree in model.trees)

        assert (row.base_value, row.margin) == pytest.approx(
            (value_fn(()), value_fn(range(6)))
        )
        assert row.contributions == pytest.approx(
            reference_shapley_values(value_fn), abs=1e-12
        )
        assert row.contributions[-1] == 0


def make_deep_tree(rng, features):
    """Build an unbalanced tree with one long path that most rows follow at each split."""
    tree = Node(rng.randint(20, 50), rng.uniform(-1, 1))
    for feature in features:
        leaf = Node(rng.randint(1, 9), rng.uniform(-1, 1))
        threshold, *children = rng.choice([(0.05, leaf, tree), (0.95, tree, leaf)])
        tree = Node(
            tree.cover + leaf.cover,
            None,
            feature,
            threshold + rng.uniform(-0.05, 0.05),
            *children,
        )
    return tree


def explain_random_points(spark, model, rng):
    rows = [
        [0.5] * len(model.features),
        *([rng.random() for _ in model.features] for _ in range(3)),
    ]
    points_df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in model.features)
    )
    return shapley.explain_trees(score(points_df, model), model).collect()


def test_contributions_match_reference_on_twelve_feature_path(spark):
    rng = random.Random(10)
    tree = make_deep_tree(rng, [*range(12), *rng.choices(range(12), k=8)])
    for row in explain_random_points(
        spark, TreeEnsemble(tuple("abcdefghijkl"), (tree,)), rng
    ):
        expected = reference_shapley_values(
            partial(expected_leaf, tree, tuple(row)), 12
        )
        assert row.contributions == pytest.approx(expected, abs=1e-12)


def test_forty_symmetric_features_contribute_equally(spark):
    tree = Node(1, 1.0)
    for feature in range(40):
        tree = Node(2 * tree.cover, None, feature, 0.6, tree, Node(tree.cover, 0.0))
    model = TreeEnsemble(tuple(f"x{feature}" for feature in range(40)), (tree,))
    assert explain_random_points(spark, model, random.Random(0))[
        0
    ].contributions == pytest.approx([(1 - 2**-40) / 40] * 40)


def test_very_deep_tree_can_be_saved_scored_and_explained(spark, tmp_path):
    rng = random.Random(11)
    names = tuple(f"x{feature}" for feature in range(60))
    save_model(
        spark,
        TreeEnsemble(names, (make_deep_tree(rng, rng.choices(range(59), k=3000)),)),
        str(tmp_path),
    )
    for row in explain_random_points(spark, load_model(spark, str(tmp_path)), rng):
        assert row.base_value + sum(row.contributions) == pytest.approx(
            row.margin, abs=1e-9
        )
        assert row.contributions[-1] == 0


def test_model_agnostic_estimates_approximate_exact_shapley_values(model, points):
    background = (
        np.random.default_rng(1).integers(0, 5, (len(FEATURES), 100)).astype(float)
    )
    errors = []
    for row in shapley.explain_predictions(
        score(points, model), model.probabilities, FEATURES, background
    ).collect():

        def value_fn(known, point=row):
            samples = background.copy()
            for feature in known:
                samples[feature] = point[feature]
            return model.probabilities(samples).mean()

        errors += list(
            np.subtract(row.contributions, reference_shapley_values(value_fn))
        )
        assert row.base_value + sum(row.contributions) == pytest.approx(row.probability)
        assert row.contributions[-1] == 0
    assert np.mean(np.abs(errors)) < 0.015


def test_missing_feature_column_defaults_to_zero(model, points):
    missing_df = score(points.drop("b").withColumnRenamed("c", "C"), model)
    zeroed_df = score(
        points.selectExpr("e", "0 AS b", "0 AS c", "a", "d", "unused"), model
    )
    assert missing_df.select("margin").collect() == zeroed_df.select("margin").collect()


def test_saved_model_round_trips_and_overwrites_previous_model(spark, model, tmp_path):
    save_model(spark, model._replace(trees=model.trees[:1]), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model


def test_stored_tables_can_be_scored_and_explained(
    spark, sample_dir, training_path, scoring_path
):
    assert_matches_reference_sql(
        explanation.explain_scores(spark, sample_dir, training_path),
        "explain_scores",
        sample_dir,
    )
    top_providers_df = scoring.top_suspicious_providers(spark, sample_dir, scoring_path)
    assert_matches_reference_sql(
        top_providers_df, "top_suspicious_providers", sample_dir
    )


def test_waterfall_for_unflagged_provider_ends_at_its_margin(
    spark, sample_dir, scoring_path
):
    unflagged = (
        scoring.score_providers(spark, sample_dir, scoring_path)
        .where("predictions = 0")
        .first()
    )
    waterfall_df = explanation.shap_waterfall(
        spark, sample_dir, scoring_path, provider=unflagged.Provider
    )
    (last_step,) = waterfall_df.where("step_no = 34").collect()
    assert 1 / (1 + math.exp(-last_step.running_margin)) == pytest.approx(
        unflagged.Fraud_Probability, abs=0.0005
    )


def test_model_agnostic_contributions_are_additive_for_every_provider(spark, small_dir):
    by_provider = (
        explanation.model_agnostic_contributions(spark, small_dir)
        .toPandas()
        .groupby("Provider")
    )
    assert set(by_provider.size()) == {34}
    totals = by_provider.base_value.first() + by_provider.contribution.sum()
    np.testing.assert_allclose(totals, by_provider.probability.first())
