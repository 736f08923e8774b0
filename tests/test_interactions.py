"""Test SHAP main effects and pairwise interactions against the definition of the Shapley interaction index."""

import itertools
import math
import random
from functools import cache

import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models import shapley
from claimrisk.models.trees import Node, TreeEnsemble, score
from tests.test_shapley import (
    FEATURES,
    make_deep_tree,
    expected_leaf,
    make_random_tree,
    reference_shapley_values,
)


def reference_interactions(value_fn, n_players):
    terms = {
        (player, player): value
        for player, value in enumerate(reference_shapley_values(value_fn, n_players))
    }
    for i, j in itertools.combinations(range(n_players), 2):
        other_players = set(range(n_players)) - {i, j}
        terms[i, j] = sum(
            (
                value_fn(coalition | {i, j})
                - value_fn(coalition | {i})
                - value_fn(coalition | {j})
                + value_fn(coalition)
            )
            / ((n_players - 1) * math.comb(n_players - 2, size))
            for size in range(len(other_players) + 1)
            for coalition in map(frozenset, itertools.combinations(other_players, size))
        )
        for player in (i, j):
            terms[player, player] -= terms[i, j] / 2
    return terms


def collect_shap_interactions(spark, model, points):
    df = create_small_dataframe(
        spark, points, ", ".join(f"{name} double" for name in model.features)
    ).coalesce(1)
    return shapley.explain_interactions(score(df, model), model).collect()


def test_xor_features_have_zero_main_effects(spark):
    left, right = (
        Node(2, None, 1, 0.5, Node(1, value), Node(1, -value)) for value in (-1.0, 1.0)
    )
    model = TreeEnsemble(("x", "y"), (Node(4, None, 0, 0.5, left, right),))
    assert shapley.interaction_terms(model) == [(0, 0), (1, 1), (0, 1)]
    equal_row, unequal_row = collect_shap_interactions(
        spark, model, [[1.0, 1.0], [0.0, 1.0]]
    )
    assert equal_row.interactions + unequal_row.interactions == pytest.approx(
        [0, 0, -1, 0, 0, 1]
    )


@pytest.mark.parametrize("shape", ["bushy", "one long path"])
def test_interactions_match_reference_and_omitted_terms_are_zero(spark, shape):
    rng = random.Random(12)
    if shape == "bushy":
        model = TreeEnsemble(
            FEATURES, tuple(make_random_tree(rng, depth) for depth in (0, 1, 3, 5, 8))
        )
        points = [[float(rng.randrange(5)) for _ in FEATURES] for _ in range(8)] + [
            [math.nan] * len(FEATURES)
        ]
    else:
        model = TreeEnsemble(
            tuple("abcdefghijkl"), (make_deep_tree(rng, [*range(12), 3, 7, 3, 0]),)
        )
        points = [[0.5] * 12, [rng.choice([0.0, 0.5, 1.0]) for _ in range(12)]]
    for point, row in zip(
        points, collect_shap_interactions(spark, model, points), strict=True
    ):
        value_fn = cache(
            lambda coalition, point=point: sum(
                expected_leaf(tree, point, coalition) for tree in model.trees
            )
        )
        expected = reference_interactions(value_fn, len(point))
        actual = dict.fromkeys(expected, 0) | dict(
            zip(shapley.interaction_terms(model), row.interactions, strict=True)
        )
        assert actual == pytest.approx(expected, abs=1e-12)


def test_deep_tree_interactions_and_base_value_sum_to_margin(spark):
    rng = random.Random(13)
    tree = make_deep_tree(rng, rng.choices(range(40), k=300))
    model = TreeEnsemble(tuple(f"x{feature}" for feature in range(40)), (tree,))
    for row in collect_shap_interactions(
        spark, model, [[0.5] * 40, [rng.random() for _ in range(40)]]
    ):
        assert row.base_value + sum(row.interactions) == pytest.approx(
            row.margin, abs=1e-9
        )
