"""Additive tree ensembles, used to store and score boosted models and isolation forests."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame, Row

from claimrisk.functions.scores import probability
from claimrisk.functions.sql import with_columns
from claimrisk.models.batches import apply_scalar_udf
from claimrisk.operators.features import align_to_features

# A tree is stored as an array of nodes with root 0. Split fields are null on leaves; `leaf_value` is null on splits.
NODE_DDL = "node int, feature string, threshold double, left_node int, right_node int, leaf_value double, cover bigint"


class Node(NamedTuple):
    """A leaf with a ``value``, or a split that sends a row left if its ``feature`` is at most ``threshold``.

    ``cover`` is the number of training rows that reached the node, and ``feature`` an index into the model's features.
    """

    cover: int
    value: float | None = None
    feature: int | None = None
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order (node, left subtree, right subtree)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if not node.is_leaf:
                stack += node.right, node.left

    def __reduce__(self) -> tuple:
        # Flatten the tree, since nested tuples are pickled recursively and deep trees would hit the recursion limit.
        return assemble, ([tuple(node[:4]) for node in self.walk()],)


def assemble(nodes: Sequence[tuple]) -> Node:
    """Build a tree from ``(cover, value, feature, threshold)`` tuples in pre-order."""
    subtrees: list[Node] = []
    for cover, value, feature, threshold in reversed(nodes):
        children = () if feature is None else (subtrees.pop(), subtrees.pop())
        subtrees.append(Node(cover, value, feature, threshold, *children))
    return subtrees.pop()


class TreeEnsemble(NamedTuple):
    """An ensemble of trees over named features. A row's *margin* is the sum of its leaf values across all trees."""

    features: tuple[str, ...]
    trees: tuple[Node, ...]

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the margins for a matrix of shape (n_features, n_rows). NaN goes right at every split."""

        # Cache the masks, since boosted trees reuse the same few split conditions.
        @lru_cache(maxsize=1024)
        def goes_left(feature: int, threshold: float) -> np.ndarray:
            return (values[feature] <= threshold).view(np.uint8)

        margins = np.zeros(values.shape[1])
        for tree in self.trees:
            margins += _predict_leaf_values(tree, goes_left)
        return margins

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return probabilities by applying the sigmoid to ``margins``."""
        return 1 / (1 + np.exp(-self.margins(values)))


def _predict_leaf_values(
    tree: Node, goes_left: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf value. Splits are evaluated bottom-up, each selecting between two leaf indices."""
    leaf_values, leaf_indices = [], []
    for node in reversed(list(tree.walk())):
        if node.is_leaf:
            leaf_indices.append(
                np.min_scalar_type(len(leaf_values)).type(len(leaf_values))
            )
            leaf_values.append(node.value)
        else:
            left = leaf_indices.pop()
            right = leaf_indices.pop()
            # Branchless byte arithmetic is several times faster than np.where.
            leaf_indices.append(
                right + (left - right) * goes_left(node.feature, node.threshold)
            )
    return np.take(leaf_values, leaf_indices.pop())


def tree_from_rows(rows: Iterable[Row], features: Sequence[str]) -> Node:
    """Deserialise a tree from its stored node rows."""
    rows_by_id = {row.node: row for row in rows}
    nodes = []
    stack = [0]
    while stack:
        row = rows_by_id.pop(stack.pop())
        if row.feature is None:
            nodes.append((row.cover, row.leaf_value, None, None))
        else:
            nodes.append((row.cover, None, features.index(row.feature), row.threshold))
            stack += row.right_node, row.left_node
    return assemble(nodes)


def tree_to_rows(tree: Node, features: Sequence[str]) -> list[tuple]:
    """Serialise a tree to rows matching ``NODE_DDL``, assigning node IDs in pre-order."""
    rows, subtree_ids = [], []
    for node_id, node in reversed(list(enumerate(tree.walk()))):
        if node.is_leaf:
            rows.append((node_id, None, None, None, None, node.value, node.cover))
        else:
            children = subtree_ids.pop(), subtree_ids.pop()
            rows.append(
                (
                    node_id,
                    features[node.feature],
                    node.threshold,
                    *children,
                    None,
                    node.cover,
                )
            )
        subtree_ids.append(node_id)
    return rows[::-1]


class Classifier(Protocol):
    """The interface required to score a model, tree-based or otherwise."""

    features: tuple[str, ...]

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of fraud for a matrix of shape (n_features, n_rows)."""


def with_model_inputs(df: DataFrame, model: Classifier) -> DataFrame:
    """Align ``df`` to the model's features if any are missing, placing non-feature columns first."""
    feature_names = {name.lower() for name in model.features}
    if set(model.features) <= set(df.columns):
        return df
    return align_to_features(
        df,
        model.features,
        [name for name in df.columns if name.lower() not in feature_names],
    )


def score(df: DataFrame, model: Classifier) -> DataFrame:
    """Add a model's ``margin``, its ``probability`` of fraud and its 0/1 ``prediction``.

    Features are matched by name, and any missing from ``df`` default to 0.
    """
    margin_df = with_model_inputs(df, model).withColumn(
        "margin", apply_scalar_udf(model.margins, model.features)
    )
    return with_columns(
        margin_df, probability=probability(), prediction="int(margin > 0)"
    )
