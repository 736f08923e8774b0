"""Prepare training data for MLlib and extract trees from fitted models."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row, SparkSession

from claimrisk.functions.recodes import class_weight
from claimrisk.functions.sql import with_columns
from claimrisk.models.trees import Node
from claimrisk.operators.splits import count_labels
from claimrisk.sources.workspace import checkpoint, new_scratch_path

UNWEIGHTED = (1.0, 1.0)

# Training makes hundreds of passes, so partitions should be large enough to amortize task overhead and small enough
# to cache. Between these bounds, partition size and partition count grow at the same rate.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000


class TrainingSet(NamedTuple):
    """Training rows with a ``label`` and a ``features`` vector, plus the row counts for labels 0 and 1."""

    rows: DataFrame
    counts: tuple[int, int]

    def weighted(self, class_weights: tuple[float, float]) -> DataFrame:
        """Return the rows with a ``weight`` column holding each label's class weight."""
        return with_columns(self.rows, weight=class_weight(class_weights))


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles the feature columns into the ``features`` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def prepare_training_set(df: DataFrame, features: Sequence[str]) -> TrainingSet:
    """Checkpoint the training rows, deterministically partitioned and sorted by key. ``df`` is read twice.

    MLlib seeds its sampling per partition, so this layout makes a seeded fit reproducible across cluster sizes.
    """
    counts = count_labels(df)
    n_rows = sum(counts)
    if n_rows == 0:
        raise ValueError("There are no rows to train on.")
    n_partitions = math.ceil(
        max(2, math.sqrt(n_rows / _MIN_PARTITION_ROWS), n_rows / _MAX_PARTITION_ROWS)
    )
    assembled = build_assembler(features).transform(
        df.repartition(n_partitions, "Provider").sortWithinPartitions("Provider")
    )
    return TrainingSet(checkpoint(assembled.select("label", "features")), counts)


def read_trees(
    spark: SparkSession,
    fitted: MLWritable,
    leaf_value: Callable[[int, Row], float],
    min_split_gain: float = 0.0,
) -> tuple[Node, ...]:
    """Extract an MLlib model's trees by saving it and reading the files, as the Python API does not expose nodes.

    ``leaf_value`` takes a tree id and a saved node. Splits whose gain, summed over their rows, is below
    ``min_split_gain`` are pruned to leaves.
    """
    model_path = new_scratch_path(spark)
    fitted.save(model_path)
    nodes: dict[int, dict[int, Row]] = defaultdict(dict)
    for row in (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    ):
        nodes[row.treeID][row.id] = row

    def convert_node(tree_id: int, node_id: int) -> Node:
        node = nodes[tree_id][node_id]
        if node.leftChild < 0 or node.gain * node.rawCount < min_split_gain:
            return Node(node.rawCount, leaf_value(tree_id, node))
        left = convert_node(tree_id, node.leftChild)
        right = convert_node(tree_id, node.rightChild)
        return Node(
            node.rawCount,
            None,
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            left,
            right,
        )

    return tuple(convert_node(tree_id, 0) for tree_id in sorted(nodes))
