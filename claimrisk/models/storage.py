"""Model persistence in Parquet: ``model_features``, plus either ``model_trees`` (one tree per row) or ``model_terms``.

Table size depends on the number and depth of the trees, not on the size of the training data.
"""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.models.forest import Forest
from claimrisk.models.logistic import LogisticModel
from claimrisk.models.trees import NODE_DDL, TreeEnsemble, tree_from_rows, tree_to_rows
from claimrisk.sources.versions import (
    list_committed_versions,
    resolve_latest_path,
    new_version,
)

log = logging.getLogger(__name__)

# Every model exposes ordered ``features``, plus ``margins`` and ``probabilities`` for an (n_features, n_rows) matrix.
Model = TreeEnsemble | Forest | LogisticModel

# A saved version is named after its model type. A missing or unknown name defaults to boosted trees.
_MODEL_CLASSES = {"boosting": TreeEnsemble, "forest": Forest, "logistic": LogisticModel}
_DDL = {
    "model_features": "feature string, feature_pos int",
    "model_trees": f"tree_id bigint, nodes array<struct<{NODE_DDL}>>",
    "model_terms": "minima array<double>, maxima array<double>, weights array<double>, intercept double",
}


def load_feature_names(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Load the ordered feature names of the model that ``load_model`` resolves from ``folder``."""
    positions = dict(
        _read_model_table(
            spark,
            resolve_latest_path(spark, _resolve_model_folder(spark, folder)),
            "model_features",
        )
    )
    return tuple(sorted(positions, key=positions.get))


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model from a model folder or job output folder. If unversioned, read ``folder`` directly."""
    versions = list_committed_versions(spark, _resolve_model_folder(spark, folder))
    _, model_type, path = versions[-1] if versions else (0, None, folder)
    model_class = _MODEL_CLASSES.get(model_type, TreeEnsemble)
    features = load_feature_names(spark, path)
    log.info("Loading a model over %d features from %s", len(features), path)
    if model_class is LogisticModel:
        ((*per_feature, intercept),) = _read_model_table(spark, path, "model_terms")
        return LogisticModel(features, *map(tuple, per_feature), intercept)
    nodes = dict(_read_model_table(spark, path, "model_trees"))
    return model_class(
        features,
        tuple(tree_from_rows(nodes[tree_id], features) for tree_id in sorted(nodes)),
    )


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model with its ordered feature names as a new version in ``folder``, replacing any previous version."""
    tables = {
        "model_features": [
            (name, position) for position, name in enumerate(model.features, 1)
        ]
    }
    if isinstance(model, LogisticModel):
        tables["model_terms"] = [
            (model.minima, model.maxima, model.weights, model.intercept)
        ]
    else:
        fields = StructType.fromDDL(NODE_DDL).names
        nodes = [
            [dict(zip(fields, node)) for node in tree_to_rows(tree, model.features)]
            for tree in model.trees
        ]
        tables["model_trees"] = list(enumerate(nodes))
    model_type = next(
        name
        for name, model_class in _MODEL_CLASSES.items()
        if isinstance(model, model_class)
    )
    with new_version(
        spark, folder, model_type, list_committed_versions(spark, folder)
    ) as version:
        for name, rows in tables.items():
            create_small_dataframe(spark, rows, _DDL[name]).coalesce(1).write.parquet(
                f"{version.path}/{name}.parquet"
            )
    log.info("Saved the model to %s", version.path)


def _resolve_model_folder(spark: SparkSession, folder: str) -> str:
    return (
        f"{folder}/model"
        if list_committed_versions(spark, f"{folder}/model")
        else folder
    )


def _read_model_table(spark: SparkSession, path: str, table: str) -> list:
    return spark.read.schema(_DDL[table]).parquet(f"{path}/{table}.parquet").collect()
