"""A byte-level text quality classifier trained on labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    project,
    quoted,
    create_small_dataframe,
)
from claimrisk.llm import byte_cnn
from claimrisk.llm.byte_cnn import Network
from claimrisk.llm.frames import (
    with_struct_fields,
    bounded_sample,
    apply_sharded_udf,
    staged_steps,
    cast_to_string,
)
from claimrisk.sources.versions import (
    list_committed_versions,
    resolve_latest_path,
    new_version,
)

_LAYERS_SCHEMA = "layer string, shape array<bigint>, weights array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Examples are hash-partitioned into shards of about ``shard_examples``. In each of the ``rounds``, every shard trains
    for ``steps`` steps from the same weights, and the results are averaged (federated averaging, McMahan et al., 2017).
    The ``learning_rate`` decays linearly across rounds.
    """

    width: int = 3
    filters: int = 32
    hidden_units: int = 16
    rounds: int = 6
    steps: int = 60
    batch_size: int = 32
    learning_rate: float = 0.02
    shard_examples: int = 1_000
    seed: int = 1


@dataclass(frozen=True)
class QualityClassifier:
    """A trained ``byte_cnn`` network."""

    network: Network

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityClassifier":
        """Load the latest classifier saved in ``model_dir``. Its scores are bit-identical to the original's."""
        rows = (
            spark.read.schema(_LAYERS_SCHEMA)
            .parquet(resolve_latest_path(spark, model_dir))
            .collect()
        )
        if {row.layer for row in rows} != set(Network._fields):
            raise ValueError(f"{model_dir} holds no saved classifier.")
        return cls(
            Network(
                **{
                    layer: np.array(weights, np.float32).reshape(shape)
                    for layer, shape, weights in rows
                }
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the layers as a new version in ``model_dir``, so that later crawls can be scored with the same model."""
        rows = [
            (name, list(layer.shape), layer.ravel().tolist())
            for name, layer in self.network._asdict().items()
        ]
        with new_version(
            spark, model_dir, "classifier", list_committed_versions(spark, model_dir)
        ) as version:
            create_small_dataframe(spark, rows, _LAYERS_SCHEMA).coalesce(
                1
            ).write.parquet(version.path)

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

        Each score depends only on the row's full text, so no shuffle is needed. Null text is treated as empty, and
        memory use is linear in text length. Duplicate rows get identical results, and empty input gives empty output.
        Existing columns with either name are overwritten.
        """
        network = self.network

        def score_shard(texts: pa.Array) -> dict:
            scores = byte_cnn.probabilities(network, texts)
            return {
                "score": scores,
                "predicted": (scores >= threshold).astype(np.int32),
            }

        return with_struct_fields(
            docs,
            apply_sharded_udf(
                score_shard, "score double, predicted int", cast_to_string(text_column)
            ),
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Train a classifier on the full text of the documents whose id has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Training runs on the executors and is deterministic
    regardless of row order and partitioning.

    Null ids and other label values are ignored. Conflicting labels resolve to 0, an id with several texts counts once,
    and null text is treated as empty. With no training examples, every text scores 0.5.
    """
    key = quoted(id_column)
    valid_labels = project(labels, id=key, label="try_cast(label AS double)").filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        aggregate(valid_labels, ["id"], label="min(label)"), max_examples
    )
    with staged_steps(docs.sparkSession) as materialize:
        examples = project(docs, id=key, text=cast_to_string(text_column)).join(
            F.broadcast(sampled_labels), "id"
        )
        examples = materialize(aggregate(examples, ["id", "label"], text="max(text)"))
        n_examples, n_positive = aggregate(
            examples, all="count(*)", good="count_if(label = 1)"
        ).first()
        prior = (n_positive + 1) / (n_examples + 2)
        network = Network.untrained(
            training.width,
            training.filters,
            training.hidden_units,
            prior,
            training.seed,
        )
        if n_examples:
            shards = materialize(
                _shard_examples(
                    examples, math.ceil(n_examples / training.shard_examples)
                )
            )
            for round_idx in range(training.rounds):
                network = _run_averaging_round(network, shards, training, round_idx)
    return QualityClassifier(network)


def _shard_examples(examples: DataFrame, n_shards: int) -> DataFrame:
    sharded = with_columns(
        examples, shard=f"int(pmod(xxhash64(id), {n_shards}))"
    ).repartitionById(n_shards, "shard")
    return aggregate(
        sharded, ["shard"], examples="sort_array(collect_list(struct(id, label, text)))"
    )


def _run_averaging_round(
    network: Network, shards: DataFrame, training: TrainingConfig, round_idx: int
) -> Network:
    learning_rate = training.learning_rate * (1 - round_idx / training.rounds)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, examples in zip(batch["shard"].to_pylist(), batch["examples"]):
                _, labels, texts = examples.values.flatten()
                rng = np.random.default_rng([training.seed, round_idx, shard])
                minibatch_indices = rng.integers(
                    len(texts), size=(training.steps, training.batch_size)
                )
                layers = byte_cnn.train(
                    network, texts, labels.to_numpy(), minibatch_indices, learning_rate
                )
                weights = np.concatenate([layer.ravel() for layer in layers])
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "n_examples": [len(texts)],
                        "weights": [weights.tobytes()],
                    }
                )

    _, sizes, buffers = zip(
        *sorted(
            shards.mapInArrow(
                train, "shard long, n_examples long, weights binary"
            ).collect()
        )
    )
    mean = np.average(
        [np.frombuffer(buf, np.float32) for buf in buffers], axis=0, weights=sizes
    ).astype(np.float32)
    parts = np.split(mean, np.cumsum([layer.size for layer in network]))
    return Network(*(part.reshape(layer.shape) for part, layer in zip(parts, network)))
