"""Test the byte-level CNN against a reference implementation and on held-out texts. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import byte_cnn, jobs
from claimrisk.llm.classifier import QualityClassifier, TrainingConfig, fit_classifier
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
)

FAST_TRAINING_CONFIG = TrainingConfig(rounds=3, steps=25, shard_examples=60)


def make_random_network(width=3):
    rng = np.random.default_rng(1)
    layers = byte_cnn.Network.untrained(width, 4, 3, prior=0.5, seed=1)
    return byte_cnn.Network(*(rng.normal(0, 0.4, layer.shape) for layer in layers))


def reference_probability(network, text):
    width = len(network.filters)
    chunk_size = byte_cnn.WINDOWS_PER_CHUNK
    padded = b"\xff" * (width - 1) + (text or "").encode() + b"\xff" * width
    windows = [
        padded[start : start + width] for start in range(len(padded) - width + 1)
    ]
    activations = [
        sum(network.filters[offset, byte] for offset, byte in enumerate(window))
        for window in windows
    ]
    chunks = [
        activations[start : start + chunk_size]
        for start in range(0, len(activations), chunk_size)
    ]
    max_pooled = [np.max(chunk, axis=0) for chunk in chunks]
    features = np.append(
        np.max(max_pooled, axis=0),
        np.average(max_pooled, axis=0, weights=list(map(len, chunks))),
    )
    logit = (
        np.tanh(features @ network.hidden + network.hidden_bias) @ network.output
        + network.output_bias[0]
    )
    return 1 / (1 + np.exp(-logit))


def labelled_text(seed):
    text = generate_text(seed, 30 + seed % 90)
    return [
        (text, 1),
        (text.upper(), 0),
        (text, 1),
        (f"{text} $$$ {generate_text(-seed, 99)}", 0),
    ][seed % 4]


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = zip(*map(labelled_text, range(200)))
    return create_documents_df(spark, texts), create_labels_df(
        spark, list(enumerate(labels))
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_classifier(*examples, max_examples=160, training=FAST_TRAINING_CONFIG)


@pytest.mark.parametrize("width", [1, 3])
def test_probabilities_match_reference_implementation(width):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(size, 99)[:size] for size in range(250, 260)),
    ]
    network = make_random_network(width)
    actual = byte_cnn.probabilities(network, pa.array(texts))
    assert actual == pytest.approx(
        [reference_probability(network, text) for text in texts]
    )
    assert actual.tolist() == [
        byte_cnn.probabilities(network, pa.array([text], "string"))[0] for text in texts
    ]


def test_gradient_matches_finite_differences():
    network = make_random_network()
    texts = pa.array([generate_text(1, 150), "", "la " * 300])
    labels = np.array([1, 0, 0])

    def compute_loss(layers):
        return -np.log(
            np.abs(1 - labels - byte_cnn.probabilities(layers, texts))
        ).mean()

    for name, gradient in (
        byte_cnn.compute_gradient(network, texts, labels)._asdict().items()
    ):
        step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_classifies_held_out_texts_and_detects_noise_at_end_of_long_text(spark, model):
    texts, labels = zip(*map(labelled_text, range(1000, 1200)))
    long_text = generate_text(1, 90) * 2_000
    *scored_rows, clean_row, noisy_row = collect_sorted_rows(
        model.score(
            create_documents_df(spark, [*texts, long_text, f"{long_text} $$$ "])
        )
    )
    assert (
        np.mean([row.predicted == label for row, label in zip(scored_rows, labels)])
        >= 0.98
    )
    assert clean_row.score > 0.5 > noisy_row.score


def test_training_is_invariant_to_partitioning_duplicates_and_unlabelled_rows(
    spark, examples, model
):
    docs_df, labels_df = examples
    dirty_labels_df = labels_df.union(labels_df).union(
        create_labels_df(spark, [(None, 1), (300, None), (301, 7), (1, 1)])
    )
    unlabelled_df = create_documents_df(spark, ["more"] * 3, [None, 300, 301])
    retrained = fit_classifier(
        docs_df.union(docs_df).union(unlabelled_df).repartition(3),
        dirty_labels_df.repartition(5),
        160,
        FAST_TRAINING_CONFIG,
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_load_returns_latest_saved_classifier_with_identical_scores(
    spark, examples, model, tmp_path
):
    with pytest.raises(ValueError, match="no saved classifier"):
        QualityClassifier.load(spark, str(tmp_path))
    QualityClassifier(make_random_network()).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.score(examples[0])) == collect_sorted_rows(
        model.score(examples[0])
    )


def test_handles_edge_case_texts_ties_duplicates_column_collisions_and_empty_input(
    spark, model
):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS * 2), "Score", "label", "id"
    )
    scores = [row.score for row in collect_sorted_rows(model.score(docs_df))]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    assert model.score(docs_df.limit(0)).collect() == []
    untrained_model = fit_classifier(docs_df, create_labels_df(spark, []))
    assert {
        (row.score, row.predicted, row.label)
        for row in untrained_model.score(docs_df).collect()
    } == {(0.5, 1, "mine")}
    single_class_model = fit_classifier(
        docs_df,
        create_labels_df(spark, [(0, 0), (1, 0)]),
        training=FAST_TRAINING_CONFIG,
    )
    assert collect_sorted_rows(single_class_model.score(docs_df))[0].score < 0.1


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = jobs.classify_quality(spark, sample_dir)
    rows = scored_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        >= 0.95
    )
