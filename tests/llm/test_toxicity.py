"""Tests for ordinal regression against its definition and on held-out data. All toxic terms are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.llm import jobs, ordinal
from claimrisk.llm.toxicity import SeverityModel, fit_severity
from claimrisk.llm.words import ALPHANUMERIC
from tests.helpers import compute_roc_auc
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
    with_placeholder_columns,
    tokenize_words,
)

TOXIC_TERM_BY_GRADE = {0: "", 1: "snarf", 3: "grobble"}


def generate_graded_text(seed, grade):
    suffix = "".join(random.Random(seed).choices("aeioust", k=3))
    return f"{generate_text(seed, 20 + seed % 50)} {TOXIC_TERM_BY_GRADE[grade]}{suffix}"


def create_grades_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    grades = [0, 0, 1, 3] * 100
    docs_df = create_documents_df(
        spark, [generate_graded_text(seed, grade) for seed, grade in enumerate(grades)]
    )
    return fit_severity(
        docs_df, create_grades_df(spark, list(enumerate(grades))), max_examples=300
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -2, 0]
    thresholds = [-1, 0.5, 2]
    features = rng.poisson(0.5, (20_000, 3)).astype(float)
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = ordinal.fit(
        ordinal.SparseRows(
            features.shape, *features.nonzero(), features[features != 0]
        ),
        levels,
        penalty=0,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    grades = [0, 1, 3] * 40
    scored_rows = collect_sorted_rows(
        model.score(
            create_documents_df(
                spark,
                [
                    generate_graded_text(1000 + seed, grade)
                    for seed, grade in enumerate(grades)
                ],
            )
        )
    )
    assert (
        np.mean(
            [row.severity_grade == grade for row, grade in zip(scored_rows, grades)]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                abs(row.expected_severity - grade)
                for row, grade in zip(scored_rows, grades)
            ]
        )
        < 0.15
    )


def test_scores_match_per_word_reference_calculation(spark, model):
    texts = [
        *(generate_graded_text(seed, 1) + " GROBBLED," * seed for seed in range(9)),
        "",
        "a snarf's snarf",
    ]
    for row, text in zip(
        collect_sorted_rows(model.score(create_documents_df(spark, texts))), texts
    ):
        words = tokenize_words(text, ALPHANUMERIC)
        counts = Counter(
            feature
            for word in words
            for feature in (word, f"{word[:4]}*", f"{word[:5]}*")
        )
        linear_score = sum(
            weight * math.log2(1 + counts[name])
            for name, weight in zip(model.features, model.weights)
        )
        tail_probs = [
            1,
            *(
                1 / (1 + math.exp(threshold - linear_score))
                for threshold in model.thresholds
            ),
            0,
        ]
        expected = sum(
            grade * (p_at_least - p_above)
            for grade, p_at_least, p_above in zip([0, 1, 3], tail_probs, tail_probs[1:])
        )
        assert (row.expected_severity, row.toxic_probability) == pytest.approx(
            (expected, tail_probs[1])
        )


def test_probability_tie_resolves_to_lower_grade(spark):
    uniform_model = SeverityModel(
        [], np.zeros(0), grades=np.array([0, 1]), thresholds=np.zeros(1)
    )
    assert uniform_model.score(create_documents_df(spark, ["text"])).first()[2:] == (
        0.5,
        0.5,
        0,
        False,
    )


def test_selects_exactly_the_significant_features(spark):
    toxic_text = generate_text(1, 4000)
    grades_df = create_grades_df(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    model = fit_severity(
        create_documents_df(spark, ["calm", f"calm {toxic_text}"] * 20), grades_df
    )
    assert (
        set(toxic_text.split()) <= set(model.features) and "calm" not in model.features
    )
    identical_docs_df = create_documents_df(spark, ["calm"] * 40)
    assert fit_severity(identical_docs_df, grades_df, split_highest=True).score(
        identical_docs_df
    ).first().expected_severity == pytest.approx(0.5)


def test_splits_binary_labels_into_grades_by_toxic_term_count(spark):
    term_counts = [0, 0, 2, 30] * 50
    docs_df = create_documents_df(
        spark,
        [
            generate_text(seed, 40) + " snarf" * count
            for seed, count in enumerate(term_counts)
        ],
    )
    labels_df = create_grades_df(
        spark,
        [(doc_id, int(count > 0)) for doc_id, count in enumerate(term_counts[:160])],
    )
    held_out_rows = collect_sorted_rows(
        fit_severity(docs_df, labels_df, split_highest=True).score(docs_df)
    )[160:]
    assert [row.severity_grade for row in held_out_rows] == [0, 0, 1, 2] * 10


def test_ignores_spurious_correlations_in_small_training_set(spark):
    rng = random.Random(1)
    words = generate_text(1, 3000).split()
    toxic_terms = ["snarf", "grobble", "vexnit"]
    labels = [int(doc_id % 5 == 0) for doc_id in range(600)]
    texts = [
        " ".join(rng.sample(words, 300) + [rng.choice(toxic_terms)] * label)
        for label in labels
    ]
    docs_df = create_documents_df(spark, texts)
    held_out_rows = collect_sorted_rows(
        fit_severity(
            docs_df, create_grades_df(spark, list(enumerate(labels[:150])))
        ).score(docs_df)
    )[150:]
    assert (
        np.mean([row.toxic == label for row, label in zip(held_out_rows, labels[150:])])
        >= 0.98
    )


def test_edge_cases_are_non_toxic_and_toxicity_is_detected_at_end_of_long_text(
    spark, model
):
    scored_rows = collect_sorted_rows(
        model.score(
            create_documents_df(
                spark, [*EDGE_CASE_TEXTS, "calm " * 300_000 + "GROBBLES!"]
            )
        )
    )
    assert [row.toxic for row in scored_rows] == [False] * len(EDGE_CASE_TEXTS) + [True]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, ["snarfs"] * 2, [None, None]), "Toxic", "grade"
    )
    first, second = model.score(docs_df).collect()
    assert first == second and (first.toxic, first.grade) == (True, "mine")
    assert model.score(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("grades", "severity"),
    [([], 0), ([(None, 1), (0, None), (7, 1)], 0), ([(0, 0), (0, 2), (1, 2)], 2)],
)
def test_fewer_than_two_grades_yield_constant_predictions(spark, grades, severity):
    docs_df = with_placeholder_columns(
        create_documents_df(spark, ["some text", "other text", None], [0, 0, 1]),
        "grade",
        "id",
    )
    scored_rows = (
        fit_severity(docs_df, create_grades_df(spark, grades)).score(docs_df).collect()
    )
    assert {(row.expected_severity, row.toxic) for row in scored_rows} == {
        (severity, severity > 0)
    }


def test_held_out_roc_auc_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    grades_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    scored_df = fit_severity(docs_df, grades_df.where("doc_id % 4 > 0")).score(
        docs_df.join(grades_df.where("doc_id % 4 = 0"), "doc_id")
    )
    held_out_pdf = scored_df.select("grade", "expected_severity").toPandas()
    assert compute_roc_auc(held_out_pdf.grade, held_out_pdf.expected_severity) >= 0.9
    assert jobs.score_toxicity(spark, sample_dir).count() == docs_df.count()
