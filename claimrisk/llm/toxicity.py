"""Toxicity scoring: ordinal regression on word and stem features to predict a text's expected severity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, with_columns, literal, project, quoted
from claimrisk.llm import ordinal
from claimrisk.llm.frames import (
    with_struct_fields,
    bounded_sample,
    apply_sharded_udf,
    iter_shards,
    staged_steps,
    cast_to_string,
)
from claimrisk.llm.words import ALPHANUMERIC, lookup_indices, split_words, value_counts

# Stems share one weight across all inflections of a word, including those missing from the training data.
STEM_LENGTHS = (4, 5)

_SCORES_SCHEMA = "expected_severity double, toxic_probability double, severity_grade int, toxic boolean"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with feature weights shared by all ``thresholds`` between adjacent ``grades``. 0 is non-toxic."""

    features: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``expected_severity``, the median ``severity_grade``, ``toxic`` (grade > 0) and ``toxic_probability``.

        Term counts are not normalized by length, so a toxic passage is not diluted in a very long text. Null or empty
        texts score the same as texts with no known words. Rows are scored independently, without a shuffle: duplicate
        rows get identical results, and empty input gives empty output. A tie at probability 0.5 resolves to the lower
        grade. Existing columns with the same names are overwritten.
        """
        vocabulary = pa.array(self.features, pa.large_string())

        def score_shard(texts: pa.Array) -> dict:
            exceedance = ordinal.exceedance_probabilities(
                _extract_sparse_features(texts, vocabulary)[1].times(self.weights),
                self.thresholds,
            )
            grade_probs = -np.diff(exceedance, prepend=1, append=0)
            grades = self.grades[np.count_nonzero(exceedance > 0.5, axis=1)]
            return {
                "expected_severity": grade_probs @ self.grades,
                "toxic_probability": grade_probs @ (self.grades > 0),
                "severity_grade": grades,
                "toxic": grades > 0,
            }

        return with_struct_fields(
            docs,
            apply_sharded_udf(score_shard, _SCORES_SCHEMA, cast_to_string(text_column)),
        )


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1.0,
    split_highest: bool = False,
    significance: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model on the documents that have an integer ``grade`` in ``grades``, joined by id.

    At most ``max_examples`` documents are sampled by hash. Features are selected in Spark with a chi-square test
    against the grade at the ``significance`` level: with few labels, irrelevant features would take weight away from
    the abusive words. If no feature is selected, the model predicts the training grade distribution for every text.

    ``split_highest`` is intended for binary toxicity labels. An initial fit ranks the texts in the highest grade by
    severity, and the more severe half is assigned a new grade for the final fit.

    Null ids and grades are ignored. Duplicate ids are reduced to one example with their highest grade.
    With fewer than two distinct grades, the model always predicts the only grade, or 0 if there is none.
    """
    join_key = quoted(id_column)
    max_grades = aggregate(
        project(grades, id=join_key, grade="int(grade)").dropna(),
        ["id"],
        grade="max(grade)",
    )
    texts = project(docs, id=join_key, text=cast_to_string(text_column))
    with staged_steps(docs.sparkSession) as store:
        examples = texts.join(
            F.broadcast(bounded_sample(max_grades, max_examples)), "id"
        )
        examples = store(aggregate(examples, ["id", "grade"], text="max(text)"))
        features = _select_significant_features(examples, significance)
        matrix, labels = _build_training_matrix(examples, features)

    unique_grades, levels = np.unique(labels, return_inverse=True)
    if len(unique_grades) < 2:
        return SeverityModel(
            [], np.zeros(0), np.append(unique_grades, 0)[:1], np.zeros(0)
        )
    weights, thresholds = ordinal.fit(matrix, levels, penalty)
    if split_highest:
        scores = matrix.times(weights)
        is_highest = labels == unique_grades[-1]
        is_more_severe = is_highest & (scores > np.median(scores[is_highest]))
        unique_grades, levels = np.unique(labels + is_more_severe, return_inverse=True)
        weights, thresholds = ordinal.fit(matrix, levels, penalty)
    return SeverityModel(features, weights, unique_grades, thresholds)


def _extract_sparse_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, ordinal.SparseRows]:
    """Return the vocabulary (built from ``texts`` if omitted) and each text's log-scaled word and stem counts."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    distinct, word_ids = words.numbered()
    terms = pa.concat_arrays(
        [
            distinct,
            *(pc.utf8_replace_slice(distinct, n, 2**31, "*") for n in STEM_LENGTHS),
        ]
    )
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    columns = (
        lookup_indices(vocabulary, terms)
        .reshape(1 + len(STEM_LENGTHS), -1)
        .take(word_ids, axis=1)
    )
    width = max(len(vocabulary), 1)
    flat_indices, counts = value_counts(
        (words.text_nos * width + columns)[columns >= 0]
    )
    return vocabulary, ordinal.SparseRows(
        (len(texts), len(vocabulary)),
        *np.divmod(flat_indices, width),
        np.log2(1 + counts),
    )


def _select_significant_features(examples: DataFrame, significance: float) -> list[str]:
    """Return the features significantly associated with the grade according to a chi-square test."""
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return []
    n_examples = sum(grade_counts.values())
    columns = {grade: f"texts_{level}" for level, grade in enumerate(grade_counts)}

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in iter_shards(batch["text"]):
                vocabulary, matrix = _extract_sparse_features(batch["text"][shard])
                grades = batch["grade"][shard].to_numpy()[matrix.rows]
                doc_counts = {
                    name: np.bincount(
                        matrix.columns[grades == grade], minlength=len(vocabulary)
                    )
                    for grade, name in columns.items()
                }
                yield pa.record_batch(
                    {"feature": vocabulary.cast(pa.string()), **doc_counts}
                )

    schema = ", ".join(
        ["feature string", *(f"{name} bigint" for name in columns.values())]
    )
    counts = examples.select("text", "grade").mapInArrow(count_doc_frequencies, schema)
    totals = aggregate(
        counts, ["feature"], **{name: f"sum({name})" for name in columns.values()}
    )
    totals = with_columns(totals, texts=" + ".join(columns.values())).filter(
        "texts > 1"
    )
    priors = {
        name: literal(grade_counts[grade] / n_examples)
        for grade, name in columns.items()
    }
    deviation_sql = " + ".join(
        f"pow({name} - texts * {prior}, 2) / {prior}" for name, prior in priors.items()
    )
    scored = with_columns(
        totals,
        evidence=f"({deviation_sql}) / (texts * (1 - texts / {n_examples + 1}) + 1)",
    )
    critical_value = literal(
        _chi_square_critical_value(significance, len(grade_counts) - 1)
    )
    return sorted(
        row.feature
        for row in scored.filter(f"evidence >= {critical_value}")
        .select("feature")
        .collect()
    )


def _chi_square_critical_value(significance: float, degrees_of_freedom: int) -> float:
    """Return the upper-tail chi-square critical value, using the Wilson-Hilferty (1931) approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(1 - significance) ** 3
    )


def _build_training_matrix(
    examples: DataFrame, features: list[str]
) -> tuple[ordinal.SparseRows, np.ndarray]:
    vocabulary = pa.array(features, pa.large_string())

    def vectorize_shard(texts: pa.Array) -> dict:
        shard_matrix = _extract_sparse_features(texts, vocabulary)[1]
        offsets = np.searchsorted(shard_matrix.rows, np.arange(len(texts) + 1))
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(shard_matrix, name))
            for name in ("columns", "values")
        }

    sparse_features = apply_sharded_udf(
        vectorize_shard, "columns array<int>, values array<float>", "text"
    )
    table = (
        with_struct_fields(examples, sparse_features)
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    rows = pc.list_parent_indices(table["columns"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = ordinal.SparseRows(
        (len(table), len(features)), rows, columns.astype(np.int64), values
    )
    return matrix, table["grade"].to_numpy()
