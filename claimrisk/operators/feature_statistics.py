"""Exact statistics for provider features: comparison by label, correlations and drift between two years."""

import itertools
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import (
    aggregate,
    explode_features,
    to_double_array,
    with_columns,
    project,
    create_small_dataframe,
)
from claimrisk.models.scaling import RangeScaler
from claimrisk.operators.ordering import with_running_totals


def _compute_distributions(
    df: DataFrame, features: Sequence[str], **populations: str
) -> DataFrame:
    """Return one row per ``feature`` and distinct ``value``, with three counts for each population (a SQL predicate).

    For a population ``p`` they are ``p_at`` (rows with that value), ``p`` (rows at or below it) and ``p_total``.
    """
    values = explode_features(
        with_columns(df, **populations),
        list(populations),
        features,
        value=to_double_array(features),
    )
    counts = aggregate(
        values,
        ["feature", "value"],
        **{f"{name}_at": f"count_if({name})" for name in populations},
    )
    return with_running_totals(
        counts, ["value"], ["feature"], **{name: f"{name}_at" for name in populations}
    )


def _mean_expr(population: str) -> str:
    return f"try_divide(sum(value * {population}_at), sum({population}_at))"


def _median_expr(population: str) -> str:
    lower = f"min(value) FILTER (WHERE {population} * 2 >= {population}_total)"
    upper = f"min(value) FILTER (WHERE {population} * 2 > {population}_total)"
    return f"({lower} + {upper}) / 2"


def compare_features_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and median by label, and its univariate ROC AUC as ``separation``."""
    return aggregate(
        _compute_distributions(df, features, fraud="label = 1", other="label = 0"),
        ["feature"],
        fraud_mean=_mean_expr("fraud"),
        other_mean=_mean_expr("other"),
        fraud_median=_median_expr("fraud"),
        other_median=_median_expr("other"),
        separation="try_divide(sum(fraud_at * (other - other_at / 2)), double(sum(fraud_at)) * sum(other_at))",
    )


def compute_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index over training quantiles and count out-of-range scoring rows.

    Bin counts are smoothed by adding 0.5, so the index stays finite when a bin is empty.
    """
    combined = project(training, *features, is_training="true").union(
        project(scoring, *features, is_training="false")
    )
    distributions = _compute_distributions(
        combined, features, training="is_training", scoring="NOT is_training"
    )

    def bin_index_expr(cumulative_count: str) -> str:
        return f"least(({cumulative_count}) * {num_bins} DIV training_total, {num_bins - 1})"

    is_edge = (
        f"{bin_index_expr('training')} > {bin_index_expr('training - training_at')}"
    )
    feature_stats = aggregate(
        with_columns(distributions, is_edge=is_edge),
        ["feature"],
        training_mean=_mean_expr("training"),
        scoring_mean=_mean_expr("scoring"),
        outside_count="sum(if(training = 0 OR training - training_at = training_total, scoring_at, 0))",
        edges="sort_array(collect_list(struct(training, scoring)) FILTER (WHERE is_edge))",
        total="struct(sum(training_at) AS training, sum(scoring_at) AS scoring)",
    )

    def bin_share_expr(population: str) -> str:
        return f"((high.{population} - low.{population} + 0.5D) / (total.{population} + 0.5D * (size(edges) + 1)))"

    lower_edges = "array_prepend(edges, struct(0L AS training, 0L AS scoring))"
    upper_edges = "array_append(edges, total)"
    psi_term = f"({bin_share_expr('scoring')} - {bin_share_expr('training')}) * ln({bin_share_expr('scoring')} / {bin_share_expr('training')})"
    return project(
        feature_stats,
        "feature",
        "training_mean",
        "scoring_mean",
        stability_index=f"reduce(zip_with({lower_edges}, {upper_edges}, (low, high) -> {psi_term}), 0D, (sum, term) -> sum + term)",
        outside_count="outside_count",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, with null if either column is constant. Reads ``df`` several times."""
    matrix = _correlation_matrix(df, columns)
    pairs = [
        (columns[a], columns[b], None if math.isnan(matrix[a][b]) else matrix[a][b])
        for a, b in itertools.combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )


def _correlation_matrix(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    # MLlib requires at least two rows. With fewer, every column is constant anyway.
    if df.limit(2).count() < 2:
        return [[math.nan] * len(columns)] * len(columns)
    # Scaling preserves correlations and makes a constant column exactly 0, which avoids floating-point noise.
    scaled = RangeScaler(inputCols=list(columns)).fit(df).transform(df)
    vectors = scaled.select(
        array_to_vector(F.expr(to_double_array(columns))).alias("values")
    )
    return Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1).tolist()
