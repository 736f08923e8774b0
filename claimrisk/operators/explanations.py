"""Model explanation reports, built from rows with a ``Provider``, features and ``contributions`` in feature order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.scores import argmax_abs
from claimrisk.functions.sql import (
    aggregate,
    explode_features,
    to_double_array,
    with_columns,
    literal_list,
    project,
)


def with_top_reason(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``top_reason``, the feature with the largest absolute contribution, and its signed ``contribution``."""
    return with_columns(
        with_columns(explained, _strongest=argmax_abs()),
        top_reason=f"element_at(array({literal_list(features)}), _strongest)",
        contribution="element_at(contributions, _strongest)",
    ).drop("_strongest")


def with_fraud_reasons(
    explained: DataFrame, features: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` naming the features with the largest positive contributions, in rank order, padded with nulls."""
    entries = "transform(contributions, (contribution, index) -> struct(-contribution AS against, index AS index))"
    ranked = with_columns(
        explained,
        _reasons=f"sort_array(filter({entries}, entry -> entry.against < 0)).index",
    )
    reason_exprs = {
        name: f"get(array({literal_list(features)}), get(_reasons, {rank}))"
        for rank, name in enumerate(columns)
    }
    return with_columns(ranked, **reason_exprs).drop("_reasons")


def build_audit_table(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one ``shap_`` column per feature, followed by the fraud probability and the top reason."""
    return project(
        with_top_reason(explained, features),
        "Provider",
        **{
            f"shap_{name}": f"contributions[{index}]"
            for index, name in enumerate(features)
        },
        predicted_fraud_prob="probability",
        top_reason="top_reason",
    )


def unpivot_contributions(
    explained: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = ("Provider",),
) -> DataFrame:
    """Unpivot to one row per provider and feature, with ``feature_value`` and ``contribution``."""
    return explode_features(
        explained,
        id_columns,
        features,
        feature_value=to_double_array(features),
        contribution="contributions",
    )


def build_waterfall(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each provider's running margin from the base value, in ascending order of absolute contribution."""
    window_spec = "PARTITION BY Provider ORDER BY abs(contribution), feature_pos"
    return project(
        unpivot_contributions(explained, features, ["Provider", "base_value"]),
        "Provider",
        "feature",
        step_no=f"row_number() OVER ({window_spec})",
        feature_value="feature_value",
        contribution="contribution",
        base_value="base_value",
        running_margin=f"base_value + sum(contribution) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )


def compute_feature_importance(
    explained: DataFrame, features: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` features by mean absolute contribution, breaking ties by feature order."""
    means = aggregate(
        unpivot_contributions(explained, features),
        ["feature_pos", "feature"],
        size="avg(abs(contribution))",
    )
    ranking = aggregate(
        means,
        ranking="sort_array(collect_list(struct(-size, feature_pos, feature, size)))",
    )
    return project(
        ranking.selectExpr(f"posexplode(slice(ranking, 1, {top_n})) AS (index, entry)"),
        feature="entry.feature",
        importance_rank="index + 1",
        mean_abs_contribution="entry.size",
    )


def summary(explained: DataFrame, features: Sequence[str], top_n: int) -> DataFrame:
    """Return each provider's value and contribution for the ``top_n`` features by importance. Reads its input twice."""
    top_contributions = unpivot_contributions(explained, features).join(
        F.broadcast(compute_feature_importance(explained, features, top_n)), "feature"
    )
    return project(
        top_contributions,
        "Provider",
        "feature",
        "importance_rank",
        "feature_value",
        "contribution",
    )


def explode_interactions(
    explained: DataFrame, terms: Sequence[tuple[str, str]], id_columns: Sequence[str]
) -> DataFrame:
    """Explode ``interactions`` to one row per provider and term, with the term's ``feature`` and ``other_feature``."""
    exploded = explained.selectExpr(
        *id_columns, "posexplode(interactions) AS (term, contribution)"
    )
    return project(
        exploded, *id_columns, **_term_name_exprs(terms), contribution="contribution"
    )


def compute_interaction_importance(
    explained: DataFrame, terms: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute each ``interactions`` term's mean absolute contribution and its mean contribution by fraud ``label``."""
    mean_exprs = {
        "mean_abs_contribution": "avg(abs(contribution))",
        "mean_for_frauds": "avg(contribution) FILTER (WHERE label = 1)",
        "mean_for_others": "avg(contribution) FILTER (WHERE label = 0)",
    }
    exploded = explained.selectExpr(
        "label", "posexplode(interactions) AS (term, contribution)"
    )
    return with_columns(
        aggregate(exploded, ["term"], **mean_exprs), **_term_name_exprs(terms)
    ).select("feature", "other_feature", *mean_exprs)


def _term_name_exprs(terms: Sequence[tuple[str, str]]) -> dict[str, str]:
    names_by_column = zip(("feature", "other_feature"), zip(*terms))
    return {
        column: f"array({literal_list(names)})[term]"
        for column, names in names_by_column
    }
