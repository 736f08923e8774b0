"""Jobs for investigating flagged providers: flag changes, claim influence and similar labelled cases.

The model is loaded from ``model_dir``, which defaults to ``data_dir``. Optional path arguments point to precomputed
feature tables to use instead of computing features from the raw claims.
"""

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.sql import with_columns, project, union_all
from claimrisk.models.scaling import RangeScaler
from claimrisk.models.shapley import explain_trees
from claimrisk.models.trees import score
from claimrisk.operators.claim_files import parse_records
from claimrisk.operators.explanations import with_top_reason
from claimrisk.operators.features import build_model_input
from claimrisk.operators.influence import CLAIM_KEY, compute_leave_one_out_features
from claimrisk.operators.neighbours import find_nearest_providers
from claimrisk.operators.prepare import recode_beneficiaries
from claimrisk.plans.datasets import (
    load_delivered_files,
    scoring_table,
    training_table,
    load_scoring_table_and_model,
)
from claimrisk.schemas import FEATURE_NAMES
from claimrisk.sources.inputs import Inputs
from claimrisk.sources.workspace import stage


def delivery_flag_changes(
    spark: SparkSession,
    data_dir: str,
    before_path: str | None = None,
    after_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare provider flags before and after the delivered claims, and find the top feature behind each score change."""
    before, model = load_scoring_table_and_model(
        spark, data_dir, before_path, model_dir
    )
    after = (
        scoring_table(spark, data_dir, after_path)
        if after_path
        else _build_input_with_deliveries(spark, data_dir)
    )
    score_struct = "struct(margin, probability, prediction, contributions)"
    old_scores, new_scores = (
        project(
            explain_trees(score(table, model), model),
            "Provider",
            **{name: score_struct}
        )
        for name, table in (("old", before), ("new", after))
    )
    deltas_expr = "zip_with(new.contributions, old.contributions, (later, earlier) -> later - earlier)"
    changes = with_columns(
        old_scores.join(new_scores, "Provider"), contributions=deltas_expr
    )
    return project(
        with_top_reason(changes, model.features),
        "Provider",
        probability_before="old.probability",
        probability_after="new.probability",
        status="array('unflagged', 'cleared', 'newly_flagged', 'still_flagged')[old.prediction + 2 * new.prediction]",
        main_change="if(old.margin = new.margin, NULL, top_reason)",
        contribution_change="if(old.margin = new.margin, NULL, contribution)",
    )


def _build_input_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    providers, claims, beneficiaries = Inputs.unlabelled(spark, data_dir).year()
    delivered_claims = parse_records(load_delivered_files(spark, data_dir)).select(
        *claims.columns
    )
    return build_model_input(
        providers, union_all([claims, stage(delivered_claims)]), beneficiaries
    )


def claim_influence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each claim's leave-one-out influence on its provider's score, for flagged providers only."""
    table, model = load_scoring_table_and_model(spark, data_dir, None, model_dir)
    flagged = stage(
        project(
            score(table, model).filter("prediction = 1"),
            "Provider",
            full_margin="margin",
        )
    )
    inputs = Inputs.unlabelled(spark, data_dir)
    leave_one_out = compute_leave_one_out_features(
        inputs.claims(), recode_beneficiaries(inputs["beneficiaries"]), flagged
    )
    return with_columns(
        project(
            score(leave_one_out, model),
            *CLAIM_KEY,
            "row_count",
            margin="full_margin",
            margin_without="margin"
        ),
        influence="margin - margin_without",
        decisive="margin_without <= 0",
    )


def similar_known_cases(
    spark: SparkSession,
    data_dir: str,
    training_path: str | None = None,
    scoring_path: str | None = None,
    model_dir: str | None = None,
    count: int = 5,
    probes: int = 10,
    exact: bool = False,
) -> DataFrame:
    """Return the nearest labelled neighbours of each flagged provider, with their labels.

    Features are min-max scaled using the labelled data. The search covers the ``probes`` nearest clusters of labelled
    providers or, if ``exact`` is set, every cluster that could contain a nearest neighbour.
    """
    table, model = load_scoring_table_and_model(
        spark, data_dir, scoring_path, model_dir
    )
    labelled = stage(training_table(spark, data_dir, training_path))
    scaler = RangeScaler(inputCols=list(FEATURE_NAMES)).fit(labelled)
    flagged = score(table, model).filter("prediction = 1")
    neighbours = find_nearest_providers(
        scaler.transform(flagged),
        scaler.transform(labelled),
        FEATURE_NAMES,
        count,
        probes,
        exact,
    )
    labelled_neighbours = neighbours.join(
        project(labelled, known_provider="Provider", known_label="label"),
        "known_provider",
    )
    return labelled_neighbours.select(
        "Provider", "case_rank", "known_provider", "known_label", "distance"
    )
