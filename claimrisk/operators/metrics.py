"""Model evaluation metrics. Inputs have a 0/1 ``label`` and some of ``prediction``, ``probability`` and ``margin``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    project,
    quoted,
    create_small_dataframe,
    union_all,
)
from claimrisk.functions.values import ratio_or_zero
from claimrisk.operators.joins import skew_join
from claimrisk.operators.ordering import with_running_totals
from claimrisk.sources.workspace import checkpoint

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_HAS_BOTH_LABELS = "sum(frauds) > 0 AND sum(others) > 0"
_PREVIOUS_PRECISION = "coalesce(try_divide(tp - frauds, tp - frauds + fp - others), 1D)"
_AUC_AGGREGATES = {
    "provider_count": "coalesce(sum(frauds + others), 0)",
    "fraud_count": "coalesce(sum(frauds), 0)",
    "roc_auc": "try_divide(sum(others * (tp - frauds / 2)), double(sum(frauds)) * sum(others))",
    "pr_auc": f"if({_HAS_BOTH_LABELS}, sum(frauds * (tp / (tp + fp) + {_PREVIOUS_PRECISION}) / 2) / sum(frauds), NULL)",
}


def _confusion_count_exprs(condition: str = "true") -> dict[str, str]:
    return {
        cell: f"count_if({condition} AND label = {label} AND prediction = {prediction})"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count providers by label and prediction, including cells with a zero count."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {cell}"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return aggregate(scored_df, **_confusion_count_exprs()).selectExpr(
        f"stack(4, {stack_args}) AS (label, prediction, provider_count)"
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus macro and weighted averages. 0/0 is treated as 0."""
    class_counts_df = aggregate(scored_df, **_confusion_count_exprs()).selectExpr(
        "stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn) AS (class, hits, predicted, support)"
    )
    # Each class contributes to its own row and to both averages.
    stack_expr = "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (row_name, weight)"
    weighted_df = class_counts_df.selectExpr("*", stack_expr)
    metric_exprs = {
        "precision": ratio_or_zero("hits", "predicted"),
        "recall": ratio_or_zero("hits", "support"),
        "f1": ratio_or_zero("2 * hits", "predicted + support"),
    }
    mean_exprs = {
        name: ratio_or_zero(f"sum(weight * {expr})", "sum(weight)")
        for name, expr in metric_exprs.items()
    }
    return aggregate(weighted_df, ["row_name"], **mean_exprs, support="sum(support)")


def threshold_counts(
    scored_df: DataFrame,
    score_expr: str,
    group_cols: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Count labels per distinct value of ``score_expr``, as input to the curve and AUC functions.

    ``frauds`` and ``others`` count the providers with exactly that ``score``, ``tp`` and ``fp`` those at or above it,
    and ``tp_total`` and ``fp_total`` all providers in the group. ``extra_aggs`` adds aggregate columns.
    """
    label_count_exprs = {
        "frauds": "count_if(label = 1)",
        "others": "count_if(label = 0)",
    }
    counts_df = aggregate(
        with_columns(scored_df, score=score_expr),
        [*group_cols, "score"],
        **label_count_exprs,
        **extra_aggs,
    )
    return with_running_totals(
        counts_df, [F.desc("score")], group_cols, tp="frauds", fp="others"
    )


def roc_curve(
    counts_df: DataFrame, threshold_expr: str = "score", drop_intermediate: bool = True
) -> DataFrame:
    """Compute the ROC curve from ungrouped ``threshold_counts``, starting at (0, 0).

    ``threshold_expr`` converts a score to the reported threshold. With ``drop_intermediate``, an interior point is
    dropped if its incoming and outgoing steps are equal.
    """
    if drop_intermediate:
        # Subtracting a point's own counts gives the previous point, which avoids a window over the whole curve.
        previous_points_df = project(
            counts_df, "frauds", "others", fp="fp - others", tp="tp - frauds"
        )
        interior_points_df = previous_points_df.filter("fp + tp > others + frauds")
        # There can be one point per provider, so force a sort-merge join regardless of Spark's size estimate.
        counts_df = counts_df.join(
            interior_points_df.hint("merge"),
            ["fp", "tp", "frauds", "others"],
            "left_anti",
        )
    points_df = project(
        counts_df, "fp", "tp", "fp_total", "tp_total", threshold=threshold_expr
    )
    origin_df = aggregate(
        points_df,
        fp="0L",
        tp="0L",
        fp_total="max(fp)",
        tp_total="max(tp)",
        threshold="double(NULL)",
    )
    return project(
        origin_df.union(points_df),
        "fp",
        "tp",
        "threshold",
        fpr="try_divide(fp, fp_total)",
        tpr="try_divide(tp, tp_total)",
    )


def pr_curve(counts_df: DataFrame, threshold_expr: str = "score") -> DataFrame:
    """Compute the precision-recall curve from ungrouped ``threshold_counts``, anchored at recall 0 and precision 1."""
    points_df = project(
        counts_df,
        flagged_count="tp + fp",
        tp="tp",
        threshold=threshold_expr,
        precision="tp / (tp + fp)",
        recall="try_divide(tp, tp_total)",
    )
    return points_df.union(
        counts_df.sparkSession.sql("SELECT 0L, 0L, double(NULL), 1D, 0D")
    )


def compute_auc(
    counts_df: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute exact trapezoidal ROC and PR AUC from ``threshold_counts``. Both are null unless both labels occur.

    MLlib's evaluator starts the precision-recall curve at a different point, so its PR AUC differs. ``extra_aggs`` adds
    aggregate columns.
    """
    return aggregate(counts_df, group_cols, **_AUC_AGGREGATES, **extra_aggs)


def compare_roc_auc(scored_df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Compute two score columns' exact ROC AUCs (``first_auc``, ``second_auc``) and their difference's standard error.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). A provider's *placement value* is the fraction
    of opposite-label providers that a score ranks correctly against it, with ties counting half. The AUC is the mean
    placement value, and the variance of the AUC difference is the variance of the mean placement difference, summed
    over both labels. Placement values come from running counts, which avoids pairwise comparisons.

    All three values are null unless each label occurs at least twice. ``scored_df`` is read twice.
    """
    paired_df = project(
        scored_df, "label", first=quoted(first_col), second=quoted(second_col)
    )
    unpivoted_df = paired_df.selectExpr(
        "label", "stack(2, 'first', first, 'second', second) AS (side, value)"
    )
    counts_df = threshold_counts(unpivoted_df, "value", ["side"])
    placements_expr = "array(try_divide(tp - frauds / 2, tp_total), try_divide(fp_total - fp + others / 2, fp_total))"
    for side in ("first", "second"):
        placements_df = project(
            counts_df.filter(f"side = '{side}'"),
            **{side: "score", f"{side}_placements": placements_expr},
        )
        # Both sides of the join scale with the number of providers, so neither is safe to broadcast.
        paired_df = skew_join(paired_df, placements_df.hint("merge"), [side])
    label_stats_df = aggregate(
        paired_df,
        ["label"],
        first_auc="avg(first_placements[label])",
        second_auc="avg(second_placements[label])",
        variance="var_samp(second_placements[label] - first_placements[label]) / count(*)",
    )
    result_exprs = {
        name: f"max({name}) FILTER (WHERE label = 1)"
        for name in ("first_auc", "second_auc")
    }
    result_exprs["standard_error"] = "sqrt(sum(variance))"
    return aggregate(
        label_stats_df,
        **{
            name: f"if(count(variance) = 2, {expr}, NULL)"
            for name, expr in result_exprs.items()
        },
    )


def estimate_auc(
    scored_df: DataFrame,
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.01,
    bins_per_unit: int = 1024,
) -> DataFrame:
    """Approximate ROC and PR AUC from a histogram of the margins, shuffling only a few thousand rows per task.

    The error bounds account for the unknown order within each bin. Falls back to the exact computation if either bound
    exceeds its tolerance, as happens when the margins are concentrated in a few bins.
    """
    scored_df = checkpoint(scored_df.select("label", "margin"))
    best_precision = "try_divide(tp, tp + fp - others)"
    worst_precision = "coalesce(try_divide(tp - frauds, tp - frauds + fp), 1D)"
    ambiguous_pairs = "sum(double(frauds) * others) FILTER (WHERE is_mixed)"
    precision_uncertainty = (
        f"sum(frauds * ({best_precision} - {worst_precision})) FILTER (WHERE is_mixed)"
    )
    estimate = compute_auc(
        threshold_counts(
            scored_df,
            f"floor(margin * {bins_per_unit})",
            is_mixed="min(margin) < max(margin)",
        ),
        roc_bound=ratio_or_zero(
            f"{ambiguous_pairs} / 2", "double(sum(frauds)) * sum(others)"
        ),
        pr_bound=ratio_or_zero(precision_uncertainty, "sum(frauds)"),
    ).first()
    if estimate.roc_bound > roc_tolerance or estimate.pr_bound > pr_tolerance:
        return compute_auc(threshold_counts(scored_df, "margin"))
    schema = "provider_count bigint, fraud_count bigint, roc_auc double, pr_auc double"
    return create_small_dataframe(
        scored_df.sparkSession, [[estimate[name] for name in _AUC_AGGREGATES]], schema
    )


def holdout_summary(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    test_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute test confusion counts, train and test accuracy, their gap in percentage points, and test AUCs per group.

    ``scored_df`` is read twice. Its ``split`` must be 'train' for exactly the rows the model was fitted on, and 'test'
    for the holdout rows. Pass ``test_counts`` to reuse precomputed ``threshold_counts`` of the test rows.
    """

    def accuracy_expr(split: str) -> str:
        return f"avg(double(label = prediction)) FILTER (WHERE split = '{split}')"

    metrics_df = aggregate(
        scored_df,
        group_cols,
        test_rows="count_if(split = 'test')",
        test_frauds="count_if(split = 'test' AND label = 1)",
        **_confusion_count_exprs("split = 'test'"),
        train_accuracy=accuracy_expr("train"),
        test_accuracy=accuracy_expr("test"),
        overfit_gap=f"round(100 * ({accuracy_expr('train')} - {accuracy_expr('test')}), 3)",
    )
    if test_counts is None:
        test_counts = threshold_counts(
            scored_df.filter("split = 'test'"), "probability", group_cols
        )
    combined_df = union_all(
        [
            metrics_df,
            project(
                compute_auc(test_counts, group_cols), *group_cols, "roc_auc", "pr_auc"
            ),
        ]
    )
    return aggregate(
        combined_df,
        group_cols,
        **{
            name: f"max({name})"
            for name in combined_df.columns
            if name not in group_cols
        },
    )


def threshold_sweep(scored_df: DataFrame, amount_col: str) -> DataFrame:
    """Compute classification metrics and the true positives' ``amount_col`` total at each threshold from 1% to 99%."""
    # p * 100 can round across an integer boundary, so it only narrows the search and direct comparisons pick the bin.
    approx_binned_df = with_columns(scored_df, near="floor(probability * 100)")
    binned_df = with_columns(
        approx_binned_df,
        cuts_passed="near - 1 + int(probability > near / 100) + int(probability > (near + 1) / 100)",
    )
    bin_totals_df = aggregate(
        binned_df,
        ["cuts_passed", "label"],
        providers="count(*)",
        amount=f"sum({quoted(amount_col)})",
    )

    def sum_if(column: str, condition: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"

    is_true_positive = "label = 1 AND cut_percent <= cuts_passed"
    return aggregate(
        with_columns(bin_totals_df, cut_percent="explode(sequence(1, 99))"),
        ["cut_percent"],
        tp=sum_if("providers", is_true_positive),
        fp=sum_if("providers", "label = 0 AND cut_percent <= cuts_passed"),
        fn=sum_if("providers", "label = 1 AND cut_percent > cuts_passed"),
        precision=ratio_or_zero(
            sum_if("providers", is_true_positive),
            sum_if("providers", "cut_percent <= cuts_passed"),
        ),
        recall=ratio_or_zero(
            sum_if("providers", is_true_positive), sum_if("providers", "label = 1")
        ),
        caught_amount=sum_if("amount", is_true_positive),
    )


def score_deciles(scored_df: DataFrame) -> DataFrame:
    """Compute predicted versus actual fraud and cumulative recall per decile, ranked by descending margin."""
    ranked_df = with_running_totals(
        scored_df, [F.desc("margin"), "Provider"], place="1", found="label"
    )
    return aggregate(
        with_columns(ranked_df, decile="int(10 * (place - 1) DIV place_total + 1)"),
        ["decile"],
        provider_count="count(*)",
        fraud_count="sum(label)",
        mean_probability="avg(probability)",
        cumulative_recall="try_divide(max(found), max(found_total))",
    )
