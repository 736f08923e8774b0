"""Summary statistics for raw claims, mostly grouped by the provider's fraud label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, with_columns, literal_list, project
from claimrisk.functions.values import days_between
from claimrisk.operators.joins import KEY_HASH, with_key_hash
from claimrisk.schemas import DIAGNOSIS_CODE_COLUMNS, REIMBURSED, STAY_DATES
from claimrisk.sources.workspace import checkpoint

# A theta sketch keeps the 2^14 smallest hashes: exact below that many ids, with a standard error of 0.8% above.
SKETCH_LOG_SIZE = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def amount_histogram(
    labelled_claims: DataFrame, bin_widths: Mapping[str, int]
) -> DataFrame:
    """Count rows per claim type, label and reimbursed amount bin, with each bin's share of its type and label."""
    group_keys = ["claim_type", "label"]
    bin_width = (
        "CASE claim_type "
        + " ".join(
            f"WHEN '{claim_type}' THEN {width}L"
            for claim_type, width in bin_widths.items()
        )
        + " END"
    )
    reimbursed_claims = labelled_claims.filter(f"{REIMBURSED} IS NOT NULL")
    binned = project(
        reimbursed_claims,
        *group_keys,
        bin_start=f"try_multiply(floor({REIMBURSED} / {bin_width}), {bin_width})",
    )
    bin_counts = checkpoint(
        aggregate(binned, [*group_keys, "bin_start"], row_count="count(*)")
    )
    # Safe to broadcast: two claim types and two labels give at most four rows.
    group_totals = F.broadcast(
        aggregate(bin_counts, group_keys, group_rows="sum(row_count)")
    )
    return project(
        bin_counts.join(group_totals, group_keys),
        *bin_counts.columns,
        row_share="row_count / group_rows",
    )


def amount_quantiles(
    labelled_claims: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of the reimbursed amount per claim type and label, using mergeable summaries."""
    probabilities = literal_list(per_mille / 1000 for per_mille in per_milles)
    summaries = aggregate(
        labelled_claims.filter(f"{REIMBURSED} IS NOT NULL"),
        ["claim_type", "label"],
        row_count="count(*)",
        amounts=f"percentile_approx({REIMBURSED}, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    quantiles = f"inline(arrays_zip(array({', '.join(map(str, per_milles))}), amounts)) AS (per_mille, amount)"
    return project(
        summaries.selectExpr("*", quantiles),
        "claim_type",
        "label",
        "per_mille",
        "row_count",
        "amount",
    )


def stay_statistics(labelled_claims: DataFrame) -> DataFrame:
    """Compute exact length-of-stay statistics per label and diagnosis group.

    The windows run over a histogram, whose size is bounded by the range of valid dates rather than the claim count.
    """
    group_keys = ["label", "DiagnosisGroupCode"]
    stays = project(labelled_claims, *group_keys, days=days_between(*STAY_DATES))
    histogram = aggregate(stays, [*group_keys, "days"], stays="count(days)").filter(
        "stays > 0"
    )
    cumulative = with_columns(
        histogram,
        so_far=f"sum(stays) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY days)",
        total=f"sum(stays) OVER (PARTITION BY {', '.join(group_keys)})",
    )
    return aggregate(
        cumulative,
        group_keys,
        row_count="sum(stays)",
        mean_days="sum(days * stays) / sum(stays)",
        mode_days="min(struct(-stays, days)).days",
        median_days="min(days) FILTER (WHERE so_far * 2 >= total)",
        p90_days="min(days) FILTER (WHERE so_far * 10 >= total * 9)",
        max_days="max(days)",
    )


def diagnosis_lift(labelled_claims: DataFrame) -> DataFrame:
    """Compute row counts by label and the lift of fraud over non-fraud for each claim type and diagnosis code."""
    # Add a null code to every row so that the same aggregation also yields the total row count per label.
    codes = f"explode(array_distinct(array(NULL, {', '.join(DIAGNOSIS_CODE_COLUMNS)})))"
    counts = checkpoint(
        aggregate(
            project(labelled_claims, "claim_type", "label", diagnosis_code=codes),
            ["claim_type", "diagnosis_code"],
            fraud_rows="count_if(label = 1)",
            other_rows="count_if(label = 0)",
        )
    )
    # Safe to broadcast: the totals have one row per claim type.
    totals = counts.filter("diagnosis_code IS NULL")
    totals_by_type = project(
        totals, "claim_type", all_fraud="fraud_rows", all_other="other_rows"
    )
    return project(
        counts.filter("diagnosis_code IS NOT NULL").join(
            F.broadcast(totals_by_type), "claim_type"
        ),
        *counts.columns,
        lift="try_divide(try_divide(fraud_rows, all_fraud), try_divide(other_rows, all_other))",
    )


def estimated_volumes(claims: DataFrame) -> DataFrame:
    """Return each provider's row count and approximate distinct claim and patient counts, using bounded sketches."""

    def approx_distinct_expr(column: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({column}, {SKETCH_LOG_SIZE}))"

    return aggregate(
        with_key_hash(claims.filter("Provider IS NOT NULL"), ["Provider"]),
        [KEY_HASH, "Provider"],
        row_count="count(*)",
        approx_claims=approx_distinct_expr("ClaimID"),
        approx_patients=approx_distinct_expr("BeneID"),
    ).drop(KEY_HASH)
