"""Graph analysis of providers connected by shared patients and physicians."""

from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, literal, project
from claimrisk.operators.components import connected_components
from claimrisk.operators.joins import lookup_join, salted_join, skew_join
from claimrisk.sources.workspace import checkpoint, stage

# Patients with more providers than this are hubs, which are prefix-filtered to limit the self-join's fan-out.
HUB_DEGREE_THRESHOLD = 32
# Checkpoint interval for risk propagation. Bounds both the plan size and the recomputation after an executor is lost.
_STEPS_PER_CHECKPOINT = 5

_PAIR_KEY = ("provider_a", "provider_b")


def _distinct_edges(claims_df: DataFrame, target_col: str) -> DataFrame:
    return claims_df.select("Provider", target_col).dropna().distinct()


def shared_patient_pairs(claims_df: DataFrame, min_shared: int) -> DataFrame:
    """Find all provider pairs with at least ``min_shared`` patients in common, with their Jaccard index.

    This is an exact, prefix-filtered set similarity join (Chaudhuri, Ganti and Kaushik, 2006). Hubs are ordered by
    degree, and each provider's last ``min_shared - 1`` hubs (its suffix) are excluded from candidate generation. A
    qualifying pair must still share one of the remaining patients (the prefix), so a few patients who see every
    provider generate no candidates.
    """
    edges_df = stage(_distinct_edges(claims_df, "BeneID"))
    hubs_df = aggregate(edges_df, ["BeneID"], reach="count(*)").filter(
        f"reach > {HUB_DEGREE_THRESHOLD}"
    )
    hub_edges_df = stage(lookup_join(edges_df, hubs_df, ["BeneID"]))
    reverse_rank_expr = (
        "row_number() OVER (PARTITION BY Provider ORDER BY reach DESC, BeneID DESC)"
    )
    suffix_df = with_columns(hub_edges_df, from_end=reverse_rank_expr).filter(
        f"from_end < {min_shared}"
    )

    prefix_df, prefix_hubs_df = (
        df.join(suffix_df, ["Provider", "BeneID"], "left_anti")
        for df in (edges_df, hub_edges_df)
    )
    join_sides = [
        project(prefix_df, "BeneID", **{side: "Provider"}) for side in _PAIR_KEY
    ]
    matches_df = salted_join(*join_sides, ["BeneID"], busy=prefix_hubs_df).filter(
        "provider_a < provider_b"
    )
    pairs_df = _verify_candidate_pairs(
        aggregate(matches_df, _PAIR_KEY, counted="count(*)"),
        suffix_df,
        hub_edges_df,
        min_shared,
    )

    patient_counts_df = aggregate(edges_df, ["Provider"], patients="count(*)")
    for side in _PAIR_KEY:
        pairs_df = skew_join(
            pairs_df,
            project(
                patient_counts_df, **{side: "Provider", f"{side}_size": "patients"}
            ),
            [side],
        )
    jaccard_expr = (
        "shared_patients / (provider_a_size + provider_b_size - shared_patients)"
    )
    return project(pairs_df, *_PAIR_KEY, "shared_patients", jaccard=jaccard_expr)


def _verify_candidate_pairs(
    candidates_df: DataFrame,
    suffix_df: DataFrame,
    hub_edges_df: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Keep the candidate pairs whose ``shared_patients`` reaches ``min_shared`` once suffix hubs are included.

    Shared patients ordered before the earlier of a pair's two prefix cutoffs are already counted. The rest are all in
    the short suffix of the provider with that cutoff, so each of its hubs is looked up in the other provider's edges.
    """
    provider_suffixes_df = aggregate(
        suffix_df,
        ["Provider"],
        cutoff="min(struct(reach, BeneID))",
        hubs="collect_list(BeneID)",
    )
    for side, alias in zip(_PAIR_KEY, "ab"):
        side_suffixes_df = project(
            provider_suffixes_df, **{side: "Provider", alias: "struct(cutoff, hubs)"}
        )
        candidates_df = skew_join(candidates_df, side_suffixes_df, [side], "left")
    a_has_earlier_cutoff = "b IS NULL OR a.cutoff <= b.cutoff"
    unverified_df = project(
        candidates_df,
        *_PAIR_KEY,
        "counted",
        Provider=f"if({a_has_earlier_cutoff}, provider_b, provider_a)",
        hubs=f"coalesce(if({a_has_earlier_cutoff}, a.hubs, b.hubs), array())",
    ).filter(f"counted + size(hubs) >= {min_shared}")
    hub_matches_df = with_columns(unverified_df, BeneID="explode_outer(hubs)").join(
        hub_edges_df, ["Provider", "BeneID"], "left"
    )
    shared_counts_df = aggregate(
        hub_matches_df, _PAIR_KEY, shared_patients="max(counted) + count(reach)"
    )
    return shared_counts_df.filter(f"shared_patients >= {min_shared}")


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a numeric surrogate key, which is far cheaper than a string ID. Staging keeps it stable across task retries."""
    return stage(with_columns(df, **{key_col: "monotonically_increasing_id()"}))


def find_physician_networks(labels_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Find each labelled provider's connected component by shared attending physicians, with its size and fraud count."""
    physician_col = "AttendingPhysician"
    providers_df = _with_surrogate_key(labels_df, "node")
    edges_df = checkpoint(
        skew_join(
            _distinct_edges(claims_df, physician_col), providers_df, ["Provider"]
        ).select("node", physician_col)
    )
    # Linking a physician's providers to one representative gives the same components as linking every pair.
    representatives_df = aggregate(
        edges_df, [physician_col], neighbour="min(node)", reach="count(*)"
    ).filter("reach > 1")
    components_df = connected_components(
        skew_join(edges_df, representatives_df, [physician_col]).filter(
            "node != neighbour"
        )
    )
    members_df = checkpoint(
        with_columns(
            providers_df.join(components_df, "node", "left"),
            component="coalesce(component, node)",
        )
    )
    network_aggs = {
        "network_id": "min(Provider)",
        "network_size": "count(*)",
        "network_frauds": "sum(label)",
    }
    networks_df = aggregate(members_df, ["component"], **network_aggs)
    return project(
        skew_join(members_df, networks_df, ["component"]), "Provider", *network_aggs
    )


def propagate_risk(
    labels_df: DataFrame, claims_df: DataFrame, num_steps: int, label_weight: float
) -> DataFrame:
    """Add a ``risk`` column by propagating labels through shared patients.

    In each step, a patient's exposure is the mean risk of their providers. A provider's risk then becomes the weighted
    average of its label (with weight ``label_weight``) and its patients' mean exposure. A provider without patients
    keeps its label as its risk.
    """
    providers_df = _with_surrogate_key(labels_df, "provider_no")
    provider_patients_df = stage(
        skew_join(
            _distinct_edges(claims_df, "BeneID"), providers_df, ["Provider"]
        ).drop("Provider")
    )
    patients_df = _with_surrogate_key(
        aggregate(provider_patients_df, ["BeneID"], reach="count(*)"), "patient_no"
    )
    edges_df = skew_join(provider_patients_df, patients_df, ["BeneID"]).drop("BeneID")
    # Co-locate each patient's edges so that every step can partially aggregate them before the shuffle.
    edges_df = stage(
        edges_df.hint("rebalance", "patient_no").sortWithinPartitions("patient_no")
    )
    risk_expr = (
        f"{literal(label_weight)} * label + {literal(1 - label_weight)} * avg(exposure)"
    )

    risks_df = project(providers_df, "provider_no", risk="double(label)")
    for step in range(1, num_steps + 1):
        # The second key of each grouping adds no groups. It forces the next join to shuffle both sides, which adaptive
        # query execution requires to split a skewed provider's or patient's edges across tasks.
        exposures_df = aggregate(
            edges_df.join(risks_df, "provider_no"),
            ["patient_no", "reach"],
            exposure="sum(risk) / reach",
        )
        edge_exposures_df = edges_df.join(exposures_df.drop("reach"), "patient_no")
        risks_df = aggregate(
            edge_exposures_df, ["provider_no", "label"], risk=risk_expr
        ).drop("label")
        if step % _STEPS_PER_CHECKPOINT == 0:
            risks_df = stage(risks_df)
    return project(
        providers_df.join(risks_df, "provider_no", "left"),
        *labels_df.columns,
        risk="coalesce(risk, label)",
    )
