"""Leave-one-out provider features for each claim, derived from partial aggregates to avoid a full recomputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, project, union_all
from claimrisk.operators import tallies
from claimrisk.operators.joins import KEY_HASH, lookup_join, skew_join, with_key_hash
from claimrisk.operators.ordering import with_leave_one_out_sums
from claimrisk.operators.prepare import CLAIM_MEASURES, prepare_claims
from claimrisk.operators.tallies import BY_PROVIDER
from claimrisk.schemas import (
    BENEFICIARY_FEATURES,
    CLAIM_SCHEMAS,
    COVERAGE_MONTHS,
    FEATURES,
    INPATIENT,
    OUTPATIENT,
    PATIENTS,
    Feature,
    Statistic,
    group_by_source,
)
from claimrisk.sources.workspace import stage

CLAIM_KEY = ("Provider", "claim_type", "ClaimID")

_TOTALS, _MEANS, _MODES = (
    [feature for feature in FEATURES if feature.statistic is statistic]
    for statistic in (Statistic.TOTAL, Statistic.MEAN, Statistic.MODE)
)
_MODE_MEASURES = tuple(dict.fromkeys(mode.measure for mode in _MODES))


def compute_leave_one_out_features(
    claims: DataFrame, beneficiaries: DataFrame, providers: DataFrame | None = None
) -> DataFrame:
    """For each ``CLAIM_KEY`` in raw claims, return its ``row_count`` and its provider's zero-filled features without it.

    If ``providers`` is given, it is read twice and only those providers' claims are returned, with the provider columns.

    Rows with a null claim id are never excluded. A patient is excluded along with a claim only if no other row refers
    to them. Counts are subtracted from the provider's totals. Amounts are summed over the other claims instead, because
    subtraction would introduce rounding error.
    """
    prepared = prepare_claims(claims).filter("Provider IS NOT NULL")
    if providers is not None:
        prepared = lookup_join(prepared, aggregate(providers, BY_PROVIDER), BY_PROVIDER)
    partials = _parts(stage(prepared), beneficiaries)
    claim_stats = stage(_aggregate_by_claim(partials))
    mode_candidates = stage(_rank_mode_candidates(partials))

    totals = {
        f"whole_{total.name}": f"sum({_claim_counter_expr(total, 'sum')})"
        for total in _TOTALS
    }
    counts = {
        f"whole_{mean.name}": f"sum({_claim_counter_expr(mean, 'count')})"
        for mean in _MEANS
    }
    provider_stats = aggregate(claim_stats, BY_PROVIDER, **totals, **counts).join(
        _top_two_mode_candidates(mode_candidates).hint("merge"), "Provider", "left"
    )
    if providers is not None:
        provider_stats = provider_stats.join(providers.hint("merge"), "Provider")

    amounts = {
        f"others_{mean.name}": _claim_counter_expr(mean, "sum") for mean in _MEANS
    }
    leave_one_out_stats = with_leave_one_out_sums(
        _with_recomputed_modes(claim_stats, partials, mode_candidates),
        BY_PROVIDER,
        CLAIM_KEY[1:],
        provider_stats,
        **amounts,
    )
    return project(
        leave_one_out_stats.filter("ClaimID IS NOT NULL"),
        *(BY_PROVIDER if providers is None else providers.columns),
        *CLAIM_KEY[1:],
        row_count="records_sum",
        **{
            feature.name: f"coalesce({_leave_one_out_expr(feature)}, 0)"
            for feature in FEATURES
        },
    )


def _parts(prepared: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Build the partial aggregates of a provider's features, each attributed to a ``CLAIM_KEY`` or a null ``ClaimID``.

    A row with a ``source`` also counts ``weight`` times towards the modes of that source.
    """
    claim_means = [mean for mean in _MEANS if mean.source in CLAIM_SCHEMAS]
    claim_inputs = tallies.project_aggregate_inputs(
        prepared, claim_means, [*CLAIM_KEY, *CLAIM_MEASURES]
    )
    visits = stage(_aggregate_visits(prepared))
    patient_indicators = [
        project(
            visits.filter(f"as_{claim_type}"),
            *BY_PROVIDER,
            claim_type=f"'{claim_type}'",
            ClaimID=claim_type,
            **{f"{claim_type}_patients_sum": "1"},
        )
        for claim_type in CLAIM_SCHEMAS
    ]
    patient_claim_keys = project(
        visits,
        "Provider",
        "BeneID",
        claim_type=f"if(as_{INPATIENT}, '{INPATIENT}', '{OUTPATIENT}')",
        ClaimID=f"if(as_{INPATIENT} AND as_{OUTPATIENT}, NULL, coalesce({INPATIENT}, {OUTPATIENT}))",
    )
    coverage_keys = ["BeneID", *COVERAGE_MONTHS]
    beneficiary_inputs = tallies.project_aggregate_inputs(
        with_columns(beneficiaries, patients="1"), BENEFICIARY_FEATURES, coverage_keys
    )
    joined_patients = (
        tallies.join_patients(
            patient_claim_keys, tallies.add_up(beneficiary_inputs, coverage_keys)
        )
        .drop("BeneID")
        .fillna(1, ["patients_sum"])
    )
    patients = with_columns(
        stage(joined_patients), source=f"'{PATIENTS}'", weight="patients_sum"
    )
    return union_all(
        [
            with_columns(
                claim_inputs, records_sum="1", source="claim_type", weight="1"
            ),
            *patient_indicators,
            patients,
        ]
    )


def _aggregate_visits(prepared: DataFrame) -> DataFrame:
    """Aggregate by provider and patient, with an ``as_`` flag per claim type and the claim id if there is only one."""
    keys, agg_exprs = ["Provider", "BeneID"], {}
    for claim_type in CLAIM_SCHEMAS:
        claim_id = f"if(claim_type = '{claim_type}', ClaimID, NULL)"
        row_count = f"count_if(claim_type = '{claim_type}')"
        agg_exprs[f"as_{claim_type}"] = f"{row_count} > 0"
        agg_exprs[claim_type] = (
            f"if(count({claim_id}) = {row_count} AND min({claim_id}) = max({claim_id}), min({claim_id}), NULL)"
        )
    hashed = with_key_hash(prepared.filter("BeneID IS NOT NULL"), keys)
    return aggregate(hashed, [KEY_HASH, *keys], **agg_exprs).drop(KEY_HASH)


def _aggregate_by_claim(partials: DataFrame) -> DataFrame:
    """Sum the partials by claim, with each mode measure's weighted count (``_votes``) and minimum (``_value``).

    A claim is flagged as ``divided`` if it has several distinct values for any mode measure.
    """
    agg_exprs = {
        name: f"sum({name})"
        for name in partials.drop(*_MODE_MEASURES).columns
        if name.endswith(("_sum", "_count"))
    }
    for measure in _MODE_MEASURES:
        agg_exprs[f"{measure}_value"] = f"min({measure})"
        agg_exprs[f"{measure}_votes"] = f"sum(if({measure} IS NULL, NULL, weight))"
    return aggregate(
        partials,
        CLAIM_KEY,
        **agg_exprs,
        **{
            f"{claim_type}_claims_sum": f"int(claim_type = '{claim_type}' AND ClaimID IS NOT NULL)"
            for claim_type in CLAIM_SCHEMAS
        },
        divided=f"({' OR '.join(f'min({measure}) < max({measure})' for measure in _MODE_MEASURES)}) IS TRUE",
    )


def _build_histograms(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    mode_values = union_all(
        tallies.votes(partials.filter(f"source = '{source}'"), modes, [*keys, "weight"])
        for source, modes in group_by_source(_MODES).items()
    )
    return tallies.build_histograms(
        project(mode_values, *keys, "vote", vote_count="weight"), keys
    )


def _rank_mode_candidates(partials: DataFrame) -> DataFrame:
    """List each value's frequency (``votes``) and the ``negated`` value per provider and mode, most frequent first."""
    to_candidate = "entry -> struct(entry.value AS votes, -entry.key AS negated)"
    ranking_exprs = {
        mode.name: f"sort_array(transform(map_entries({mode.name}), {to_candidate}), false)"
        for mode in _MODES
    }
    return with_columns(_build_histograms(partials, BY_PROVIDER), **ranking_exprs)


def _top_two_mode_candidates(mode_candidates: DataFrame) -> DataFrame:
    """Return each mode's most frequent value (``winner_``) and the second most frequent, if any (``runner_up_``).

    ``spare_`` is the number of occurrences that the most frequent value can lose and still be the mode.
    """
    column_exprs = {}
    for mode in _MODES:
        first, second = (f"get({mode.name}, {rank})" for rank in (0, 1))
        required_count = (
            f"coalesce({second}.votes + int({first}.negated < {second}.negated), 1)"
        )
        column_exprs[f"winner_{mode.name}"] = f"-{first}.negated"
        column_exprs[f"runner_up_{mode.name}"] = f"-{second}.negated"
        column_exprs[f"spare_{mode.name}"] = f"{first}.votes - {required_count}"
    return project(mode_candidates, *BY_PROVIDER, **column_exprs)


def _with_recomputed_modes(
    claim_stats: DataFrame, partials: DataFrame, mode_candidates: DataFrame
) -> DataFrame:
    """Add ``recounted`` to each ``divided`` claim: an array of its provider's modes with that claim excluded.

    Excluding any other claim lowers the frequency of only one value, so the mode is one of the top two candidates.
    """

    def mode_expr(mode: Feature) -> str:
        remaining_count = f"entry.votes - coalesce(try_element_at(ballots.{mode.name}, -entry.negated), 0)"
        candidates = f"transform({mode.name}, entry -> struct({remaining_count} AS votes, entry.negated AS negated))"
        return (
            f"-array_max(filter({candidates}, standing -> standing.votes > 0)).negated"
        )

    multi_value_claims = claim_stats.filter("divided")
    histograms = _build_histograms(
        lookup_join(
            partials,
            multi_value_claims.select(*CLAIM_KEY).dropna(),
            CLAIM_KEY,
            "left_semi",
        ),
        CLAIM_KEY,
    )
    histogram_structs = project(
        histograms,
        *CLAIM_KEY,
        ballots=f"struct({', '.join(mode.name for mode in _MODES)})",
    )
    joined = skew_join(histogram_structs, mode_candidates.hint("merge"), BY_PROVIDER)
    recomputed_modes = project(
        joined, *CLAIM_KEY, recounted=f"array({', '.join(map(mode_expr, _MODES))})"
    )
    return union_all(
        [
            claim_stats.filter("NOT divided"),
            lookup_join(multi_value_claims, recomputed_modes, CLAIM_KEY, "left"),
        ]
    )


def _claim_counter_expr(feature: Feature, counter: str) -> str:
    """Return the SQL expression for one of the counters that a claim contributes to ``feature``."""
    column = f"{feature.measure}_{counter}"
    return (
        f"if(claim_type = '{feature.source}', {column}, NULL)"
        if feature.source in CLAIM_SCHEMAS
        else column
    )


def _leave_one_out_expr(feature: Feature) -> str:
    if feature.statistic is Statistic.TOTAL:
        return (
            f"whole_{feature.name} - coalesce({_claim_counter_expr(feature, 'sum')}, 0)"
        )
    if feature.statistic is Statistic.MEAN:
        return f"try_divide(others_{feature.name}, whole_{feature.name} - coalesce({_claim_counter_expr(feature, 'count')}, 0))"
    top_value, second_value, margin = (
        f"{prefix}_{feature.name}" for prefix in ("winner", "runner_up", "spare")
    )
    mode_changes = f"{_claim_counter_expr(feature, 'value')} = {top_value} AND {_claim_counter_expr(feature, 'votes')} > {margin}"
    return f"if(divided, recounted[{_MODES.index(feature)}], if({mode_changes}, {second_value}, {top_value}))"
