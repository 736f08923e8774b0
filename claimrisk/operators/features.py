"""Provider features: blocks of statistics computed from partial aggregates and joined to the provider list.

To avoid skew, claim rows are never shuffled by provider alone. Each task pre-aggregates its rows into sums and
histograms, and ids are deduplicated on keys that include the id, so even a provider with a third of all claims is
distributed across the cluster.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from claimrisk.functions.recodes import known_label
from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal_list,
    project,
    quoted,
    union_all,
)
from claimrisk.functions.values import parse_iso_date
from claimrisk.operators import tallies
from claimrisk.operators.prepare import prepare_claims, recode_beneficiaries
from claimrisk.operators.tallies import BY_PROVIDER, PartialAggregates
from claimrisk.schemas import CLAIM_SCHEMAS, FEATURES, IDS, INPATIENT, LABEL, Feature

# Maps a SQL date expression to an expression for the last day of its period, such as the end of the month.
PeriodEnd = Callable[[str], str]


def build_provider_features(
    claims: DataFrame,
    features: Sequence[Feature],
    beneficiaries: DataFrame | None = None,
    providers: DataFrame | None = None,
) -> DataFrame:
    """Compute ``features`` from raw claims and recoded beneficiaries.

    Returns one row per row of ``providers`` or, if that is omitted, per provider with claims.
    A provider without claims has distinct counts of 0. Any other feature without input data is null.
    """
    return build_feature_table(
        providers,
        build_feature_blocks(prepare_claims(claims), features, beneficiaries),
        features,
    )


def build_feature_blocks(
    prepared: DataFrame, features: Sequence[Feature], beneficiaries: DataFrame | None
) -> list[DataFrame]:
    """Build tables keyed by ``Provider`` that together hold ``features``. The first covers all providers with claims."""
    return tallies.finalize_aggregates(
        _tallies(
            with_columns(prepared, period="0"), features, beneficiaries, BY_PROVIDER
        ),
        features,
    )


def _tallies(
    prepared: DataFrame,
    features: Sequence[Feature],
    beneficiaries: DataFrame | None,
    keys: Sequence[str],
) -> PartialAggregates:
    """Build partial aggregates, counting each claim id and patient in its first ``period`` with the provider.

    Claim ids, patients, amounts and mode measures are read in four scans that share only the provider column.
    """
    prepared = prepared.filter("Provider IS NOT NULL")
    first_periods = {
        claim_type: f"min(period) FILTER (WHERE claim_type = '{claim_type}')"
        for claim_type in CLAIM_SCHEMAS
    }
    visits = aggregate(prepared, ["Provider", "BeneID"], **first_periods)
    visits = with_columns(
        visits,
        period=f"least({', '.join(first_periods)})",
        patients="int(BeneID IS NOT NULL)",
    )
    # The id and patient branches both read visits. This filter makes them need the same columns and reuse one shuffle.
    visits = visits.filter("period IS NOT NULL")
    beneficiary_partials = (
        None
        if beneficiaries is None
        else tallies.build_beneficiary_partials(beneficiaries)
    )
    return tallies.build_claim_partials(
        prepared,
        _distinct_ids(prepared, visits),
        visits,
        beneficiary_partials,
        features,
        keys,
    )


def _distinct_ids(prepared: DataFrame, visits: DataFrame) -> DataFrame:
    """Return rows for each provider's distinct claim ids and patients, with a 1 in each measure they count towards."""
    flagged_claims = with_columns(
        prepared.filter("ClaimID IS NOT NULL"),
        inpatient_claims=f"int(claim_type = '{INPATIENT}')",
    )
    distinct_claims = aggregate(
        flagged_claims,
        ["Provider", "ClaimID", "inpatient_claims"],
        period="min(period)",
    )
    # A patient's first inpatient and first outpatient claims may fall in different periods.
    period_columns = ", ".join(CLAIM_SCHEMAS)
    visit_periods = with_columns(
        visits,
        first="period",
        period=f"explode(array_union(array(period), array(greatest({period_columns}))))",
    )
    patient_indicators = {
        f"{claim_type}_patients": f"if({claim_type} = period, patients, 0)"
        for claim_type in CLAIM_SCHEMAS
    }
    patients = with_columns(
        visit_periods, pairs="int(period = first)", **patient_indicators
    )
    return union_all(
        [
            with_columns(distinct_claims, outpatient_claims="1 - inpatient_claims"),
            patients,
        ]
    )


def join_blocks(
    blocks: Sequence[DataFrame], keys: Sequence[str] = BY_PROVIDER
) -> DataFrame:
    """Left-join the remaining blocks to the first. Blocks are already partitioned by the join keys."""
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys), "left"), blocks
    )


def build_feature_table(
    providers: DataFrame | None,
    blocks: Sequence[DataFrame],
    features: Sequence[Feature],
    keys: Sequence[str] = BY_PROVIDER,
) -> DataFrame:
    """Join the ``features`` in ``blocks`` to ``providers``, or to the first block if ``providers`` is None."""
    joined = join_blocks(blocks if providers is None else [providers, *blocks], keys)
    feature_exprs = {
        feature.name: (
            f"coalesce({feature.name}, 0)" if feature.source == IDS else feature.name
        )
        for feature in features
    }
    return project(
        joined, *(keys if providers is None else providers.columns), **feature_exprs
    )


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Replace nulls with 0. Apply this last: zeros filled in earlier would bias the means and modes."""
    return df.fillna(0).fillna("0")


def build_model_input(
    providers: DataFrame, claims: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Build the scoring input: the provider list's columns, followed by the 34 features computed from raw claims."""
    return fill_nulls_with_zero(
        build_provider_features(
            claims, FEATURES, recode_beneficiaries(beneficiaries), providers
        )
    )


def build_training_input_with_nulls(
    providers: DataFrame, claims: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Build the training input before ``fill_nulls_with_zero``, with a 0/1 label. Only known disease codes count."""
    return build_provider_features(
        claims,
        FEATURES,
        recode_beneficiaries(beneficiaries, strict=True),
        encode_provider_labels(providers),
    )


def encode_provider_labels(providers: DataFrame) -> DataFrame:
    """Return ``Provider`` and its label encoded as 0, 1 or null."""
    return project(providers, "Provider", **{LABEL: known_label()})


def collect_period_ends(claims: DataFrame, period_end: PeriodEnd) -> list[date]:
    """Collect the sorted end dates of periods in which a raw claim starts. The valid date range bounds the result."""
    period_ends = project(
        claims.select("ClaimStartDt").distinct(),
        day=period_end(parse_iso_date("ClaimStartDt")),
    )
    return sorted(row.day for row in period_ends.dropna().distinct().collect())


def build_feature_history(
    providers: DataFrame,
    claims: DataFrame,
    beneficiaries: DataFrame,
    period_end: PeriodEnd,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Build zero-filled point-in-time features per provider and ``as_of`` date, from the raw claims started by then.

    ``as_of_dates`` must be period ends, and ``beneficiaries`` must be recoded. Claims are aggregated once, by provider
    and period. Only the partial aggregates are then replicated for later dates.
    """
    as_of_expr = (
        f"explode(cast(array({literal_list(map(str, as_of_dates))}) AS array<date>))"
    )
    prepared = prepare_claims(
        with_columns(claims, period=period_end(parse_iso_date("ClaimStartDt")))
    ).filter("period IS NOT NULL")
    period_keys = ("Provider", "period")
    as_of_keys = ("Provider", "as_of")
    as_of_partials = {
        name: with_columns(
            tallies.add_up(partials, period_keys), as_of=as_of_expr
        ).filter("period <= as_of")
        for name, partials in _tallies(
            prepared, FEATURES, beneficiaries, period_keys
        ).items()
    }
    provider_dates = project(providers, "Provider", as_of=as_of_expr)
    return fill_nulls_with_zero(
        build_feature_table(
            provider_dates,
            tallies.finalize_aggregates(as_of_partials, FEATURES, as_of_keys),
            FEATURES,
            as_of_keys,
        )
    )


def align_to_features(
    df: DataFrame,
    features: Sequence[str],
    passthrough_columns: Sequence[str] = BY_PROVIDER,
) -> DataFrame:
    """Align columns to model inputs by exact name: reorder, drop extras and add missing ones as 0. Preserves nulls."""
    return project(
        df,
        *passthrough_columns,
        **{name: quoted(name) if name in df.columns else "0D" for name in features},
    )
