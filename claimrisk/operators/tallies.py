"""Partial aggregates for storing and incrementally updating provider features.

Unlike means, modes and distinct counts, partial aggregates are additive. Each source has a table of counts and sums,
which reduces to one row per key. The modes of all sources share one narrow frequency table, ``VOTES``, which reduces to
one row per key, mode and value. Both support map-side aggregation, however many claims a provider bills.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal_list,
    project,
    union_all,
)
from claimrisk.functions.values import most_frequent
from claimrisk.operators.joins import find_hot_keys, skew_join
from claimrisk.operators.prepare import CLAIM_MEASURE_BITS
from claimrisk.schemas import (
    BENEFICIARY_FEATURES,
    CLAIM_SCHEMAS,
    FEATURES,
    IDS,
    PATIENTS,
    Feature,
    Statistic,
    group_by_source,
)

BY_PROVIDER = ("Provider",)
VOTES = "votes"

# Maps each source name, plus VOTES, to its table. A grouping key may have any number of rows in each table.
PartialAggregates = dict[str, DataFrame]

# A `vote` is a bit-packed integer: the high bits hold the value and the low bits hold the feature's index in _MODES.
_MODES = tuple(feature for feature in FEATURES if feature.statistic is Statistic.MODE)
_MODE_BITS = len(_MODES).bit_length()
_VOTE_VALUE_EXPR = f"shiftright(vote, {_MODE_BITS})"


def _mode_features(features: Sequence[Feature]) -> list[Feature]:
    return [feature for feature in features if feature.statistic is Statistic.MODE]


def _mode_filter_clause(mode: Feature) -> str:
    return f"FILTER (WHERE vote & {2**_MODE_BITS - 1} = {_MODES.index(mode)})"


def project_aggregate_inputs(
    df: DataFrame, features: Sequence[Feature], keys: Sequence[str] = BY_PROVIDER
) -> DataFrame:
    """Project the per-row inputs to the counts and sums of ``features``. ``df`` must have a column for each measure."""
    input_exprs = {}
    for feature in features:
        if feature.statistic is not Statistic.MODE:
            input_exprs[f"{feature.measure}_sum"] = feature.measure
        if feature.statistic is Statistic.MEAN:
            input_exprs[f"{feature.measure}_count"] = (
                f"int({feature.measure} IS NOT NULL)"
            )
    return project(df, *keys, **input_exprs)


def votes(
    df: DataFrame, features: Sequence[Feature], keys: Sequence[str] = BY_PROVIDER
) -> DataFrame:
    """Explode each row into one bit-packed ``vote`` per mode feature in ``features``, skipping null values."""
    vote_exprs = (
        f"shiftleft(bigint({mode.measure}), {_MODE_BITS}) + {_MODES.index(mode)}"
        for mode in _mode_features(features)
    )
    return project(
        df, *keys, vote=f"explode(array({', '.join(vote_exprs)}))", vote_count="1"
    ).filter("vote IS NOT NULL")


def add_up(table: DataFrame, keys: Sequence[str] = BY_PROVIDER) -> DataFrame:
    """Merge partial aggregates into one row per key, or per key and ``vote`` for a frequency table."""
    sum_exprs = {
        name: f"sum({name})"
        for name in table.columns
        if name.endswith(("_sum", "_count"))
    }
    return aggregate(
        table, [*keys, "vote"] if "vote" in table.columns else keys, **sum_exprs
    )


def finalize_aggregates(
    partials: PartialAggregates,
    features: Sequence[Feature],
    keys: Sequence[str] = BY_PROVIDER,
) -> list[DataFrame]:
    """Compute ``features`` per key, as one DataFrame per source plus one for the modes. Missing values are null."""

    def feature_expr(feature: Feature) -> str:
        if feature.statistic is Statistic.TOTAL:
            return f"coalesce(sum({feature.measure}_sum), 0)"
        if feature.statistic is Statistic.MEAN:
            return (
                f"try_divide(sum({feature.measure}_sum), sum({feature.measure}_count))"
            )
        bits = CLAIM_MEASURE_BITS if feature.source in CLAIM_SCHEMAS else 32
        return f"{most_frequent(_VOTE_VALUE_EXPR, 'vote_count', bits)} {_mode_filter_clause(feature)}"

    def aggregate_features(
        table: DataFrame, feature_group: Sequence[Feature]
    ) -> DataFrame:
        return aggregate(
            table,
            keys,
            **{feature.name: feature_expr(feature) for feature in feature_group},
        )

    modes = _mode_features(features)
    features_by_source = group_by_source(
        feature for feature in features if feature not in modes
    )
    feature_dfs = [
        aggregate_features(partials[source], group)
        for source, group in features_by_source.items()
    ]
    return (
        [*feature_dfs, aggregate_features(add_up(partials[VOTES], keys), modes)]
        if modes
        else feature_dfs
    )


def build_histograms(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a frequency table to one row per key, with a value-to-count map column for each mode feature."""
    entries_expr = f"collect_list(struct({_VOTE_VALUE_EXPR}, vote_count))"
    map_exprs = {
        mode.name: f"map_from_entries({entries_expr} {_mode_filter_clause(mode)})"
        for mode in _MODES
    }
    return aggregate(add_up(table, keys), keys, **map_exprs)


def build_beneficiary_partials(beneficiaries: DataFrame) -> PartialAggregates:
    """Build partial aggregates by ``BeneID`` from recoded beneficiaries, for rolling up into provider features.

    Hot keys are pre-aggregated to avoid fan-out in the join with visits. Other keys need no shuffle.
    """
    patients = with_columns(beneficiaries, patients="1")
    keys = ["BeneID"]
    partials = {
        PATIENTS: project_aggregate_inputs(patients, BENEFICIARY_FEATURES, keys),
        VOTES: votes(patients, BENEFICIARY_FEATURES, keys),
    }
    if hot_keys := find_hot_keys(beneficiaries, "BeneID"):
        is_hot_key = f"BeneID IN ({literal_list(hot_keys)})"
        return {
            name: df.filter(f"NOT {is_hot_key}").union(
                add_up(df.filter(is_hot_key), keys)
            )
            for name, df in partials.items()
        }
    return partials


def join_patients(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join ``visits`` to ``patients`` on ``BeneID``.

    ``patients`` is never broadcast. Spark would estimate its size from a few columns of a compressed file, so millions
    of rows could look like a few megabytes and be collected into a single process.
    """
    return skew_join(visits, patients.hint("merge"), ["BeneID"], "left")


def build_claim_partials(
    prepared_claims: DataFrame,
    id_indicators: DataFrame,
    visits: DataFrame,
    beneficiary_partials: PartialAggregates | None,
    features: Sequence[Feature],
    keys: Sequence[str] = BY_PROVIDER,
) -> PartialAggregates:
    """Build unmerged partial aggregates for ``features`` from prepared claims and their distinct IDs and visits.

    ``id_indicators`` has a 1 in each ``IDS`` measure that a row counts towards. ``visits`` has one row per key and
    ``BeneID``. An unmatched patient is counted once and contributes nothing else. Null IDs are not counted.
    """
    partials, vote_dfs = {}, []
    for source, source_features in group_by_source(features).items():
        if source == IDS:
            partials[source] = project_aggregate_inputs(
                id_indicators, source_features, keys
            )
        elif source == PATIENTS:
            joined = join_patients(
                project(visits, *keys, "BeneID"), beneficiary_partials[PATIENTS]
            )
            partials[source] = with_columns(
                joined, patients_sum="coalesce(patients_sum, int(BeneID IS NOT NULL))"
            ).drop("BeneID")
            # An inner join would push a filter onto the visits and prevent reuse of the shuffle from the join above.
            joined = join_patients(
                project(visits, *keys, "BeneID"), beneficiary_partials[VOTES]
            )
            vote_dfs.append(joined.drop("BeneID"))
        else:
            source_claims = prepared_claims.filter(
                f"claim_type = '{source}' AND Provider IS NOT NULL"
            )
            partials[source] = project_aggregate_inputs(
                source_claims, source_features, keys
            )
            vote_dfs += (
                [votes(source_claims, source_features, keys)]
                if _mode_features(source_features)
                else []
            )
    return partials | {VOTES: union_all(vote_dfs)} if vote_dfs else partials


def extract_id_occurrences(
    prepared_claims: DataFrame,
    features: Sequence[Feature],
    keys: Sequence[str] = BY_PROVIDER,
) -> DataFrame:
    """Unpivot the IDs needed for the distinct counts in ``features`` into rows of ``keys``, ``measure`` and ``id``.

    Each claim row yields up to three: its claim ID and patient ID within its claim type, and its patient ID overall.
    """
    stack_expr = "stack(3, claim_type || '_claims', ClaimID, claim_type || '_patients', BeneID, 'patients', BeneID)"
    measure_filter = (
        f"measure IN ({literal_list(feature.measure for feature in features)})"
    )
    stacked = prepared_claims.selectExpr(*keys, f"{stack_expr} AS (measure, id)")
    return stacked.filter(
        f"Provider IS NOT NULL AND id IS NOT NULL AND {measure_filter}"
    )


def build_incremental_partials(
    prepared_claims: DataFrame,
    new_ids: DataFrame,
    beneficiary_partials: PartialAggregates | None,
    features: Sequence[Feature],
    keys: Sequence[str] = BY_PROVIDER,
) -> PartialAggregates:
    """Build partial aggregates for new claims, given their previously unseen IDs from ``extract_id_occurrences``."""
    indicator_exprs = {
        feature.measure: f"int(measure = '{feature.measure}')"
        for feature in features
        if feature.source == IDS
    }
    visits = project(new_ids.filter("measure = 'patients'"), *keys, BeneID="id")
    return build_claim_partials(
        prepared_claims,
        project(new_ids, *keys, **indicator_exprs),
        visits,
        beneficiary_partials,
        features,
        keys,
    )
