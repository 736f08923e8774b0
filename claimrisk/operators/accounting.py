"""Feature building with input audit counts, which are aggregated alongside the features to avoid an extra pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import with_columns, project, quoted
from claimrisk.functions.values import ISO_DATE_FORMATS, parse_epoch_seconds
from claimrisk.operators import features
from claimrisk.operators.prepare import prepare_claims
from claimrisk.schemas import (
    CLAIM_DATES,
    CLAIM_SCHEMAS,
    FEATURES,
    IDS,
    STAY_DATES,
    Feature,
    Statistic,
)

DATE_COLUMNS = [
    (claim_type, column)
    for claim_type, schema in CLAIM_SCHEMAS.items()
    for column in CLAIM_DATES + STAY_DATES
    if column in schema
]

# Audit counts are named ``<source>_<measure>``.
_AUDIT_COUNTS = tuple(
    Feature(f"{source}_{measure}", source, Statistic.TOTAL, measure)
    for source, measure in (
        (IDS, "pairs"),
        *(
            (claim_type, measure)
            for claim_type in CLAIM_SCHEMAS
            for measure in ("records", "converted")
        ),
        *((claim_type, f"unreadable_{column}") for claim_type, column in DATE_COLUMNS),
    )
)


def prepare_claims_with_audit_counts(
    claims_df: DataFrame, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Prepare claims and add per-row audit counts. Rows with a null provider are counted under the empty string."""
    formats = [date_formats] if isinstance(date_formats, str) else date_formats
    date_cols = CLAIM_DATES + STAY_DATES
    unparseable_flags = {
        f"unreadable_{column}": f"int({column} IS NOT NULL AND {parse_epoch_seconds(column, formats)} IS NULL)"
        for column in date_cols
    }
    fallback_flags = [
        f"int({parse_epoch_seconds(column, formats[:1])} IS NULL AND {parse_epoch_seconds(column, formats)} IS NOT NULL)"
        for column in date_cols
    ]
    audited_df = with_columns(
        claims_df,
        Provider="coalesce(Provider, '')",
        records="1",
        converted=" + ".join(fallback_flags) if formats[1:] else "0",
        **unparseable_flags,
    )
    return prepare_claims(audited_df, formats)


def build_features_with_audit_counts(
    providers_df: DataFrame, claims_df: DataFrame, beneficiaries_df: DataFrame
) -> DataFrame:
    """Return the ``providers_df`` columns, unimputed features and an ``_account`` audit struct for all providers.

    ``claims_df`` must come from ``prepare_claims_with_audit_counts``. Providers found only in the claims are included.
    In ``_account``, ``listed`` is 1 for rows from ``providers_df``, ``listed_first`` is 1 for the first such row per
    provider ID, and ``ids_pairs`` counts the provider's distinct patients. For each claim type, ``<type>_records``
    counts rows, ``<type>_converted`` counts dates parsed with a fallback format, and ``<type>_unreadable_<column>``
    counts unparseable dates.
    """
    features_df = features.join_blocks(
        features.build_feature_blocks(
            claims_df, FEATURES + _AUDIT_COUNTS, beneficiaries_df
        )
    )
    numbered_df = with_columns(
        providers_df,
        _copy_no="row_number() OVER (PARTITION BY Provider ORDER BY Provider)",
    )
    audit_fields = {"listed": "int(_copy_no > 0)", "listed_first": "int(_copy_no = 1)"}
    audit_fields |= {count.name: count.name for count in _AUDIT_COUNTS}
    return project(
        numbered_df.join(features_df, "Provider", "full"),
        *providers_df.columns,
        *(feature.name for feature in FEATURES),
        _account=f"struct({', '.join(f'coalesce({expr}, 0) AS {quoted(name)}' for name, expr in audit_fields.items())})",
    )
