"""Data-quality reports on missing, duplicate, unparseable and unknown values in the inputs."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    literal_list,
    project,
    quoted,
    union_with_source,
    union_all,
)
from claimrisk.functions.values import ISO_DATE_FORMATS, parse_epoch_seconds
from claimrisk.operators.joins import find_duplicate_candidates, skew_join
from claimrisk.schemas import CLAIM_DATES, CLAIM_SCHEMAS, REIMBURSED, STAY_DATES


def count_by_column(
    df: DataFrame, columns: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the rows matching each condition in a single pass, returning one row per ``column_name`` with ``row_count``.

    Each condition is a SQL predicate with ``<column>`` as a placeholder for the column.
    """
    count_exprs = {
        name: "array("
        + ", ".join(
            f"count_if({condition.replace('<column>', quoted(column))})"
            for column in columns
        )
        + ")"
        for name, condition in conditions.items()
    }
    count_names = ", ".join(conditions)
    unpivot_expr = f"inline(arrays_zip(array({literal_list(columns)}), {count_names})) AS (column_name, {count_names})"
    return aggregate(df, **count_exprs, row_count="count(*)").selectExpr(
        unpivot_expr, "row_count"
    )


def count_missing_values(table: DataFrame) -> DataFrame:
    """Count nulls per column and across the whole table."""
    counts_df = count_by_column(table, table.columns, missing_count="<column> IS NULL")
    return with_columns(
        counts_df, table_missing="sum(missing_count) OVER (PARTITION BY row_count)"
    )


def count_nulls_and_zeros(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and true zeros per column, which are indistinguishable once nulls are filled with zero."""
    return count_by_column(
        table, columns, null_count="<column> IS NULL", zero_count="<column> = 0"
    ).drop("row_count")


def count_date_parse_failures(
    claim_tables: Mapping[str, DataFrame],
    date_formats: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Count the null, parsed and unparseable values in each date column of each raw claims table."""
    conditions = {
        "missing_count": "<column> IS NULL",
        "parsed_count": f"{parse_epoch_seconds('<column>', date_formats)} IS NOT NULL",
    }
    counts_by_table = {
        name: count_by_column(
            table,
            [
                date_col
                for date_col in CLAIM_DATES + STAY_DATES
                if date_col in table.columns
            ],
            **conditions,
        )
        for name, table in claim_tables.items()
    }
    failures_df = with_columns(
        union_with_source(counts_by_table, "table_name"),
        failed_count="row_count - missing_count - parsed_count",
    )
    return failures_df.drop("row_count")


def profile(table: DataFrame, key: str, mostly_unique: bool = False) -> DataFrame:
    """Return one row with exact counts of rows, columns, distinct rows and distinct non-null keys.

    With ``mostly_unique``, only rows that may have a duplicate key are compared, and the rest are just counted.
    """
    candidates_df = find_duplicate_candidates(table, [key]) if mostly_unique else table
    totals_df = aggregate(table, rows="count(*)", keys=f"count({quoted(key)})")
    duplicate_counts_df = aggregate(
        aggregate(candidates_df, table.columns, _copies="count(*)"),
        surplus_rows="sum(_copies - 1)",
        surplus_keys=f"sum(_copies) FILTER (WHERE {quoted(key)} IS NOT NULL) - count(DISTINCT {quoted(key)})",
    )
    return aggregate(
        union_all([totals_df, duplicate_counts_df]).fillna(0),
        row_count="sum(rows)",
        column_count=str(len(table.columns)),
        distinct_rows="sum(rows - surplus_rows)",
        distinct_keys="sum(keys - surplus_keys)",
    )


def count_unknown_codes(
    table: DataFrame, valid_codes: Mapping[str, Iterable]
) -> DataFrame:
    """Count the occurrences of each non-null value that is not in its column's ``valid_codes``."""
    stack_args = ", ".join(
        f"{literal(name)}, if({quoted(name)} IN ({', '.join(map(repr, codes))}), NULL, string({quoted(name)}))"
        for name, codes in valid_codes.items()
    )
    unknown_df = table.selectExpr(
        f"stack({len(valid_codes)}, {stack_args}) AS (column_name, raw_value)"
    )
    return aggregate(
        unknown_df.filter("raw_value IS NOT NULL"),
        ["column_name", "raw_value"],
        row_count="count(*)",
    )


def find_unmatched_keys(
    claims_df: DataFrame, master_df: DataFrame, key: str
) -> DataFrame:
    """Return the row count and reimbursed total per claim type and ``key`` value missing from ``master_df``.

    Null keys never match.
    """
    key_totals_df = aggregate(
        claims_df,
        ["claim_type", key],
        row_count="count(*)",
        reimbursed=f"coalesce(sum({REIMBURSED}), 0)",
    )
    unmatched_df = key_totals_df.join(
        master_df.select(key).distinct(), key, "left_anti"
    )
    return project(
        unmatched_df,
        "claim_type",
        key_column=literal(key),
        key_value=key,
        row_count="row_count",
        reimbursed="reimbursed",
    )


def find_duplicate_claims(claims_df: DataFrame) -> DataFrame:
    """Find claim IDs that are duplicated within a claim type, with the number of distinct versions of each."""
    candidates_df = find_duplicate_candidates(
        claims_df.filter("ClaimID IS NOT NULL"), ["claim_type", "ClaimID"]
    )
    return aggregate(
        aggregate(candidates_df, claims_df.columns, _copies="count(*)"),
        ["claim_type", "ClaimID"],
        row_count="sum(_copies)",
        version_count="count(*)",
        min_reimbursed=f"min({REIMBURSED})",
        max_reimbursed=f"max({REIMBURSED})",
    ).filter("row_count > 1")


def get_provider_patient_pairs(
    claims_df: DataFrame, beneficiaries_df: DataFrame
) -> DataFrame:
    """Return each provider-patient pair in the claims, including null keys, with its claim and beneficiary row counts."""
    row_count_exprs = {
        f"{claim_type}_rows": f"count_if(claim_type = '{claim_type}')"
        for claim_type in CLAIM_SCHEMAS
    }
    pairs_df = aggregate(claims_df, ["Provider", "BeneID"], **row_count_exprs)
    beneficiary_counts_df = aggregate(
        beneficiaries_df, ["BeneID"], beneficiary_rows="count(*)"
    )
    joined_df = skew_join(pairs_df, beneficiary_counts_df, ["BeneID"], "left")
    return project(
        joined_df,
        "Provider",
        "BeneID",
        *row_count_exprs,
        beneficiary_rows="coalesce(beneficiary_rows, 0)",
    )
