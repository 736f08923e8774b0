"""Rule-based fraud indicators computed directly from raw claims."""

from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, literal, project
from claimrisk.functions.values import parse_iso_date
from claimrisk.operators.joins import (
    KEY_HASH,
    lookup_join,
    find_duplicate_candidates,
    salted_join,
    skew_join,
    with_key_hash,
)
from claimrisk.schemas import DIAGNOSIS_CODE_COLUMNS, REIMBURSED, STAY_DATES
from claimrisk.sources.workspace import checkpoint

# Bin size in days for the range join between stays, about the length of a typical stay.
_SPAN_DAYS = 7
# Number of days covered by each bitmap of a patient's days in hospital.
_CALENDAR_BITS = 62


def find_double_billed_visits(claims_df: DataFrame) -> DataFrame:
    """Find visits (claim type, patient, start date and first diagnosis) billed under two or more claim IDs."""
    visit_keys = ["claim_type", "BeneID", "start_date", "diagnosis_code"]
    # A valid date has only one string representation, so group by the raw string and parse only the few results.
    keyed_df = with_columns(
        claims_df, start_date="ClaimStartDt", diagnosis_code=DIAGNOSIS_CODE_COLUMNS[0]
    )
    candidates_df = find_duplicate_candidates(
        keyed_df.dropna(subset=[*visit_keys, "ClaimID"]), visit_keys
    )
    visits_df = aggregate(
        with_key_hash(candidates_df, visit_keys),
        [KEY_HASH, *visit_keys],
        claim_count="count(DISTINCT ClaimID)",
        provider_count="count(DISTINCT Provider)",
        first_claim_id="min(ClaimID)",
    ).drop(KEY_HASH)
    return with_columns(visits_df, start_date=parse_iso_date("start_date")).filter(
        "claim_count > 1 AND start_date IS NOT NULL"
    )


def overlapping_stays(inpatient_df: DataFrame) -> DataFrame:
    """Find pairs of stays for the same patient, with different claim IDs, that overlap by at least one night.

    Two stays overlap if the later one begins during the earlier one. A binned range join matches each stay only to
    those active in its admission bin, so the cost scales with the overlaps, not quadratically with a patient's stays.
    """
    parsed_df = project(
        inpatient_df,
        "BeneID",
        "ClaimID",
        "Provider",
        admitted=f"unix_date({parse_iso_date('AdmissionDt')})",
        discharged=f"unix_date({parse_iso_date('DischargeDt')})",
    )
    stays_df = checkpoint(
        parsed_df.filter(
            "BeneID IS NOT NULL AND ClaimID IS NOT NULL AND admitted < discharged"
        ).distinct()
    )
    stay_struct = "struct(admitted, ClaimID, Provider, discharged)"
    first_bin = f"floor(admitted / {_SPAN_DAYS})"
    last_bin = f"floor((discharged - 1) / {_SPAN_DAYS})"
    admissions_df = project(stays_df, "BeneID", span=first_bin, later=stay_struct)
    active_df = project(
        stays_df,
        "BeneID",
        span=f"explode(sequence({first_bin}, {last_bin}))",
        earlier=stay_struct,
    )
    overlaps_df = salted_join(active_df, admissions_df, ["BeneID", "span"]).filter(
        "earlier < later AND later.admitted < earlier.discharged AND earlier.ClaimID != later.ClaimID"
    )
    earlier_has_lower_id = "earlier.ClaimID < later.ClaimID"
    return project(
        overlaps_df,
        "BeneID",
        claim_a="least(earlier.ClaimID, later.ClaimID)",
        claim_b="greatest(earlier.ClaimID, later.ClaimID)",
        provider_a=f"if({earlier_has_lower_id}, earlier.Provider, later.Provider)",
        provider_b=f"if({earlier_has_lower_id}, later.Provider, earlier.Provider)",
        overlap_days="bigint(least(earlier.discharged, later.discharged) - later.admitted)",
    )


def visits_during_stays(outpatient_df: DataFrame, inpatient_df: DataFrame) -> DataFrame:
    """Find outpatient rows that start strictly between the admission and discharge dates of the same patient's stay.

    Each patient's stays are first merged into day bitmaps, so a visit joins to at most one row regardless of the number
    of stays.
    """
    admitted, discharged = (
        f"unix_date({parse_iso_date(column)})" for column in STAY_DATES
    )
    stays_df = project(
        inpatient_df, "BeneID", first=f"{admitted} + 1", last=f"{discharged} - 1"
    ).filter("first <= last")
    bin_starts = f"explode(sequence(first - pmod(first, {_CALENDAR_BITS}), last, {_CALENDAR_BITS}))"
    day_mask = f"shiftleft(1L, least(last + 1 - page, {_CALENDAR_BITS})) - shiftleft(1L, greatest(first - page, 0))"
    bitmaps_df = aggregate(
        with_columns(stays_df, page=bin_starts),
        ["BeneID", "page"],
        in_hospital=f"bit_or({day_mask})",
    )

    bit_index = f"pmod(unix_date(start_date), {_CALENDAR_BITS})"
    visits_df = with_columns(
        with_columns(outpatient_df, start_date=parse_iso_date("ClaimStartDt")),
        page=f"unix_date(start_date) - {bit_index}",
    )
    during_stay_df = lookup_join(visits_df, bitmaps_df, ["BeneID", "page"]).filter(
        f"getbit(in_hospital, {bit_index}) = 1"
    )
    return project(
        during_stay_df,
        "ClaimID",
        "Provider",
        "BeneID",
        "start_date",
        reimbursed=REIMBURSED,
    )


def compute_monthly_totals(claims_df: DataFrame) -> DataFrame:
    """Compute the row count and the total and maximum reimbursement per provider and claim start month."""
    keys = ["Provider", "month_start"]
    parsed_df = project(
        claims_df,
        "Provider",
        REIMBURSED,
        month_start=f"trunc({parse_iso_date('ClaimStartDt')}, 'MONTH')",
    )
    return aggregate(
        parsed_df.dropna(subset=keys),
        keys,
        row_count="count(*)",
        reimbursed=f"coalesce(sum({REIMBURSED}), 0)",
        max_reimbursed=f"max({REIMBURSED})",
    )


def billing_spikes(claims_df: DataFrame, factor: float, min_history: int) -> DataFrame:
    """Find months in which a provider was reimbursed at least ``factor`` times its mean over prior months with claims.

    Each window partition holds one provider's months, so its size is bounded by the range of valid dates.
    """
    prior_window = "OVER (PARTITION BY Provider ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    monthly_df = with_columns(
        compute_monthly_totals(claims_df),
        earlier_months=f"count(*) {prior_window}",
        usual=f"avg(reimbursed) {prior_window}",
    )
    spikes_df = monthly_df.filter(
        f"earlier_months >= {min_history} AND usual > 0 AND reimbursed >= {literal(factor)} * usual"
    )
    return project(
        spikes_df,
        "Provider",
        "month_start",
        "row_count",
        "reimbursed",
        usual_reimbursed="usual",
    )


def claims_after_death(claims_df: DataFrame, beneficiaries_df: DataFrame) -> DataFrame:
    """Find claim rows that start after the patient's latest recorded date of death."""
    deaths_df = aggregate(
        beneficiaries_df.filter("DOD IS NOT NULL"),
        ["BeneID"],
        death_date=f"max({parse_iso_date('DOD')})",
    )
    return project(
        lookup_join(claims_df, deaths_df, ["BeneID"]),
        "claim_type",
        "ClaimID",
        "Provider",
        "BeneID",
        "death_date",
        days_after=f"bigint(datediff({parse_iso_date('ClaimStartDt')}, death_date))",
        reimbursed=REIMBURSED,
    ).filter("days_after > 0")


def billing_against_peers(inpatient_df: DataFrame) -> DataFrame:
    """Compare each provider's reimbursements with the average of all other providers in the same diagnosis groups."""
    group_col = "DiagnosisGroupCode"
    valid_df = inpatient_df.dropna(subset=["Provider", group_col, REIMBURSED])
    provider_totals_df = checkpoint(
        aggregate(
            valid_df,
            ["Provider", group_col],
            own_rows="count(*)",
            own_paid=f"sum({REIMBURSED})",
        )
    )
    # Subtracting the top-paid provider from the total risks catastrophic cancellation, so also sum the rest separately.
    top_provider_df = aggregate(
        provider_totals_df,
        [group_col],
        best_paid="max(struct(abs(own_paid), Provider)).Provider",
    )
    group_totals_df = aggregate(
        skew_join(provider_totals_df, top_provider_df, [group_col]),
        [group_col, "best_paid"],
        all_rows="sum(own_rows)",
        all_paid="sum(own_paid)",
        rest_paid="sum(own_paid) FILTER (WHERE Provider != best_paid)",
    )
    peer_total = "if(Provider = best_paid, rest_paid, all_paid - own_paid)"
    comparison_df = aggregate(
        skew_join(provider_totals_df, group_totals_df, [group_col]).filter(
            "all_rows > own_rows"
        ),
        ["Provider"],
        compared_rows="sum(own_rows)",
        reimbursed="sum(own_paid)",
        peer_reimbursed=f"sum(own_rows * ({peer_total} / (all_rows - own_rows)))",
    )
    return with_columns(
        comparison_df,
        billing_ratio="if(peer_reimbursed > 0, reimbursed / peer_reimbursed, NULL)",
    )
