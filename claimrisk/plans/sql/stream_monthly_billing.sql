SELECT
    Provider,
    date_trunc('month', ClaimStartDay)::DATE AS month_start,
    count(*) AS row_count,
    coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed,
    max(InscClaimAmtReimbursed) AS max_reimbursed
FROM $claims
WHERE claim_type = 'outpatient' AND Provider IS NOT NULL AND ClaimStartDay IS NOT NULL
GROUP BY ALL
