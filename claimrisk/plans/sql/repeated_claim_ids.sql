SELECT
    claim_type,
    ClaimID,
    count(*) AS row_count,
    count(DISTINCT claim) AS version_count,
    min(reimbursed) AS min_reimbursed,
    max(reimbursed) AS max_reimbursed
FROM $claims AS claim
WHERE ClaimID IS NOT NULL
GROUP BY claim_type, ClaimID
HAVING row_count > 1
