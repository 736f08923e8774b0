SELECT
    AttendingPhysician,
    count(DISTINCT Provider) AS provider_count,
    count(DISTINCT Provider) FILTER (prediction = 1) AS flagged_count,
    coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed,
    coalesce(sum(InscClaimAmtReimbursed * prediction), 0) AS flagged_reimbursed
FROM $scoring_claims JOIN $unlabelled_scores USING (Provider)
WHERE AttendingPhysician IS NOT NULL
GROUP BY AttendingPhysician
HAVING flagged_count > 1
