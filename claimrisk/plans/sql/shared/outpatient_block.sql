-- The outpatient features of `claims`.
SELECT
    Provider,
    count(DISTINCT ClaimID) AS OP_Claim_Count,
    count(DISTINCT BeneID) AS OP_Benf_Count,
    avg(InscClaimAmtReimbursed) AS Avg_OP_InscClaimAmtReimbursed,
    avg(DeductibleAmtPaid) AS Avg_OP_DeductibleAmtPaid,
    mode(claim_days ORDER BY claim_days) AS Avg_OP_Claim_Days,
    mode(disease_count ORDER BY disease_count) AS Avg_OP_Unique_Disease_Count,
    mode(treatment_count ORDER BY treatment_count) AS Avg_OP_Unique_Treatment_Count
FROM claims
WHERE claim_type = 'outpatient' AND Provider IS NOT NULL
GROUP BY Provider
