-- The inpatient features of `claims`.
SELECT
    Provider,
    count(DISTINCT ClaimID) AS IP_Claim_Count,
    count(DISTINCT BeneID) AS IP_Benf_Count,
    avg(InscClaimAmtReimbursed) AS Avg_IP_InscClaimAmtReimbursed,
    avg(DeductibleAmtPaid) AS Avg_IP_DeductibleAmtPaid,
    mode(hospital_days ORDER BY hospital_days) AS Avg_IP_Number_of_Days_in_Hospital,
    mode(claim_days ORDER BY claim_days) AS Avg_IP_Claim_Days,
    mode(disease_count ORDER BY disease_count) AS Avg_IP_Unique_Disease_Count,
    mode(treatment_count ORDER BY treatment_count) AS Avg_IP_Unique_Treatment_Count
FROM claims
WHERE claim_type = 'inpatient' AND Provider IS NOT NULL
GROUP BY Provider
