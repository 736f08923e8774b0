-- The patient features of `claims`, given the beneficiaries `recoded`.
SELECT
    Provider,
    count(pairs.BeneID) AS Total_Beneficiaries,
    coalesce(sum(RenalDiseaseIndicator), 0)::BIGINT AS RenalDisease_Count,
    coalesce(sum(ChronicCond_Alzheimer), 0)::BIGINT AS Alzheimer_Count,
    coalesce(sum(ChronicCond_Heartfailure), 0)::BIGINT AS HeartFailure_Count,
    coalesce(sum(ChronicCond_KidneyDisease), 0)::BIGINT AS KidneyDisease_Count,
    coalesce(sum(ChronicCond_Cancer), 0)::BIGINT AS Cancer_Count,
    coalesce(sum(ChronicCond_ObstrPulmonary), 0)::BIGINT AS Pulmonary_Count,
    coalesce(sum(ChronicCond_Depression), 0)::BIGINT AS Depression_Count,
    coalesce(sum(ChronicCond_Diabetes), 0)::BIGINT AS Diabetes_Count,
    coalesce(sum(ChronicCond_IschemicHeart), 0)::BIGINT AS IschemicHeart_Count,
    coalesce(sum(ChronicCond_Osteoporasis), 0)::BIGINT AS Osteoporosis_Count,
    coalesce(sum(ChronicCond_rheumatoidarthritis), 0)::BIGINT AS RheumatoidArthritis_Count,
    coalesce(sum(ChronicCond_stroke), 0)::BIGINT AS Stroke_Count,
    mode(NoOfMonths_PartACov ORDER BY NoOfMonths_PartACov)::BIGINT AS Avg_PartA_Months,
    mode(NoOfMonths_PartBCov ORDER BY NoOfMonths_PartBCov)::BIGINT AS Avg_PartB_Months_Mode,
    avg(IPAnnualReimbursementAmt) AS Avg_IP_Reimbursement,
    avg(IPAnnualDeductibleAmt) AS Avg_IP_Deductible,
    avg(OPAnnualReimbursementAmt) AS Avg_OP_Reimbursement,
    avg(OPAnnualDeductibleAmt) AS Avg_OP_Deductible
FROM (SELECT DISTINCT Provider, BeneID FROM claims WHERE Provider IS NOT NULL) AS pairs
LEFT JOIN recoded USING (BeneID)
GROUP BY Provider
