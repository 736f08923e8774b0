-- The 34 features of the providers `listed`, from `claims` and the beneficiaries `recoded`.
SELECT * REPLACE (
    coalesce(IP_Claim_Count, 0) AS IP_Claim_Count,
    coalesce(IP_Benf_Count, 0) AS IP_Benf_Count,
    coalesce(OP_Claim_Count, 0) AS OP_Claim_Count,
    coalesce(OP_Benf_Count, 0) AS OP_Benf_Count
)
FROM (SELECT Provider FROM listed)
LEFT JOIN $inpatient_block USING (Provider)
LEFT JOIN $outpatient_block USING (Provider)
LEFT JOIN $patient_block USING (Provider)
