WITH claims AS $claims
SELECT * REPLACE (coalesce(OP_Claim_Count, 0) AS OP_Claim_Count, coalesce(OP_Benf_Count, 0) AS OP_Benf_Count)
FROM (SELECT Provider FROM providers) LEFT JOIN $outpatient_block USING (Provider)
