WITH claims AS $claims
SELECT * REPLACE (coalesce(IP_Claim_Count, 0) AS IP_Claim_Count, coalesce(IP_Benf_Count, 0) AS IP_Benf_Count)
FROM (SELECT Provider FROM providers) LEFT JOIN $inpatient_block USING (Provider)
