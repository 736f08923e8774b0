WITH known AS (SELECT BeneID, count(*) AS copies FROM $beneficiaries GROUP BY BeneID)
SELECT
    Provider,
    BeneID,
    count(*) FILTER (claim_type = 'inpatient') AS inpatient_rows,
    count(*) FILTER (claim_type = 'outpatient') AS outpatient_rows,
    coalesce(any_value(copies), 0) AS beneficiary_rows
FROM $claims LEFT JOIN known USING (BeneID)
GROUP BY Provider, BeneID
