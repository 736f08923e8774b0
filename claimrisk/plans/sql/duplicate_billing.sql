SELECT
    claim_type,
    BeneID,
    ClaimStartDay AS start_date,
    ClmDiagnosisCode_1 AS diagnosis_code,
    count(DISTINCT ClaimID) AS claim_count,
    count(DISTINCT Provider) AS provider_count,
    min(ClaimID) AS first_claim_id
FROM $claims
WHERE BeneID IS NOT NULL AND start_date IS NOT NULL AND diagnosis_code IS NOT NULL AND ClaimID IS NOT NULL
GROUP BY ALL
HAVING claim_count > 1
