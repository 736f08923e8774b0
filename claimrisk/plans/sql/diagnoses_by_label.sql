WITH claims AS (
    SELECT claim_type, label, list_distinct([*COLUMNS('^ClmDiagnosisCode_')]) AS codes
    FROM $claims JOIN $labels USING (Provider)
),
totals AS (SELECT claim_type, sum(label) AS all_fraud, sum(1 - label) AS all_other FROM claims GROUP BY claim_type)
SELECT
    claim_type,
    diagnosis_code,
    count(*) FILTER (label = 1) AS fraud_rows,
    count(*) FILTER (label = 0) AS other_rows,
    (fraud_rows / nullif(all_fraud, 0)) / (nullif(other_rows, 0) / all_other) AS lift
FROM (SELECT claim_type, label, unnest(codes) AS diagnosis_code FROM claims) JOIN totals USING (claim_type)
GROUP BY claim_type, diagnosis_code, all_fraud, all_other
