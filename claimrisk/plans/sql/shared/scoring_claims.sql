WITH raw AS (
    SELECT 'inpatient' AS claim_type, * FROM scoring_inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS claim_type, * FROM scoring_outpatient
),
stacked AS $cleaned
FROM $measured
