WITH stacked AS (
    SELECT 'inpatient' AS claim_type, * FROM $inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS claim_type, * FROM $outpatient
)
FROM $measured
