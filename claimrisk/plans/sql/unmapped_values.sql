WITH flags AS (SELECT COLUMNS('^(?:Renal|ChronicCond_).*')::VARCHAR AS '\0' FROM $beneficiaries),
cells AS (
    FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    UNION ALL
    SELECT 'PotentialFraud', PotentialFraud FROM $providers
)
SELECT column_name, raw_value, count(*) AS row_count
FROM cells
WHERE NOT list_contains(
    CASE column_name
        WHEN 'PotentialFraud' THEN ['No', 'Yes']
        WHEN 'RenalDiseaseIndicator' THEN ['0', 'Y']
        ELSE ['1', '2']
    END,
    raw_value
)
GROUP BY ALL
