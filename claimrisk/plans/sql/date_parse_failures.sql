WITH cells AS (
    SELECT
        claim_type AS table_name,
        unnest(['ClaimStartDt', 'ClaimEndDt', 'AdmissionDt', 'DischargeDt']) AS column_name,
        unnest([ClaimStartDt, ClaimEndDt, AdmissionDt, DischargeDt]) AS written,
        unnest([ClaimStartDay, ClaimEndDay, AdmissionDay, DischargeDay]) AS parsed
    FROM $claims
),
date_columns AS (
    SELECT 'inpatient' AS table_name, column_name FROM (DESCRIBE inpatient) WHERE ends_with(column_name, 'Dt')
    UNION ALL
    SELECT 'outpatient', column_name FROM (DESCRIBE outpatient) WHERE ends_with(column_name, 'Dt')
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) - count(written) AS missing_count,
    count(parsed) AS parsed_count,
    count(written) - count(parsed) AS failed_count
FROM date_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
