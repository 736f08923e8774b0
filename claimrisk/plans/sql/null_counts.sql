WITH counts AS (
    SELECT 'providers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM $providers
    UNION ALL BY NAME
    SELECT 'inpatient' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM $inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM $outpatient
    UNION ALL BY NAME
    SELECT 'beneficiaries' AS table_name, count(*) AS row_count, count(COLUMNS(*)) AS '\0' FROM $beneficiaries
)
SELECT
    table_name,
    name AS column_name,
    row_count - value AS missing_count,
    row_count,
    (sum(row_count - value) OVER (PARTITION BY table_name))::BIGINT AS table_missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)))
