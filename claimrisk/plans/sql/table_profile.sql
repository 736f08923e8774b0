SELECT
    'providers' AS table_name,
    count(*) AS row_count,
    2 AS column_count,
    count(DISTINCT entry) AS distinct_rows,
    count(DISTINCT Provider) AS distinct_keys
FROM $providers AS entry
UNION ALL
SELECT 'inpatient', count(*), 30, count(DISTINCT entry), count(DISTINCT ClaimID) FROM $inpatient AS entry
UNION ALL
SELECT 'outpatient', count(*), 27, count(DISTINCT entry), count(DISTINCT ClaimID) FROM $outpatient AS entry
UNION ALL
SELECT 'beneficiaries', count(*), 25, count(DISTINCT entry), count(DISTINCT BeneID) FROM $beneficiaries AS entry
UNION ALL
SELECT 'claim_pairs', count(*), 2, count(DISTINCT (Provider, BeneID)), count(DISTINCT Provider) FROM $claims
