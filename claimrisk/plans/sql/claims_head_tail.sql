WITH numbered AS (
    SELECT
        ClaimStartDay AS start_date, ClaimID, Provider, BeneID,
        row_number() OVER (ORDER BY ClaimStartDay, ClaimID, Provider, BeneID) AS row_no,
        count(*) OVER () AS row_count
    FROM $claims
    WHERE claim_type = 'outpatient' AND ClaimStartDay IS NOT NULL
)
SELECT 'head' AS side, row_no::INT AS place, start_date, ClaimID, Provider, BeneID FROM numbered WHERE row_no <= 5
UNION ALL
SELECT 'tail', (row_no - greatest(row_count - 5, 0))::INT, start_date, ClaimID, Provider, BeneID
FROM numbered
WHERE row_no > row_count - 5
