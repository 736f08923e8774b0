WITH compared AS (
    SELECT
        Provider,
        reimbursed AS amount,
        (sum(reimbursed) OVER everyone - sum(reimbursed) OVER own)
        / nullif(count(*) OVER everyone - count(*) OVER own, 0) AS peer_amount
    FROM $claims
    WHERE Provider IS NOT NULL AND DiagnosisGroupCode IS NOT NULL AND reimbursed IS NOT NULL
    WINDOW everyone AS (PARTITION BY DiagnosisGroupCode), own AS (PARTITION BY DiagnosisGroupCode, Provider)
)
SELECT
    Provider,
    count(*) AS compared_rows,
    sum(amount) AS reimbursed,
    sum(peer_amount) AS peer_reimbursed,
    if(peer_reimbursed > 0, reimbursed / peer_reimbursed, NULL) AS billing_ratio
FROM compared
WHERE peer_amount IS NOT NULL
GROUP BY Provider
