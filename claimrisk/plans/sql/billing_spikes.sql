WITH months AS (
    SELECT
        Provider,
        date_trunc('month', ClaimStartDay)::DATE AS month_start,
        count(*) AS row_count,
        coalesce(sum(InscClaimAmtReimbursed), 0) AS reimbursed
    FROM $claims
    GROUP BY ALL
)
SELECT later.*, avg(earlier.reimbursed) AS usual_reimbursed
FROM months AS later JOIN months AS earlier USING (Provider)
WHERE earlier.month_start < later.month_start
GROUP BY ALL
HAVING count(*) >= 3 AND usual_reimbursed > 0 AND any_value(later.reimbursed) >= 5 * usual_reimbursed
