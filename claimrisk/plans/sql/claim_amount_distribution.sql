WITH binned AS (
    SELECT
        claim_type, label,
        if(claim_type = 'inpatient', 1000, 50) AS width,
        (floor(reimbursed / width) * width)::BIGINT AS bin_start
    FROM $claims JOIN $labels USING (Provider)
    WHERE reimbursed IS NOT NULL
)
SELECT
    claim_type, label, bin_start,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY claim_type, label) AS row_share
FROM binned
GROUP BY claim_type, label, bin_start
