WITH claims AS $claims,
unmatched AS (
    SELECT claim_type, 'Provider' AS key_column, Provider AS key_value, reimbursed
    FROM claims ANTI JOIN providers USING (Provider)
    UNION ALL
    SELECT claim_type, 'BeneID', BeneID, reimbursed FROM claims ANTI JOIN $beneficiaries USING (BeneID)
)
SELECT claim_type, key_column, key_value, count(*) AS row_count, coalesce(sum(reimbursed), 0) AS reimbursed
FROM unmatched
GROUP BY ALL
