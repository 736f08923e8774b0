WITH older AS (FROM $beneficiaries WHERE BeneID IS NOT NULL),
newer AS (FROM $scoring_beneficiaries WHERE BeneID IS NOT NULL)
SELECT *, 'kept' AS origin FROM older ANTI JOIN newer USING (BeneID)
UNION ALL
SELECT *, 'updated' FROM newer SEMI JOIN older USING (BeneID)
UNION ALL
SELECT *, 'inserted' FROM newer ANTI JOIN older USING (BeneID)
