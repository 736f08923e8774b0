WITH files AS (FROM claim_files)
FROM $intake
