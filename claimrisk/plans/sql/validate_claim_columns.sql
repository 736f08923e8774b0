WITH expected AS (
    SELECT 'inpatient' AS claim_type, column_name FROM (DESCRIBE inpatient)
    UNION ALL
    SELECT 'outpatient', column_name FROM (DESCRIBE outpatient)
),
present AS (SELECT file_name, unnest(fields) AS column_name FROM $file_lines WHERE record_no = 0)
SELECT file_name, claim_type, column_name
FROM claim_files JOIN expected USING (claim_type) ANTI JOIN present USING (file_name, column_name)
