SELECT
    file_name,
    coalesce(max(len(fields)) FILTER (record_no = 0), 0)::INT AS column_count,
    count(*) FILTER (record_no > 0) AS record_count,
    record_count > 0 AS accepted
FROM claim_files LEFT JOIN $file_lines USING (file_name)
GROUP BY file_name
