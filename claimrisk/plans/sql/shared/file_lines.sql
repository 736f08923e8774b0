-- The lines of the delivered files, cut into fields. Line 0 is the header.
WITH files AS (
    SELECT
        * EXCLUDE (csv_text),
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS lines
    FROM claim_files
),
lines AS (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM files)
SELECT * EXCLUDE (line), [
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
] AS fields
FROM lines
