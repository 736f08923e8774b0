-- The strict intake of the table `files`. A quote opens only at the start of a field, and a lone CR ends a line too.
WITH texts AS (SELECT file_name, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS text FROM files),
cut AS (
    SELECT file_name, regexp_extract_all(text, '(?:"(?:[^"]|"")*(?:"|\z))?[^,\r\n]*(?:[,\r\n]|\z)') AS cells FROM texts
),
cells AS (SELECT file_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM cut),
numbered AS (
    SELECT *, count(*) FILTER (NOT ends_with(cell, ','))
        OVER (PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM cells
),
lines AS (
    SELECT
        file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
        list(if(starts_with(cell, '"'), replace(cell[2:-3], '""', '"'), cell[:-2]) ORDER BY place) AS fields,
        bool_or(regexp_full_match(cell, '"(?:[^"]|"")*')) AS is_open
    FROM numbered
    GROUP BY file_name, line_no
    HAVING count(*) > 1 OR max(length(cell)) > 1
),
headed AS (
    SELECT lines.*, header.fields AS names
    FROM lines JOIN lines AS header ON header.file_name = lines.file_name AND header.record_no = 0
),
faults AS (
    SELECT file_name, record_no, if(is_open, 'unclosed_quote', 'too_many_fields') AS status
    FROM headed
    WHERE is_open OR len(fields) > len(names)
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_name)
),
raw AS (
    SELECT
        file_name,
        record_no,
        'loaded' AS status,
        fields[list_position(names, 'ClaimID')] AS ClaimID,
        fields[list_position(names, 'BeneID')] AS BeneID,
        fields[list_position(names, 'Provider')] AS Provider,
        nullif(regexp_extract(fields[list_position(names, 'InscClaimAmtReimbursed')], '^-?[0-9]+(\.[0-9]+)?\z'), '')
            ::DOUBLE AS InscClaimAmtReimbursed,
        fields[list_position(names, 'OtherPhysician')] AS OtherPhysician
    FROM headed ANTI JOIN faults USING (file_name)
    WHERE record_no > 0
)
FROM $cleaned
UNION ALL BY NAME
FROM faults
UNION ALL BY NAME
SELECT file_name, 0::BIGINT AS record_no, 'empty' AS status
FROM files ANTI JOIN faults USING (file_name) ANTI JOIN raw USING (file_name)
