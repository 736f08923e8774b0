WITH RECURSIVE links AS (
    SELECT DISTINCT Provider, label, BeneID FROM $claims JOIN $labels USING (Provider) WHERE BeneID IS NOT NULL
),
spread AS (
    SELECT 0 AS step, Provider, label::DOUBLE AS risk FROM $labels
    UNION ALL
    SELECT step + 1, Provider, 0.15 * label + 0.85 * avg(exposure)
    FROM (SELECT step, BeneID, avg(risk) AS exposure FROM spread JOIN links USING (Provider) GROUP BY ALL)
    JOIN links USING (BeneID)
    WHERE step < 10
    GROUP BY step, Provider, label
)
SELECT Provider, label, coalesce(risk, label) AS risk
FROM $labels LEFT JOIN (FROM spread WHERE step = 10) USING (Provider)
