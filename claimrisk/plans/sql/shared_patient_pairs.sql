WITH links AS (
    SELECT Provider, BeneID, count(*) OVER (PARTITION BY Provider) AS patients
    FROM $claims
    WHERE Provider IS NOT NULL AND BeneID IS NOT NULL
    GROUP BY Provider, BeneID
)
SELECT
    a.Provider AS provider_a,
    b.Provider AS provider_b,
    count(*) AS shared_patients,
    count(*) / (a.patients + b.patients - count(*)) AS jaccard
FROM links AS a JOIN links AS b USING (BeneID)
WHERE a.Provider < b.Provider
GROUP BY a.Provider, b.Provider, a.patients, b.patients
HAVING shared_patients >= 5
