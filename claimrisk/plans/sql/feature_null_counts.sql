WITH listed AS (
    SELECT Provider, CASE PotentialFraud WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS PotentialFraud FROM providers
),
claims AS $claims,
people AS $beneficiaries,
recoded AS $strict_flags,
kinds AS (
    SELECT coalesce((COLUMNS(* EXCLUDE (Provider)) = 0)::VARCHAR, 'gap') AS '\0'
    FROM (FROM listed JOIN $features_with_gaps USING (Provider))
)
SELECT
    name AS column_name,
    count(*) FILTER (value = 'gap') AS null_count,
    count(*) FILTER (value = 'true') AS zero_count
FROM (UNPIVOT kinds ON COLUMNS(*))
GROUP BY name
