WITH features AS $training_features,
cells AS (
    SELECT Provider, feature, feature_pos, feature_value FROM $feature_values JOIN model_features USING (feature)
    UNION ALL
    SELECT Provider, 'PotentialFraud', 0, label FROM $labels
)
SELECT
    a.feature AS column_a,
    b.feature AS column_b,
    nullif(corr(a.feature_value, b.feature_value), 'nan'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (Provider)
WHERE a.feature_pos < b.feature_pos
GROUP BY ALL
