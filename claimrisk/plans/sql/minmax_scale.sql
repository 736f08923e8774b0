WITH both_years AS (
    SELECT 'labelled' AS population, * FROM (WITH features AS $training_features FROM $feature_values)
    UNION ALL
    SELECT 'scoring', * FROM (WITH features AS $scoring_features FROM $feature_values)
),
ranges AS (
    SELECT feature, min(feature_value) AS low, max(feature_value) AS high
    FROM both_years
    WHERE population = 'labelled'
    GROUP BY feature
)
SELECT population, Provider, feature, (feature_value - low) / if(high = low, 1, high - low) AS scaled_value
FROM both_years JOIN ranges USING (feature)
