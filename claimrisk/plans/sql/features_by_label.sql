WITH features AS $training_features,
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY feature_value)
        + (count(*) OVER (PARTITION BY feature, feature_value) - 1) / 2 AS mid_rank
    FROM $feature_values JOIN $labels USING (Provider)
)
SELECT
    feature,
    avg(feature_value) FILTER (label = 1) AS fraud_mean,
    avg(feature_value) FILTER (label = 0) AS other_mean,
    median(feature_value) FILTER (label = 1) AS fraud_median,
    median(feature_value) FILTER (label = 0) AS other_median,
    (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS separation
FROM ranked
GROUP BY feature
