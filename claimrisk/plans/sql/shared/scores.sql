-- The saved model applied to the table `features`.
WITH leaves AS $leaves,
steps AS (SELECT leaf, leaf_value, unnest(path, recursive := true) FROM leaves),
reached AS (
    SELECT Provider, leaf_value
    FROM $feature_values JOIN steps USING (feature)
    GROUP BY Provider, leaf, leaf_value
    HAVING bool_and((feature_value <= threshold) = is_left)
    UNION ALL
    SELECT Provider, (SELECT coalesce(sum(leaf_value), 0) FROM leaves WHERE len(path) = 0) FROM features
)
SELECT
    Provider,
    sum(leaf_value) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (margin > 0)::INT AS prediction,
    round(probability, 3) AS Fraud_Probability
FROM reached
GROUP BY Provider
