WITH features AS $scoring_features, contributions AS $contributions
SELECT
    prediction AS predictions,
    top_reason,
    contribution > 0 AS towards_fraud,
    count(*) AS provider_count,
    avg(probability) AS mean_probability
FROM $scores JOIN $top_reasons USING (Provider)
GROUP BY ALL
