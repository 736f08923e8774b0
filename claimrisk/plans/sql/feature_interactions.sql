WITH features AS $training_features
SELECT
    feature,
    other_feature,
    avg(abs(contribution)) AS mean_abs_contribution,
    avg(contribution) FILTER (PotentialFraud = 'Yes') AS mean_for_frauds,
    avg(contribution) FILTER (PotentialFraud IS DISTINCT FROM 'Yes') AS mean_for_others
FROM $interactions JOIN providers USING (Provider)
GROUP BY ALL
