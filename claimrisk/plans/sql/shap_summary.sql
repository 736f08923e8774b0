WITH features AS $training_features, contributions AS $contributions
SELECT Provider, feature, importance_rank, feature_value, contribution
FROM contributions JOIN $importance USING (feature)
