WITH features AS $training_features, contributions AS $contributions
FROM $importance
