WITH features AS $training_features
FROM $scores JOIN $labels USING (Provider)
