WITH features AS $training_features
SELECT Provider, feature, contribution, $base_value AS base_value, margin
FROM $contributions JOIN $scores USING (Provider)
