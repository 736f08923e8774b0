WITH features AS $scoring_features
SELECT Provider, feature, other_feature, contribution, $base_value AS base_value
FROM $interactions JOIN $scores USING (Provider)
WHERE prediction = 1
