WITH features AS $scoring_features
FROM $scores
