WITH features AS $training_features, contributions AS $contributions
SELECT Provider, if(label = 1, 'missed', 'false_alarm') AS error_kind, probability, top_reason, contribution
FROM $scores JOIN $labels USING (Provider) JOIN $top_reasons USING (Provider)
WHERE label != prediction
