SELECT * RENAME (label AS PotentialFraud) FROM $labels JOIN $training_features USING (Provider)
