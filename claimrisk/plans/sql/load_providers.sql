SELECT Provider, PotentialFraud, CASE PotentialFraud WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS label
FROM $providers
