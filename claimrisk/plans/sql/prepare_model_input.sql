WITH listed AS (SELECT Provider, coalesce(PotentialFraud, '0') AS PotentialFraud FROM $providers),
claims AS $claims,
people AS $beneficiaries,
recoded AS $lenient_flags
FROM listed JOIN $features USING (Provider)
