WITH delivered AS (WITH stacked AS $records FROM $measured),
listed AS (
    SELECT Provider, coalesce(Provider IN (SELECT Provider FROM delivered), false) AS refreshed FROM scoring_providers
),
claims AS (FROM $scoring_claims UNION ALL BY NAME FROM delivered),
people AS $scoring_beneficiaries,
recoded AS $lenient_flags
FROM listed JOIN $features USING (Provider)
