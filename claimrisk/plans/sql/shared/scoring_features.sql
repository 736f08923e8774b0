WITH listed AS (FROM scoring_providers),
claims AS $scoring_claims,
people AS $scoring_beneficiaries,
recoded AS $lenient_flags
FROM $features
