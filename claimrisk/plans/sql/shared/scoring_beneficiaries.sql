WITH raw AS (FROM scoring_beneficiaries) FROM $cleaned
