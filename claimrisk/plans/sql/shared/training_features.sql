WITH listed AS (FROM providers), claims AS $claims, people AS $beneficiaries, recoded AS $strict_flags
FROM $features
