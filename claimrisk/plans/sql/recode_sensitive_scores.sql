WITH as_trained AS (
    WITH listed AS (FROM scoring_providers),
    claims AS $scoring_claims,
    people AS $scoring_beneficiaries,
    recoded AS $strict_flags,
    features AS $features
    FROM $scores
)
SELECT
    Provider,
    as_scored.probability,
    as_trained.probability AS strict_probability,
    as_scored.prediction != as_trained.prediction AS flag_changes
FROM $unlabelled_scores AS as_scored JOIN as_trained USING (Provider)
WHERE as_scored.margin != as_trained.margin
