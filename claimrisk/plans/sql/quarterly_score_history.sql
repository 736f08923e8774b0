-- A provider as of one quarter's end is scored as if it were a provider of its own.
WITH dated AS (FROM $scoring_claims WHERE ClaimStartDay IS NOT NULL),
quarters AS (
    SELECT DISTINCT last_day(date_trunc('quarter', ClaimStartDay) + INTERVAL 2 MONTH) AS quarter_end FROM dated
),
history AS (
    SELECT Provider AS id, unnest((SELECT list(quarter_end) FROM quarters)) AS quarter_end FROM scoring_providers
),
listed AS (SELECT quarter_end || id AS Provider, * FROM history),
claims AS (
    SELECT * REPLACE (quarter_end || Provider AS Provider) FROM dated JOIN quarters ON ClaimStartDay <= quarter_end
),
people AS $scoring_beneficiaries,
recoded AS $lenient_flags,
features AS $features
SELECT
    id AS Provider,
    quarter_end,
    probability,
    prediction AS predictions,
    quarter_end IS NOT DISTINCT FROM min(if(prediction = 1, quarter_end, NULL)) OVER (PARTITION BY id) AS first_flag
FROM listed JOIN $scores USING (Provider)
