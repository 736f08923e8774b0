WITH features AS $scoring_features
SELECT
    Provider,
    feature,
    (row_number() OVER ascent)::INT AS step_no,
    feature_value,
    contribution,
    $base_value AS base_value,
    $base_value + sum(contribution) OVER ascent AS running_margin
FROM $contributions JOIN $scores USING (Provider)
WHERE prediction = 1
WINDOW ascent AS (PARTITION BY Provider ORDER BY abs(contribution), feature_pos)
