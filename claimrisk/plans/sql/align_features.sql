WITH claims AS $claims,
features AS $inpatient_block,
wanted AS (SELECT Provider, unnest((SELECT list(model_features) FROM model_features), recursive := true) FROM providers)
SELECT
    Provider, feature, feature_pos,
    if(starts_with(feature, 'Avg_') AND feature_pos <= 8, feature_value, coalesce(feature_value, 0)) AS feature_value
FROM wanted LEFT JOIN $feature_values USING (Provider, feature)
