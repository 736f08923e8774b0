-- The 15 features with the largest `contributions`.
SELECT
    feature,
    (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature_pos))::INT AS importance_rank,
    avg(abs(contribution)) AS mean_abs_contribution
FROM contributions
GROUP BY feature, feature_pos
QUALIFY importance_rank <= 15
