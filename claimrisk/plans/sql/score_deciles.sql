WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY margin DESC, Provider) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM $labelled_scores
)
SELECT
    decile,
    count(*) AS provider_count,
    sum(label)::BIGINT AS fraud_count,
    avg(probability) AS mean_probability,
    sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0) AS cumulative_recall
FROM ranked
GROUP BY decile
