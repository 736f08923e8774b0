WITH classes AS (
    SELECT
        class::VARCHAR AS row_name,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT label, prediction, unnest([0, 1]) AS class FROM $labelled_scores)
    GROUP BY class
)
FROM classes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', wavg("precision", support), wavg(recall, support), wavg(f1, support), sum(support)::BIGINT
FROM classes
