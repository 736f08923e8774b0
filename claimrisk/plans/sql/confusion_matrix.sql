SELECT label, prediction, count(Provider) AS provider_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (label, prediction)
LEFT JOIN $labelled_scores USING (label, prediction)
GROUP BY label, prediction
