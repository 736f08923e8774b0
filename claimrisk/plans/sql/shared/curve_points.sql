SELECT
    margin,
    any_value(probability) AS threshold,
    (sum(sum(label)) OVER (ORDER BY margin DESC))::BIGINT AS tp,
    (sum(sum(1 - label)) OVER (ORDER BY margin DESC))::BIGINT AS fp,
    tp / nullif(sum(sum(label)) OVER (), 0) AS tpr,
    fp / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr,
    tp / (tp + fp) AS "precision",
    count_if(label = prediction) AS hits
FROM $labelled_scores
GROUP BY margin
