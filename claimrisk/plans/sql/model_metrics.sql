WITH strips AS (
    SELECT
        *,
        (fpr - lag(fpr, 1, 0) OVER curve) * (tpr + lag(tpr, 1, 0) OVER curve) / 2 AS under_roc,
        (tpr - lag(tpr, 1, 0) OVER curve) * ("precision" + lag("precision", 1, 1) OVER curve) / 2 AS under_pr
    FROM $curve_points
    WINDOW curve AS (ORDER BY margin DESC)
)
SELECT
    max(tp + fp) AS provider_count,
    max(tp) AS fraud_count,
    sum(hits) / provider_count AS accuracy,
    sum(under_roc) AS roc_auc,
    if(max(fp) > 0, sum(under_pr), NULL) AS pr_auc
FROM strips
