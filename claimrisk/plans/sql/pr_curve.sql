SELECT tp + fp AS flagged_count, tp, threshold, "precision", tpr AS recall FROM $curve_points
UNION ALL
SELECT 0, 0, NULL, 1, 0
