WITH points AS $curve_points
SELECT fp, tp, threshold, fpr, tpr
FROM points
WINDOW curve AS (ORDER BY margin DESC)
QUALIFY coalesce(
    fp - lag(fp) OVER curve != lead(fp) OVER curve - fp OR tp - lag(tp) OVER curve != lead(tp) OVER curve - tp, true
)
UNION ALL
SELECT 0, 0, NULL, 0 * max(fpr), 0 * max(tpr) FROM points
