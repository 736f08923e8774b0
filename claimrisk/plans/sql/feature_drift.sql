WITH training AS (WITH features AS $training_features FROM $feature_values),
scoring AS (WITH features AS $scoring_features FROM $feature_values),
sorted AS (SELECT feature, list(feature_value ORDER BY feature_value) AS known FROM training GROUP BY feature),
limits AS (
    SELECT
        feature,
        known[1] AS low,
        known[-1] AS high,
        list_distinct([known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM sorted
),
binned AS (
    SELECT *, len([edge FOR edge IN edges IF edge < feature_value]) AS bin
    FROM (SELECT *, true AS is_training FROM training UNION ALL SELECT *, false FROM scoring)
    JOIN limits USING (feature)
),
bins AS (
    SELECT feature, bin, count(*) FILTER (is_training) + 0.5 AS old, count(*) FILTER (NOT is_training) + 0.5 AS new
    FROM (SELECT feature, unnest(range(len(edges) + 1)) AS bin FROM limits) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
),
shares AS (
    SELECT feature, old / sum(old) OVER (PARTITION BY feature) AS t, new / sum(new) OVER (PARTITION BY feature) AS s
    FROM bins
),
indexes AS (SELECT feature, sum((s - t) * ln(s / t)) AS stability_index FROM shares GROUP BY feature)
SELECT
    feature,
    avg(feature_value) FILTER (is_training) AS training_mean,
    avg(feature_value) FILTER (NOT is_training) AS scoring_mean,
    stability_index,
    count(*) FILTER (feature_value NOT BETWEEN low AND high) AS outside_count
FROM binned JOIN indexes USING (feature)
GROUP BY feature, stability_index
