SELECT
    label,
    DiagnosisGroupCode,
    count(*) AS row_count,
    avg(hospital_days) AS mean_days,
    mode(hospital_days ORDER BY hospital_days) AS mode_days,
    list(hospital_days ORDER BY hospital_days)[(count(*) + 1) // 2] AS median_days,
    list(hospital_days ORDER BY hospital_days)[(count(*) * 9 + 9) // 10] AS p90_days,
    max(hospital_days) AS max_days
FROM $claims JOIN $labels USING (Provider)
WHERE hospital_days IS NOT NULL
GROUP BY label, DiagnosisGroupCode
