WITH paid AS (SELECT Provider, sum(reimbursed) AS reimbursed FROM $claims GROUP BY Provider),
trials AS (
    SELECT label, probability, reimbursed, unnest(range(1, 100))::INT AS cut_percent
    FROM $labelled_scores LEFT JOIN paid USING (Provider)
)
SELECT
    cut_percent,
    count(*) FILTER (flagged AND label = 1) AS tp,
    count(*) FILTER (flagged AND label = 0) AS fp,
    count(*) FILTER (NOT flagged AND label = 1) AS fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(sum(reimbursed) FILTER (flagged AND label = 1), 0) AS caught_amount
FROM (SELECT *, probability > cut_percent / 100 AS flagged FROM trials)
GROUP BY cut_percent
