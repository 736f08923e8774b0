WITH features AS $scoring_features,
paid AS (SELECT Provider, sum(reimbursed) AS reimbursed FROM $scoring_claims GROUP BY Provider),
reasons AS (
    SELECT Provider, list(feature ORDER BY contribution DESC, feature_pos) AS reasons
    FROM $contributions
    WHERE contribution > 0
    GROUP BY Provider
)
SELECT
    Provider,
    row_number() OVER (ORDER BY Fraud_Probability DESC, Provider) AS risk_rank,
    Fraud_Probability,
    coalesce(reimbursed, 0) AS reimbursed,
    reasons[1] AS reason_1,
    reasons[2] AS reason_2,
    reasons[3] AS reason_3
FROM $scores LEFT JOIN paid USING (Provider) LEFT JOIN reasons USING (Provider)
WHERE prediction = 1
