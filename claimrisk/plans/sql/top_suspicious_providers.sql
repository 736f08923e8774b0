SELECT
    (row_number() OVER (ORDER BY Fraud_Probability DESC, Provider))::INT AS risk_rank,
    Provider,
    prediction AS predictions,
    Fraud_Probability
FROM $unlabelled_scores
WHERE prediction = 1
QUALIFY risk_rank <= 100
