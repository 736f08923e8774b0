WITH features AS $scoring_features
SELECT Provider, IP_Claim_Count, OP_Claim_Count, Total_Beneficiaries, prediction AS predictions, Fraud_Probability
FROM features JOIN $scores USING (Provider)
