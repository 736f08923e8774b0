SELECT
    Provider, Fraud_Probability, claim_type, ClaimID, BeneID, ClaimStartDay AS start_date, reimbursed,
    if(reimbursed IS NULL, NULL, rank() OVER (PARTITION BY Provider ORDER BY reimbursed DESC NULLS LAST)) AS amount_rank
FROM $unlabelled_scores JOIN $scoring_claims USING (Provider)
WHERE prediction = 1
